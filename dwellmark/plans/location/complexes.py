"""Entity resolution for complexes. Unrelated complexes share names, so the name alone is not a safe join key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.sales import district, neighbourhood
from dwellmark.operators.density import density_clusters
from dwellmark.operators.geocoding import backfill, with_site_key
from dwellmark.operators.groups import group_modes
from dwellmark.operators.joins import attach
from dwellmark.plans.location.geocoding import located_sales, recorded_service
from dwellmark.plans.location.transport import MEASURES, RADII_KM, stop_grid
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales
from dwellmark.staging import stage

COMPLEX_KEY = ("name", "complex_no")


def with_complexes(
    sales_df: DataFrame,
    radius_km: float = 0.3,
    fewest_sales: int = 3,
    weight: str | None = None,
) -> DataFrame:
    """Add ``role``, ``complex_no`` and ``complex_sales`` to geocoded sales; a complex is keyed by name and number.

    If a ``weight`` column is given, each row represents that many sales and carries the key of the first one.
    """
    clusters_df = density_clusters(
        sales_df.where("name <> ''"),
        ["name"],
        SALE_KEY_COLUMNS,
        radius_km,
        fewest_sales,
        weight,
    )
    complexes_df = clusters_df.withColumnsRenamed(
        {"cluster_no": "complex_no", "cluster_rows": "complex_sales"}
    )
    joined_df = attach(
        sales_df,
        complexes_df,
        ["name", "lon", "lat"],
        weight="point_rows",
        skip_null_keys=True,
    )
    return joined_df.withColumn("role", F.coalesce("role", F.lit("unplaced"))).drop(
        "point_rows"
    )


def assign_unplaced_to_complexes(df: DataFrame) -> DataFrame:
    """Assign each unplaced row to the same-name complex with the highest ``sale_count`` in its neighbourhood.

    Ties go to the lowest ``complex_no``, and the row's role becomes ``adopted``. Same-name complexes in other
    neighbourhoods are never considered.
    """
    group_cols = ["name", "_district", "_neighbourhood"]
    keyed_df = df.withColumns(
        {"_district": district(), "_neighbourhood": neighbourhood()}
    )
    counts_df = keyed_df.groupBy(*group_cols, "complex_no").agg(
        F.sum("sale_count").alias("sales"), F.count("*").alias("rows")
    )
    largest_complex = F.expr(
        "min_by(complex_no, struct(isnull(complex_no), -sales, complex_no)) AS _home"
    )
    joined_df = attach(
        keyed_df,
        counts_df.groupBy(*group_cols).agg(
            largest_complex, F.sum("rows").alias("_rows")
        ),
        group_cols,
        weight="_rows",
    )
    is_assignable = "role = 'unplaced' AND _home IS NOT NULL"
    updates = {
        "role": f"if({is_assignable}, 'adopted', role)",
        "complex_no": f"if({is_assignable}, _home, complex_no)",
    }
    return joined_df.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    ).select(*df.columns)


def complex_resolution(
    spark: SparkSession, data_dir: str, radius_km: float = 0.3, fewest_sales: int = 3
) -> DataFrame:
    """Disambiguate complexes that share a name by clustering each name's sales on their backfilled coordinates.

    A sale with at least ``fewest_sales`` same-name sales within the radius is ``core``, and connected core sales form a
    complex. A ``border`` sale is within the radius of a core sale, ``noise`` belongs to no cluster, and a sale without
    a name or valid coordinates is ``unplaced``.
    """
    sales_df = stage(
        located_sales(spark, data_dir).select(*SALE_KEY_COLUMNS, "name", "lon", "lat")
    ).frame
    return with_complexes(sales_df, radius_km, fewest_sales).drop("lon", "lat")


def resolved_transport_profile(
    spark: SparkSession, data_dir: str, radius_km: float = 0.3, fewest_sales: int = 3
) -> DataFrame:
    """Aggregate the transport measures to one row per resolved complex, keeping same-name complexes separate.

    Each measure is the mode over the complex's sales, with ties going to the lowest value.
    """
    return _profile_complexes(
        _measure_complex_sites(spark, data_dir, radius_km, fewest_sales)
    )


def resolved_transport_features(
    spark: SparkSession, data_dir: str, radius_km: float = 0.3, fewest_sales: int = 3
) -> DataFrame:
    """Enrich every sale with its complex's subway and bus measures, even if the sale itself cannot be geocoded.

    Such a sale is assigned to the largest same-name complex in its neighbourhood and marked ``adopted``. A sale with no
    complex falls back to the measures at its own coordinates, or nulls if it has none. No sale is dropped, even after a
    failed lookup.
    """
    site_measures_df = _measure_complex_sites(spark, data_dir, radius_km, fewest_sales)
    profiles_df = _profile_complexes(site_measures_df).select(
        *COMPLEX_KEY, F.struct(*MEASURES).alias("shared")
    )
    sites_df = attach(
        assign_unplaced_to_complexes(site_measures_df), profiles_df, COMPLEX_KEY
    )
    resolved_df = sites_df.withColumn(
        "chosen", F.coalesce("shared", F.struct(*MEASURES))
    )
    site_features_df = resolved_df.select(
        "site", "name", "sale_count", "role", "complex_no", "chosen.*"
    )
    sales_df = with_site_key(read_sales(spark, data_dir)).select(
        *SALE_KEY_COLUMNS, "name", "site"
    )
    return attach(
        sales_df,
        site_features_df,
        ["site", "name"],
        null_safe=True,
        weight="sale_count",
    ).drop("site", "sale_count")


def transport_by_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's key and the eight measures from :func:`resolved_transport_features`."""
    return resolved_transport_features(spark, data_dir).select(
        *SALE_KEY_COLUMNS, *MEASURES
    )


def _measure_complex_sites(
    spark: SparkSession, data_dir: str, radius_km: float, fewest_sales: int
) -> DataFrame:
    """Return ``sale_count``, complex and measures per ``site`` and ``name``. Sales are scanned only for the counts."""

    def resolve_sites() -> DataFrame:
        flattened_df = stage(
            _count_sales_by_site(read_sales(spark, data_dir))
        ).frame.select("*", "site.*")
        geocoded_df = stage(
            backfill(flattened_df, recorded_service(spark, data_dir))
        ).frame
        return stage(
            with_complexes(geocoded_df, radius_km, fewest_sales, "sale_count")
        ).frame

    sites_df, stop_index = run_concurrently(
        spark, resolve_sites, partial(stop_grid, spark, data_dir)
    )
    return stage(stop_index.enrich(sites_df, RADII_KM)).frame


def _count_sales_by_site(sales_df: DataFrame) -> DataFrame:
    """Return the ``sale_count`` and the first sale's key for each ``site`` and ``name``.

    The minimum ``row_id`` is computed separately for train and test, since a minimum over the composite key would make
    Spark sort all sales.
    """
    min_id_exprs = [
        F.expr(f"min(if(is_test = {is_test}, row_id, NULL)) AS first_{is_test}")
        for is_test in (0, 1)
    ]
    sites_df = (
        with_site_key(sales_df)
        .groupBy("site", "name")
        .agg(F.count("*").alias("sale_count"), *min_id_exprs)
    )
    key_exprs = (
        "int(isnull(first_0) AND isnotnull(first_1)) AS is_test",
        "coalesce(first_0, first_1) AS row_id",
    )
    return sites_df.selectExpr("site", "name", "sale_count", *key_exprs)


def _profile_complexes(site_measures_df: DataFrame) -> DataFrame:
    clustered_df = site_measures_df.where("complex_no IS NOT NULL")
    return group_modes(
        clustered_df,
        [*COMPLEX_KEY, "complex_sales"],
        list(MEASURES),
        weight="sale_count",
    )
