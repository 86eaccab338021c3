"""Refresh the materialised stages of the feature table when their inputs change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.operators.geocoding import (
    ANY_MISS,
    pending_addresses,
    resolve_addresses,
    with_full_address,
)
from dwellmark.plans.features.market import RATE_WINDOWS
from dwellmark.plans.features.table import (
    FEATURE_TABLE_COLUMNS,
    RUN_INPUTS,
    read_geocoded,
    write_features,
    write_transport,
)
from dwellmark.plans.location.geocoding import recorded_service, write_backfill
from dwellmark.plans.location.transport import RADII_KM, STOP_TABLES
from dwellmark.sources.manifests import BuildResult, build_if_stale
from dwellmark.sources.tables import validate_inputs, read_sales, resolve_table_path
from dwellmark.staging import resolve_output_dir

SALE_TABLES = ("deals_train", "deals_test")
# The means of these columns are a quick check that a change in stops or rates has propagated to a stage.
MONITORED_COLUMNS = ("subway_km", "loanrate_1m")


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    relax_after: Sequence[str] = ANY_MISS,
    by_site: bool = False,
) -> DataFrame:
    """Refresh the coordinates, transport measures and feature table in ``out_dir`` from the input directory.

    A stage is rebuilt only if a file or option it depends on has changed, directly or through an upstream stage, so
    this is cheap to run on a schedule. Returns one row per stage with its rebuild status, reasons, row count and path.
    """
    validate_inputs(spark, data_dir, RUN_INPUTS)
    job_dir = resolve_output_dir(spark, out_dir, "refresh_features")

    def resolve_paths(*names: str) -> dict[str, str]:
        return {name: resolve_table_path(spark, data_dir, name) for name in names}

    geocoded_build = build_if_stale(
        spark,
        f"{job_dir}/geocoded",
        resolve_paths(*SALE_TABLES, "geocoder_replies"),
        {"relax_after": sorted(relax_after)},
        partial(_write_geocoded, spark, data_dir, relax_after),
    )
    geocoded_df = read_geocoded(spark, geocoded_build.path)
    transport_build = build_if_stale(
        spark,
        f"{job_dir}/transport",
        resolve_paths(*STOP_TABLES.values()) | {"geocoded": geocoded_build.path},
        {"radii_km": RADII_KM},
        partial(write_transport, geocoded_df, data_dir),
    )
    transport_df = spark.read.parquet(transport_build.path)
    features_build = build_if_stale(
        spark,
        f"{job_dir}/features",
        resolve_paths(*SALE_TABLES, "loan_rates", "district_population")
        | {"transport": transport_build.path},
        {
            "by_site": by_site,
            "rate_windows": RATE_WINDOWS,
            "columns": FEATURE_TABLE_COLUMNS,
        },
        partial(write_features, transport_df, data_dir, by_site=by_site),
    )
    summaries = [
        _summarise_build("geocoded", geocoded_build, geocoded_df),
        _summarise_build("transport", transport_build, transport_df),
        _summarise_build(
            "features", features_build, spark.read.parquet(features_build.path)
        ),
    ]
    return reduce(DataFrame.union, summaries)


def _write_geocoded(
    spark: SparkSession, data_dir: str, relax_after: Sequence[str], path: str
) -> None:
    """Write the geocoded stage without reusing earlier results, since the geocoder response log may have changed."""
    addresses = pending_addresses(with_full_address(read_sales(spark, data_dir)))
    geocode_results = resolve_addresses(
        addresses, recorded_service(spark, data_dir).begin(spark, None), relax_after
    )
    write_backfill(spark, data_dir, geocode_results, path)


def _summarise_build(stage_name: str, build: BuildResult, df: DataFrame) -> DataFrame:
    metric_cols = {
        column: column if column in df.columns else F.lit(None).cast("double")
        for column in MONITORED_COLUMNS
    }
    return df.agg(
        F.lit(stage_name).alias("stage"),
        F.lit(bool(build.reasons)).alias("rebuilt"),
        F.count("*").alias("row_count"),
        *[F.avg(expr).alias(f"mean_{column}") for column, expr in metric_cols.items()],
        F.lit("; ".join(build.reasons)).alias("reasons"),
        F.lit(build.path).alias("path"),
    )
