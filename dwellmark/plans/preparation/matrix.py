"""Baseline feature matrices, built by applying generic imputation and encoding to every usable raw column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.columns import flag, numeric_columns
from dwellmark.functions.sales import SOUTHERN_DISTRICTS, district, neighbourhood
from dwellmark.operators.cleaning import clear_placeholders, screen_sparse_columns
from dwellmark.operators.encoding import CODE_SUFFIX
from dwellmark.operators.interpolation import Interpolation
from dwellmark.operators.reconcile import require_equal
from dwellmark.plans.preparation.cleaning import has_usual_area
from dwellmark.plans.preparation.encoding import sale_labels
from dwellmark.sources.outputs import (
    TRAIN_TEST_ROUTES,
    build_once,
    routed_path,
    write_routed,
)
from dwellmark.sources.schemas import CODE_COLUMNS, NULL_PLACEHOLDERS, SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales
from dwellmark.staging import MetricsObserver, resolve_output_dir, stage

# The first year of construction that counts as new.
NEW_SINCE = 2009
# Interpolated values rarely repeat, so codecs like Snappy that rely only on repetition compress them poorly.
MATRIX_COMPRESSION = "zstd"

# These columns are always included in the matrix, regardless of their null count.
CORE_NUMERIC_FEATURES = (
    "area",
    "floor",
    "built_year",
    "households",
    "parking",
    "lon",
    "lat",
)
CORE_CATEGORICAL_FEATURES = (
    "name",
    "lot_main",
    "builder",
    "district",
    "neighbourhood",
    "year",
    "month",
)


@dataclass(frozen=True)
class Matrices:
    """The saved training and test matrices, and the lookup table that decodes their ``_code`` columns."""

    train: DataFrame
    test: DataFrame
    codes: DataFrame

    @property
    def features(self) -> list[str]:
        """The feature column names, excluding the key columns and the target."""
        return [
            name
            for name in self.train.columns
            if name not in (*SALE_KEY_COLUMNS, "target")
        ]


def baseline_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_null_count: int | None = None,
) -> DataFrame:
    """Build the baseline training and test matrices from raw sales, unless they already exist in ``out_dir``.

    Drops sparse columns and area outliers, interpolates numeric nulls and label-encodes all string columns. The full
    matrices and their category codes are saved; only the core columns are returned. A column is sparse if it is more
    than 90% null or, when ``max_null_count`` is given, if its null count exceeds that.
    """
    matrices = load_or_build_matrices(spark, data_dir, out_dir, max_null_count)
    encoded_columns = [f"{name}_code" for name in CORE_CATEGORICAL_FEATURES]
    return matrices.train.union(matrices.test).select(
        *SALE_KEY_COLUMNS,
        "target",
        *CORE_NUMERIC_FEATURES,
        *encoded_columns,
        "is_south",
        "is_new",
    )


def load_or_build_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_null_count: int | None = None,
) -> Matrices:
    """Load the matrices from ``out_dir``, building them first if they are missing or incomplete."""
    job_dir = resolve_output_dir(spark, out_dir, "baseline_prepare")
    path = build_once(
        spark, job_dir, partial(_write_matrices, spark, data_dir, max_null_count)
    )
    train, test = (
        spark.read.parquet(routed_path(f"{path}/matrix", name))
        for name in TRAIN_TEST_ROUTES
    )
    require_equal("Columns of the test matrix", train.dtypes, test.dtypes)
    return Matrices(train, test, spark.read.parquet(f"{path}/codes"))


def prepare_scoring_matrix(
    sales: DataFrame, features: Sequence[str], codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a matrix of the given features for new sales, and the category codes extended with any unseen labels.

    No rows are dropped, and nulls are interpolated within this batch only. The matrix contains only the features, the
    key columns and the unchanged ``target``. The job fails if a feature cannot be derived from the sales.
    """
    normalised_sales = _normalise_feature_types(
        clear_placeholders(sales, NULL_PLACEHOLDERS)
    )
    input_columns = [
        name
        for name in normalised_sales.columns
        if name in features or name + CODE_SUFFIX in features
    ]
    normalised_sales = normalised_sales.select(
        *SALE_KEY_COLUMNS, "target", *input_columns
    )
    labels = sale_labels(normalised_sales)
    extended_codes = stage(labels.extend_codes(codes))
    numeric_features = numeric_columns(
        normalised_sales, excluding=[*SALE_KEY_COLUMNS, "target", "is_south"]
    )
    # Plan the interpolation before encoding: it takes several passes, and each would recompute the encoding joins.
    interpolation = Interpolation.plan(
        normalised_sales, numeric_features, ["row_id"], normalised_sales.count()
    )
    matrix = _with_is_new(
        interpolation.apply(labels.encode(normalised_sales, extended_codes))
    )
    require_equal(
        "Features of the new sales",
        sorted(features),
        sorted(set(matrix.columns) - {*SALE_KEY_COLUMNS, "target"}),
    )
    return matrix, extended_codes.frame


def _write_matrices(
    spark: SparkSession, data_dir: str, max_null_count: int | None, path: str
) -> None:
    sales = read_sales(spark, data_dir)
    observer = MetricsObserver(sales, rows=F.count("*"))
    null_profile = screen_sparse_columns(
        observer.frame, NULL_PLACEHOLDERS, max_null_count=max_null_count
    )
    column_stats, area_filter = run_concurrently(
        spark, null_profile.collect, partial(has_usual_area, sales)
    )
    row_count = observer.read()["rows"]
    required_columns = {*CORE_NUMERIC_FEATURES, *CORE_CATEGORICAL_FEATURES, "target"}
    sparse_columns = [
        row.column_name
        for row in column_stats
        if not row.kept and row.column_name not in required_columns
    ]
    columns_with_nulls = {row.column_name for row in column_stats if row.null_count}

    cleaned_sales = clear_placeholders(
        read_sales(spark, data_dir, spread=True), NULL_PLACEHOLDERS
    )
    normalised_sales = (
        _normalise_feature_types(cleaned_sales)
        .drop(*sparse_columns)
        .fillna(0, ["target"])
    )
    columns_to_interpolate = [
        name
        for name in numeric_columns(normalised_sales, excluding=["target"])
        if name in columns_with_nulls
    ]

    def encode_and_save_codes() -> DataFrame:
        labels = sale_labels(normalised_sales.where(area_filter))
        codes = stage(labels.fit_codes())
        save_codes = partial(codes.frame.write.parquet, f"{path}/codes")
        return run_concurrently(
            spark, partial(labels.encode, normalised_sales, codes), save_codes
        )[0]

    # Outliers are excluded from code fitting, but dropped only after interpolation, which uses them as neighbours.
    encoded, interpolation = run_concurrently(
        spark,
        encode_and_save_codes,
        partial(
            Interpolation.plan,
            sales,
            columns_to_interpolate,
            SALE_KEY_COLUMNS,
            row_count,
        ),
    )
    matrix = _with_is_new(interpolation.apply(encoded).where(area_filter))
    write_routed(matrix, f"{path}/matrix", TRAIN_TEST_ROUTES, MATRIX_COMPRESSION)


def _with_is_new(imputed_sales: DataFrame) -> DataFrame:
    return imputed_sales.withColumn("is_new", flag(F.col("built_year") >= NEW_SINCE))


def _normalise_feature_types(sales: DataFrame) -> DataFrame:
    """Split region and contract month into components, and cast codes to string and numeric features to double."""
    numeric_features = numeric_columns(
        sales, excluding=[*SALE_KEY_COLUMNS, *CODE_COLUMNS, "contract_ym", "target"]
    )
    derived_columns = {
        **{name: F.expr(f"double({name})") for name in numeric_features},
        **{
            name: F.expr(f"string(try_cast({name} AS BIGINT))") for name in CODE_COLUMNS
        },
        "district": district(),
        "neighbourhood": neighbourhood(),
        "year": F.expr("substr(string(contract_ym), 1, 4)"),
        "month": F.expr("substr(string(contract_ym), 5)"),
    }
    is_south = flag(F.col("district").isin(*SOUTHERN_DISTRICTS))
    return (
        sales.withColumns(derived_columns)
        .withColumn("is_south", is_south)
        .drop("region", "contract_ym")
    )
