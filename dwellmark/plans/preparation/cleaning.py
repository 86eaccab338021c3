"""Removal of sparse columns and outlier sales before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.operators.cleaning import (
    DEFAULT_MAX_NULL_SHARE,
    clear_placeholders,
    drop_sparse_columns,
    screen_sparse_columns,
    within_fences,
)
from dwellmark.sources import files
from dwellmark.sources.outputs import run_folder
from dwellmark.sources.schemas import NULL_PLACEHOLDERS, SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales


def sparse_column_screen(
    spark: SparkSession,
    data_dir: str,
    max_null_share: float = DEFAULT_MAX_NULL_SHARE,
    max_null_count: int | None = None,
) -> DataFrame:
    """Report which columns of the combined train and test sales have too many nulls, counting placeholders as null.

    The threshold is a fraction of the rows or, if ``max_null_count`` is given, an absolute row count.
    """
    sales = read_sales(spark, data_dir).drop(*SALE_KEY_COLUMNS)
    return screen_sparse_columns(
        sales, NULL_PLACEHOLDERS, max_null_share, max_null_count
    )


def screened_sales(
    spark: SparkSession,
    data_dir: str,
    max_null_share: float = DEFAULT_MAX_NULL_SHARE,
    max_null_count: int | None = None,
) -> DataFrame:
    """Return all sales with placeholders set to null and only the columns that pass ``sparse_column_screen``."""
    null_profile = sparse_column_screen(spark, data_dir, max_null_share, max_null_count)
    return drop_sparse_columns(
        clear_placeholders(read_sales(spark, data_dir), NULL_PLACEHOLDERS), null_profile
    )


def has_usual_area(sales: DataFrame) -> Column:
    """Return a predicate that excludes area outliers. Test sales always pass because each needs a prediction."""
    return (F.col("is_test") == 1) | within_fences(sales.where("is_test = 0"), "area")


def area_outlier_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop training sales whose floor area is outside the 1.5 * IQR fences, and keep every test sale.

    ``row_counts.json`` records the row counts before and after filtering.
    """
    sales = read_sales(spark, data_dir).select(*SALE_KEY_COLUMNS, "area")
    area_filter = has_usual_area(sales)
    counts = sales.agg(
        F.count("*").alias("rows_before"), F.count_if(area_filter).alias("rows_after")
    ).first()
    run_dir = run_folder(spark, out_dir, "area_outlier_filter")
    files.write_record(spark, f"{run_dir}/row_counts.json", counts.asDict())
    return sales.where(area_filter)
