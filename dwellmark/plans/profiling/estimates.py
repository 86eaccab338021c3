"""Single-pass approximate statistics, for quick profiling of very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.columns import numeric_columns, text_columns
from dwellmark.operators.sketches import (
    estimate_distinct,
    estimate_fences,
    estimate_median,
    estimate_percentiles,
)
from dwellmark.plans.profiling.distributions import (
    DESCRIBED_PERCENTS,
    DISTRICT_YEAR,
    prices_by_district_and_year,
)
from dwellmark.sources.tables import read_sales, read_table


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every numeric training column, with a rank error of at most 0.1%."""
    train = read_table(spark, data_dir, "deals_train", spread=True)
    return estimate_percentiles(
        train, numeric_columns(train, excluding=["row_id"]), DESCRIBED_PERCENTS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to size encoding dictionaries and address lookups in advance."""
    sales = read_sales(spark, data_dir, spread=True)
    return estimate_distinct(sales, text_columns(sales))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for area and price from approximate quartiles, with exact outlier counts."""
    bounds = estimate_fences(
        read_table(spark, data_dir, "deals_train"), ["area", "target"]
    )
    return bounds.withColumnRenamed("value_count", "sale_count")


def approx_district_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's median price per year, shuffling one small sketch per group instead of the prices."""
    grouped = prices_by_district_and_year(spark, data_dir).groupBy(*DISTRICT_YEAR)
    medians = grouped.agg(
        F.count("district").alias("sale_count"),
        estimate_median("target").alias("median_estimate"),
    )
    return medians.where("sale_count > 0")
