"""Exact distributions of areas, prices and the other numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.columns import numeric_columns
from dwellmark.functions.dates import year_of
from dwellmark.functions.sales import building_age, district, explode_district_and_total
from dwellmark.operators.drift import population_stability
from dwellmark.operators.profiling import histogram, correlation_profile
from dwellmark.operators.quantiles import box_stats, describe, frequencies, percentiles
from dwellmark.operators.reshape import fill_missing_column_stats, stack_columns
from dwellmark.sources.tables import (
    read_sales,
    read_table,
    union_train_test,
    split_train_test,
)
from dwellmark.staging import stage

DESCRIBED_PERCENTS = (10, 25, 50, 75, 80, 90)
KEY_FEATURES = ("area", "floor", "built_year", "contract_ym", "age")
DISTRICT_YEAR = ("contract_year", "district")


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact percentiles per numeric column over all sales."""
    sales = read_sales(spark, data_dir)
    columns = numeric_columns(sales, excluding=["row_id", "is_test"])
    counts = frequencies(
        stack_columns(sales, columns).where("value IS NOT NULL"), by=["column_name"]
    )
    quantiles = {f"p{percent}": percent / 100 for percent in DESCRIBED_PERCENTS}
    return fill_missing_column_stats(
        describe(counts, quantiles, by=["column_name"]), columns, zero=["value_count"]
    )


def area_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of floor area per district, plus a citywide ``ALL`` row."""
    areas = read_sales(spark, data_dir).select(
        explode_district_and_total().alias("district"), "area"
    )
    stats = box_stats(frequencies(areas, "area", by=["district"]), by=["district"])
    return stats.withColumnRenamed("value_count", "sale_count")


def area_histogram(
    spark: SparkSession, data_dir: str, width: float = 10.0, bins: int = 20
) -> DataFrame:
    """Count training and test sales in the same floor-area bins, so that their distributions can be compared."""
    splits = split_train_test(read_sales(spark, data_dir)).values()
    histograms = union_train_test(
        *[histogram(df, "area", width, bins) for df in splits]
    )
    return histograms.selectExpr("is_test", "bin", "row_count AS sale_count", "share")


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric column with the price, over the training sales where that column is not null."""
    train = read_table(spark, data_dir, "deals_train")
    correlations = correlation_profile(
        train, numeric_columns(train, excluding=["row_id", "target"]), "target"
    )
    return correlations.select("column_name", "pair_count", "correlation")


def district_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price per district and year."""
    prices = prices_by_district_and_year(spark, data_dir)
    counts = stage(frequencies(prices, "target", by=DISTRICT_YEAR)).where(
        "district IS NOT NULL"
    )
    return percentiles(
        counts, {"median_price": 0.5}, by=DISTRICT_YEAR
    ).withColumnRenamed("value_count", "sale_count")


def covariate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the key features between training and test sales.

    A population stability index above about 0.25 means that the test homes or months differ substantially from most
    of the training data, which is the reason to train on recent sales only.
    """
    return population_stability(
        read_sales(spark, data_dir).withColumn("age", building_age()), KEY_FEATURES
    )


def prices_by_district_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract year, district and price of each training sale.

    Filter out null districts after aggregating; a filter here would split every region string twice.
    """
    train = read_table(spark, data_dir, "deals_train")
    return train.select(
        year_of("contract_ym").alias("contract_year"),
        district().alias("district"),
        "target",
    )
