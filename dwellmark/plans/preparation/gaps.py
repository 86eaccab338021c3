"""Imputation strategies for the columns that describe a complex, which are null for most sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.columns import alias_columns
from dwellmark.operators.imputation import (
    fill_by_group,
    fill_by_regression,
    fill_with_mode,
    group_centres,
    most_frequent_values,
)
from dwellmark.operators.interpolation import interpolate
from dwellmark.operators.joins import attach
from dwellmark.operators.profiling import correlation_profile
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales, read_table
from dwellmark.staging import stage

INTERPOLATED_COLUMNS = (
    "floor",
    "built_year",
    "households",
    "parking",
    "gross_area",
    "lon",
    "lat",
)
CATEGORY_COLUMNS = ("management_type", "heating_type", "corridor_type")
COUNT_COLUMNS = ("households", "parking")


def interpolate_gaps(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = INTERPOLATED_COLUMNS
) -> DataFrame:
    """Fill numeric nulls by linear interpolation in row order, with training sales ordered before test sales.

    The source files are ordered by complex and area, so adjacent rows tend to be similar.
    """
    return interpolate(
        read_sales(spark, data_dir).select(*SALE_KEY_COLUMNS, *columns),
        columns,
        order_by=SALE_KEY_COLUMNS,
    )


def impute_mode(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Impute missing categorical values with the training mode and count the imputed values per sale."""
    sales = read_sales(spark, data_dir)
    filled_count_expr = " + ".join(f"int({name}_filled)" for name in columns)
    imputed = fill_with_mode(sales, sales.where("is_test = 0"), columns)
    return imputed.selectExpr(
        *SALE_KEY_COLUMNS, *columns, f"{filled_count_expr} AS filled_count"
    )


def impute_by_region(
    spark: SparkSession, data_dir: str, statistic: str = "median"
) -> DataFrame:
    """Impute missing household and parking counts with the training ``median`` or ``mean`` of the sale's region."""
    sales = read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, "region", *COUNT_COLUMNS
    )
    return fill_by_group(
        sales, sales.where("is_test = 0"), COUNT_COLUMNS, ["region"], statistic
    ).drop("region")


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing parking counts with a linear regression on household count, fitted on the training sales."""
    sales = read_sales(spark, data_dir)
    imputed = fill_by_regression(
        sales, sales.where("is_test = 0"), "parking", predictor="households"
    )
    return imputed.selectExpr(*SALE_KEY_COLUMNS, "parking", "parking_filled AS filled")


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how imputation strategies affect a column's mean, standard deviation and correlation with price.

    The ``none``, ``zero``, ``mode`` and ``region_median`` strategies are all profiled in a single pass.
    """
    train = read_table(spark, data_dir, "deals_train").select(
        "row_id", "region", "target", *COUNT_COLUMNS
    )
    modes, medians = run_concurrently(
        spark,
        lambda: most_frequent_values(train, COUNT_COLUMNS),
        lambda: stage(group_centres(train, COUNT_COLUMNS, ["region"], "median")),
    )
    imputed_columns = {}
    for name in COUNT_COLUMNS:
        fill_values = {
            "none": None,
            "zero": 0,
            "mode": modes[name],
            "region_median": F.col(f"{name}_centre"),
        }
        imputed_columns |= {
            f"{name} {strategy}": F.coalesce(name, F.lit(value))
            for strategy, value in fill_values.items()
        }
    imputed = attach(train, medians, ["region"]).select(
        "target", *alias_columns(imputed_columns)
    )
    return correlation_profile(imputed, list(imputed_columns), "target").selectExpr(
        "split_part(column_name, ' ', 1) AS column_name",
        "split_part(column_name, ' ', 2) AS strategy",
        "pair_count AS value_count",
        "mean",
        "std",
        "correlation AS price_correlation",
    )
