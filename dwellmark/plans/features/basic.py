"""Features derived only from the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.columns import alias_columns
from dwellmark.functions.sales import (
    brand_tier,
    building_age,
    contract_date,
    district,
    row_features,
)
from dwellmark.operators.groups import with_group_stats
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales


def deal_row_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Derive the row-level date, location, age and flag features of each sale.

    An invalid contract date yields null or, if ``strict``, fails the job.
    """
    return read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, *alias_columns(row_features(strict))
    )


def brand_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale as high-end, premium or other by complex name and builder, since brand affects price."""
    return read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, brand_tier().alias("brand_tier")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each contract's quarter and weekday (0 is Monday) to capture seasonality."""
    dates_df = read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, contract_date().alias("contract_date")
    )
    date_parts = {
        "contract_quarter": F.quarter("contract_date"),
        "contract_weekday": F.weekday("contract_date"),
    }
    return dates_df.withColumns(date_parts)


def complex_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive parking per household, and each sale's floor relative to the highest one sold in its complex.

    Complex names are not unique, so a complex is keyed by region, name and road.
    """
    complex_key = ["region", "name", "road"]
    sales_df = read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, *complex_key, "floor", "parking", "households"
    )
    return with_group_stats(
        sales_df, complex_key, {"top_floor": F.max("floor")}, null_safe=True
    ).selectExpr(
        *SALE_KEY_COLUMNS,
        "try_divide(parking, households) AS parking_per_household",
        "top_floor",
        "if(top_floor > 0, floor / top_floor, NULL) AS relative_floor",
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the area-age interaction, and scale both by the district's training mean, as typical values vary."""
    derived_cols = alias_columns({"district": district(), "age": building_age()})
    sales_df = read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, "area", *derived_cols
    )
    mean_exprs = {"mean_area": F.avg("area"), "mean_age": F.avg("age")}
    return with_group_stats(
        sales_df, ["district"], mean_exprs, fitted_on=sales_df.where("is_test = 0")
    ).selectExpr(
        *SALE_KEY_COLUMNS,
        "area * age AS area_x_age",
        "try_divide(area, mean_area) AS area_vs_district",
        "try_divide(age, mean_age) AS age_vs_district",
    )
