"""Column profiles and missing-data reports for the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.operators.cleaning import filter_missing
from dwellmark.operators.ordering import top_n_rows
from dwellmark.operators.profiling import (
    column_counts,
    column_roles,
    null_profile,
    value_counts,
    rank_columns_by_nulls,
)
from dwellmark.sources.csv import write_report
from dwellmark.sources.outputs import run_folder
from dwellmark.sources.schemas import CODE_COLUMNS, NULL_PLACEHOLDERS, SALE_KEY_COLUMNS
from dwellmark.sources.tables import (
    read_with_inferred_schema,
    read_sales,
    read_table,
    split_train_test,
)
from dwellmark.staging import stage

ADDRESS_COLUMNS = ("road", "lot", "lot_main", "lot_sub")
PREVIEW_COLUMNS = ("region", "name", "area", "contract_ym", "contract_day", "target")


def deal_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the train and test tables, for spot-checking a load."""
    sales = read_sales(spark, data_dir).select(*SALE_KEY_COLUMNS, *PREVIEW_COLUMNS)
    train, test = (
        top_n_rows(df, rows, "position", ["row_id"])
        for df in split_train_test(sales).values()
    )
    return train.union(test).select(*SALE_KEY_COLUMNS, "position", *PREVIEW_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, modelling role and non-null count of every column in both sales tables."""

    def profile_table(table_name: str) -> DataFrame:
        df = read_with_inferred_schema(spark, data_dir, table_name)
        roles = F.lit(
            list(column_roles(df, ids=["row_id"], codes=CODE_COLUMNS).values())
        )
        profile = column_counts(df).withColumns(
            {"table_name": F.lit(table_name), "role": F.get(roles, "position")}
        )
        return profile.select(
            "table_name",
            "column_name",
            "position",
            "data_type",
            "role",
            "row_count",
            "non_null_count",
        )

    return profile_table("deals_train").union(profile_table("deals_test"))


def missing_data_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the training columns that contain nulls, most nulls first, and write the report as CSV for spreadsheets.

    Blanks and placeholders count as non-null here; see ``placeholder_value_counts`` for those.
    """
    report = stage(
        rank_columns_by_nulls(read_with_inferred_schema(spark, data_dir, "deals_train"))
    ).frame
    write_report(
        report,
        run_folder(spark, out_dir, "missing_data_report"),
        order_by="report_rank",
    )
    return report


def address_null_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile nulls in the address columns, which limit geocoding coverage, and write the report as CSV."""
    profile = null_profile(
        read_table(spark, data_dir, "deals_train").select(*ADDRESS_COLUMNS)
    )
    report = stage(profile.withColumn("position", F.expr("position + 1"))).frame
    write_report(
        report, run_folder(spark, out_dir, "address_null_report"), order_by="position"
    )
    return report


def missing_coordinate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training sales with a missing coordinate, along with the address columns needed to geocode them."""
    missing_expr = "CASE WHEN lon IS NOT NULL THEN 'lat' WHEN lat IS NOT NULL THEN 'lon' ELSE 'both' END AS missing"
    incomplete = filter_missing(
        read_table(spark, data_dir, "deals_train"), ["lon", "lat"], how="any"
    )
    return incomplete.selectExpr("row_id", "region", "road", "lot", missing_expr)


def placeholder_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for columns that encode missing data as a blank or a dash, which the null reports miss."""
    placeholder_map = F.create_map(
        *[F.lit(text) for pair in NULL_PLACEHOLDERS.items() for text in pair]
    )
    counts = value_counts(read_sales(spark, data_dir), list(NULL_PLACEHOLDERS))
    return counts.withColumn(
        "is_placeholder",
        F.col("value") == F.try_element_at(placeholder_map, "column_name"),
    )
