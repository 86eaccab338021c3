"""Rule-based validation of sales records and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.sales import SOUTHERN_DISTRICTS, district
from dwellmark.operators.reconcile import compare_shapes, list_coverage, require_equal
from dwellmark.operators.validation import DEFAULT_AS_OF_MONTH, with_rule_violations
from dwellmark.sources import files
from dwellmark.sources.outputs import run_folder, write_routed
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_with_inferred_schema, read_sales, read_table
from dwellmark.staging import stage

RELATED_TABLES = (("deals_train", "deals_test"), ("deals_test", "submission_template"))


def validate_deals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_month: int = DEFAULT_AS_OF_MONTH,
) -> DataFrame:
    """Quarantine sales with an invalid price, area, date or address.

    Full rows are written to ``review`` if invalid and to ``clean`` otherwise, and the two row counts must add up to
    the input count. Returns one row per sale and violated rule.
    """
    population = read_table(spark, data_dir, "district_population")
    validated = with_rule_violations(
        read_sales(spark, data_dir, spread=True), population, as_of_month
    )
    routes = {"clean": "size(broken_rules) = 0", "review": "size(broken_rules) > 0"}
    outputs = write_routed(
        validated, run_folder(spark, out_dir, "validate_deals"), routes
    )
    expected, *counts = run_concurrently(
        spark, read_sales(spark, data_dir).count, *[t.count for t in outputs.values()]
    )
    require_equal("Clean sales plus sales for review", expected, sum(counts))
    return outputs["review"].select(
        *SALE_KEY_COLUMNS, F.explode("broken_rules").alias("rule_name")
    )


def district_list_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listed: Sequence[str] = SOUTHERN_DISTRICTS,
    strict: bool = False,
) -> DataFrame:
    """Check a manually maintained district list against the sales, since a typo would silently match nothing.

    The check fails if a listed district has no sales. A failure is recorded in ``check.json`` and raises if ``strict``.
    """
    districts = read_sales(spark, data_dir).select(district().alias("district"))
    absent_districts = F.expr(
        "sort_array(collect_list(if(status = 'absent', district, NULL)))"
    )
    coverage = stage(
        list_coverage(districts, "district", listed),
        absent=F.array_join(absent_districts, ", "),
    )
    folder = run_folder(spark, out_dir, "district_list_coverage")
    files.report_check(
        spark,
        f"{folder}/check.json",
        coverage.metrics if coverage.metrics["absent"] else {},
        strict,
    )
    return coverage.frame.withColumnRenamed("row_count", "sale_count")


def table_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and columns of related tables: train with test, and test with the submission template."""
    names = dict.fromkeys(name for pair in RELATED_TABLES for name in pair)
    return compare_shapes(
        {name: read_with_inferred_schema(spark, data_dir, name) for name in names},
        RELATED_TABLES,
    )
