"""Data quality rules for reported sales, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.sales import contract_date, district, neighbourhood
from dwellmark.functions.text import has_text
from dwellmark.operators.joins import attach

DEFAULT_AS_OF_MONTH = 202309


def rule_violations(as_of_month: int) -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a sale violates the rule."""
    return {
        "price_not_positive": F.col("target") <= 0,
        "area_not_positive": F.col("area") <= 0,
        "impossible_date": F.isnull(contract_date()),
        "future_month": F.col("contract_ym") > as_of_month,
        "no_address": ~(has_text("road") | has_text("lot")),
        "short_region": F.isnull(neighbourhood()),
        "unknown_district": F.isnull("_known_district"),
    }


def with_rule_violations(
    sales_df: DataFrame,
    population_df: DataFrame,
    as_of_month: int = DEFAULT_AS_OF_MONTH,
) -> DataFrame:
    """Add a ``broken_rules`` array, empty for a valid sale. Districts are validated against the population table.

    Future months are checked against ``as_of_month`` rather than the current date, so reruns are deterministic.
    """
    districts_df = population_df.selectExpr(
        "area_name AS _district", "true AS _known_district"
    ).distinct()
    joined_df = attach(
        sales_df.withColumn("_district", district()), districts_df, ["_district"]
    )
    violations = [
        F.when(is_violated, name)
        for name, is_violated in rule_violations(as_of_month).items()
    ]
    return joined_df.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    ).drop("_district", "_known_district")
