"""Audits for conflicting sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators.groups import multi_valued_groups, filter_mixed_groups
from dwellmark.operators.quantiles import QUARTILES, describe, frequencies
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales


def cancellation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose complex name and contract date have both a cancelled and an active contract.

    Such pairs may be duplicates of one sale, or a sham contract meant to inflate prices.
    """
    contracts = read_sales(spark, data_dir).selectExpr(
        *SALE_KEY_COLUMNS,
        "coalesce(name, '') AS name",
        "100L * contract_ym + contract_day AS contract_ymd",
        "cancelled_on IS NOT NULL AS cancelled",
        "target",
    )
    return filter_mixed_groups(contracts, by=["name", "contract_ymd"], flag="cancelled")


def cancellation_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of cancelled and active contracts in ``cancellation_conflicts``.

    Cancelled contracts with inflated prices should be excluded from training.
    """
    counts = frequencies(
        cancellation_conflicts(spark, data_dir), "target", by=["cancelled"]
    )
    return describe(counts, QUARTILES, by=["cancelled"]).withColumnRenamed(
        "value_count", "price_count"
    )


def multiple_build_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complexes reported with more than one construction year, which makes their age feature unreliable."""
    sales = read_sales(spark, data_dir).where("road IS NOT NULL").fillna("", ["name"])
    conflicts = multi_valued_groups(
        sales, by=["region", "name", "road"], column="built_year"
    )
    return conflicts.withColumnsRenamed(
        {"values": "built_years", "row_count": "sale_count"}
    )
