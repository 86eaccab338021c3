"""Training and validation splits of the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.operators.splits import expanding_folds, is_held_out
from dwellmark.sources.tables import read_table

HOLDOUT_SHARE = 0.2
SPLIT_SEED = 2023
# The first contract month that counts as recent.
RECENT_FROM = 201310


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign training sales to ``fit`` or ``validation`` using a reproducible random split with exact sizes."""
    ids = read_table(spark, data_dir, "deals_train").select("row_id")
    return ids.withColumn(
        "split",
        F.when(is_held_out(ids, "row_id", share, seed), "validation").otherwise("fit"),
    )


def time_series_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Build expanding-window folds. Random folds leak future prices into training and give optimistic scores."""
    return expanding_folds(
        read_table(spark, data_dir, "deals_train"), "contract_ym", folds
    )


def recent_training_set(
    spark: SparkSession, data_dir: str, since: int = RECENT_FROM
) -> DataFrame:
    """Filter to recent training sales, which best match the test period, and log-transform their prices.

    ``restored_target`` shows the inverse transform that converts a model's output back to a price.
    """
    recent_sales = read_table(spark, data_dir, "deals_train").where(
        f"contract_ym >= {int(since)} AND target > 0"
    )
    return recent_sales.selectExpr(
        "row_id",
        "contract_ym",
        "target",
        "log1p(target) AS log_target",
        "expm1(log1p(target)) AS restored_target",
    )
