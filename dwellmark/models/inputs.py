"""Training data, label and features shared by the price models. Prices are skewed, so the label is ``log1p(target)``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike
from dwellmark.functions.dates import month_of, year_of
from dwellmark.functions.sales import building_age, district, is_top3_district
from dwellmark.staging import stage

# The first year of sales data, and the first month of the final year, which is held out for validation.
FIRST_YEAR = 2007
VALIDATION_FROM = 202207

LINEAR_FEATURES = ("log_area", "months", "age", "top3")
TREE_NUMERIC_FEATURES = ("area", "contract_ym", "floor", "age")
TREE_CATEGORICAL_FEATURES = ("district",)


@dataclass(frozen=True)
class PartitionLayout:
    """Deterministic partitioning of the training data.

    Spark ML samples by partition and row position, and the neural network averages over partitions. The layout is
    therefore a model parameter, independent of session and cluster settings. With more than ``packed_above`` rows,
    trees are trained on packed blocks, where sampling is keyed on ``row_id`` and row order does not matter.
    """

    fewest_partitions: int = 4
    partition_rows: int = 250_000
    packed_above: int = 250_000

    def partitions(self, num_rows: int) -> int:
        """Return the number of partitions for the given row count."""
        return max(self.fewest_partitions, math.ceil(num_rows / self.partition_rows))

    def apply(
        self, df: DataFrame, num_rows: int, keys: Sequence[str] = ("row_id",)
    ) -> DataFrame:
        """Repartition, sort and checkpoint the rows in an order that depends only on their keys."""
        return stage(
            df.repartition(self.partitions(num_rows), *keys).sortWithinPartitions(
                F.xxhash64(*keys), *keys
            )
        ).frame


def with_label(sales: DataFrame) -> DataFrame:
    """Filter to sales with a positive price and area, and add the ``label`` column."""
    return sales.where("target > 0 AND area > 0").withColumn("label", F.log1p("target"))


def prediction_to_price(prediction: ColumnLike = "prediction") -> Column:
    """Convert a log-scale prediction back to a price."""
    return F.expm1(prediction)


def months_elapsed() -> Column:
    """Return the contract month counted from the start of the data. Unlike yyyymm, it has no gaps between years."""
    return 12 * (year_of("contract_ym") - FIRST_YEAR) + month_of("contract_ym")


def with_linear_features(sales: DataFrame) -> DataFrame:
    """Add the four main features, transformed to be approximately linear in the label."""
    feature_exprs = (
        F.log("area"),
        months_elapsed(),
        building_age(),
        is_top3_district(),
    )
    return sales.withColumns(dict(zip(LINEAR_FEATURES, feature_exprs)))


def with_tree_features(sales: DataFrame) -> DataFrame:
    """Add the derived features used by the tree models."""
    return sales.withColumns({"age": building_age(), "district": district()})


def split_by_time(
    sales: DataFrame, validation_from: int = VALIDATION_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split sales by contract month into a training set and a validation set that starts at ``validation_from``."""
    return sales.where(f"contract_ym < {validation_from}"), sales.where(
        f"contract_ym >= {validation_from}"
    )
