"""Feature drift between the training and test sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.operators.joins import attach
from dwellmark.operators.quantiles import quantile_edges
from dwellmark.operators.reshape import stack_columns
from dwellmark.staging import stage

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def population_stability(
    sales: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) and per-split means from combined train and test sales.

    Bin edges are the training quantiles, with an extra bin for nulls. The sales are scanned once into a table of value
    counts, which provides both the edges and the bin shares. The PSI is null if either split is empty.
    """
    counts = stage(
        stack_columns(sales, features, keep=["is_test"])
        .groupBy(F.col("column_name").alias("feature"), "value")
        .agg(
            F.expr("count_if(is_test = 0) AS train"),
            F.expr("count_if(is_test = 1) AS test"),
        )
    )
    training_values = counts.select(
        "feature", "value", F.expr("if(value IS NULL, 0, train) AS weight")
    )
    binned = attach(
        counts.frame, quantile_edges(training_values, bins, by=["feature"]), ["feature"]
    )
    bin_expr = "if(value IS NULL, -1, size(filter(edges, edge -> edge < value))) AS bin"
    splits = ("train", "test")
    per_bin = binned.groupBy("feature", F.expr(bin_expr)).agg(
        *[F.expr(f"sum({split}) AS {split}") for split in splits],
        *[F.expr(f"sum({split} * value) AS {split}_sum") for split in splits],
    )
    share_exprs = [
        f"greatest(try_divide({split}, sum({split}) OVER (PARTITION BY feature)), {MIN_BIN_SHARE}D) AS {split}_share"
        for split in splits
    ]
    psi_expr = "sum((test_share - train_share) * ln(test_share / train_share))"
    return (
        per_bin.selectExpr("*", *share_exprs)
        .groupBy("feature")
        .agg(
            F.expr("int(count(*)) AS bin_count"),
            F.expr(f"if(sum(train) > 0 AND sum(test) > 0, {psi_expr}, NULL) AS psi"),
            *[
                F.expr(
                    f"try_divide(sum({split}_sum), sum(if(bin < 0, 0, {split}))) AS {split}_mean"
                )
                for split in splits
            ],
        )
    )
