"""Deterministic validation splits. Random splits use a seeded hash of the row id, so partitioning has no effect."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DRAW_BITS = 64
_BITS_PER_PASS = 12


def draw(key: str, seed: int) -> Column:
    """Return a seeded pseudo-random 64-bit hash. It is a bijection on ``bigint``, so distinct keys never collide."""
    return F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))


def random_fold(key: str, num_folds: int, seed: int) -> Column:
    """Assign each row a pseudo-random fold number from 1 to ``num_folds``."""
    return (F.pmod(draw(key, seed), num_folds) + 1).cast("int")


def is_held_out(frame: DataFrame, key: str, share: float, seed: int) -> Column:
    """Return a predicate that selects exactly the ``ceil(share * rows)`` rows of ``frame`` with the smallest hashes.

    The cutoff hash is found by radix selection, twelve bits at a time, from histograms of at most 4,096 buckets. A
    trillion rows take four passes over the key column, and the input rows are never sorted or shuffled.
    """
    candidates_df = frame.select(draw(key, seed).alias("draw"))
    remaining = None
    for shift_bits in [*range(_DRAW_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0]:
        prefix = F.shiftright("draw", shift_bits)
        histogram = sorted(candidates_df.groupBy(prefix).count().collect())
        if remaining is None:
            remaining = math.ceil(
                Fraction(str(share)) * sum(count for _, count in histogram)
            )
        if remaining == 0:
            return F.lit(False)
        for bucket, count in histogram:
            if count == remaining:
                return F.shiftright(draw(key, seed), shift_bits) <= bucket
            if count > remaining:
                candidates_df = candidates_df.where(prefix == bucket)
                break
            remaining -= count
    raise ValueError(
        f"Cannot hold out a share of {share} exactly: it exceeds 1, or {key} is not unique"
    )


def span_number(period_col: str, boundaries: Sequence[int]) -> Column:
    """Count the ``boundaries`` at or before the period: 0 before the first, ``len(boundaries)`` from the last on."""
    return sum(
        ((F.col(period_col) >= boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def expanding_folds(frame: DataFrame, period_col: str, num_folds: int) -> DataFrame:
    """Build expanding-window folds that train up to ``train_to`` and validate from ``valid_from`` to ``valid_to``.

    The distinct periods are split into ``num_folds + 1`` blocks, so a fold's training and validation sets never share a
    period. The unpartitioned windows process one row per period, so their size is bounded by the date range.
    """
    period_counts_df = frame.groupBy(F.col(period_col).alias("period")).count()
    blocks_df = (
        period_counts_df.withColumn(
            "block", F.ntile(num_folds + 1).over(Window.orderBy("period"))
        )
        .groupBy("block")
        .agg(
            F.expr("min(period) AS valid_from"),
            F.expr("max(period) AS valid_to"),
            F.expr("sum(count) AS valid_rows"),
        )
    )
    return blocks_df.selectExpr(
        "block - 1 AS fold",
        "lag(valid_to) OVER (ORDER BY block) AS train_to",
        "valid_from",
        "valid_to",
        "sum(valid_rows) OVER (ORDER BY block) - valid_rows AS train_rows",
        "valid_rows",
    ).where("fold > 0")
