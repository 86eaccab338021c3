"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here the rows are first reduced to
a frequency table ``(groups..., value, weight)``, and ranks come from distributed running totals over that table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_running_totals
from dwellmark.staging import StagedTable, as_staged

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def frequencies(
    frame: DataFrame,
    value: ColumnLike = "value",
    by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Count the occurrences of each value per group. Nulls get weight 0, so all-null groups are preserved.

    Set ``small_groups`` if one task can sort each group: aggregation is skipped and duplicates stay separate rows.
    """
    values = frame.select(*by, as_column(value).cast("double").alias("value"))
    if small_groups:
        return values.withColumn("weight", F.isnotnull("value").cast("bigint"))
    return values.groupBy(*by, "value").agg(F.count("value").alias("weight"))


def percentiles(
    counts: DataFrame | StagedTable,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``value_count`` and the named, linearly interpolated percentiles per group of a frequency table.

    ``small_groups`` is passed to :func:`with_running_totals`.
    """
    table = counts if small_groups else as_staged(counts)
    ranked = with_running_totals(
        table, ["weight"], order_by=["value"], by=by, small_groups=small_groups
    )
    return ranked.groupBy(*by).agg(
        F.sum("weight").alias("value_count"), *_interpolate_percentiles(quantiles)
    )


def describe(
    counts: DataFrame | StagedTable,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, percentiles and max per group of a frequency table."""
    weighted = as_staged(counts).select(
        "*", F.expr("coalesce(value * weight, 0D) AS mass")
    )
    ranked = with_running_totals(
        weighted, ["weight", "mass"], order_by=["value"], by=by
    )
    sum_sq_dev = "if(min(value) < max(value), sum(weight * pow(value - try_divide(total_mass, total_weight), 2)), 0D)"
    return ranked.groupBy(*by).agg(
        F.expr("sum(weight) AS value_count"),
        F.expr("try_divide(sum(mass), sum(weight)) AS mean"),
        F.expr(
            f"if(sum(weight) > 1, sqrt(try_divide({sum_sq_dev}, sum(weight) - 1)), NULL) AS std"
        ),
        F.expr("min(value) AS minimum"),
        *_interpolate_percentiles(quantiles),
        F.expr("max(value) AS maximum"),
    )


def quantile_edges(
    counts: DataFrame | StagedTable, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the sorted, distinct inner edges of ``num_bins`` equal-frequency bins per group of a frequency table."""
    ranked = with_running_totals(
        as_staged(counts), ["weight"], order_by=["value"], by=by
    )
    edges = [
        _value_at(f"({i} * total_weight + {num_bins - 1}) div {num_bins} - 1")
        for i in range(1, num_bins)
    ]
    return ranked.groupBy(*by).agg(
        F.expr(f"array_distinct(array_compact(array({', '.join(edges)}))) AS edges")
    )


def iqr_fences() -> dict[str, Column]:
    """Return the lower and upper IQR outlier bounds, computed from the ``q1`` and ``q3`` columns."""
    return {
        "lower_bound": F.expr(f"q1 - {IQR_MULTIPLIER}D * (q3 - q1)"),
        "upper_bound": F.expr(f"q3 + {IQR_MULTIPLIER}D * (q3 - q1)"),
    }


def box_stats(counts: DataFrame | StagedTable, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group of a frequency table: quartiles, whiskers and outlier count."""
    staged = as_staged(counts)
    with_bounds = attach(
        staged.frame,
        percentiles(staged, QUARTILES, by).withColumns(iqr_fences()),
        by,
        null_safe=True,
    )
    in_bounds = "value BETWEEN lower_bound AND upper_bound"
    return with_bounds.groupBy(*by, "value_count", *QUARTILES).agg(
        F.expr(f"min(if({in_bounds}, value, NULL)) AS whisker_low"),
        F.expr(f"max(if({in_bounds}, value, NULL)) AS whisker_high"),
        F.expr(f"sum(if({in_bounds}, 0, weight)) AS outlier_count"),
    )


def _value_at(position: str) -> str:
    """Build the SQL aggregate for the value at a 0-based position in the group's sorted values."""
    return f"min(if(weight > 0 AND running_weight > {position}, value, NULL))"


def _interpolate_percentiles(quantiles: Mapping[str, float]) -> list[Column]:
    columns = []
    for name, quantile in quantiles.items():
        position = f"({float(quantile)}D * (total_weight - 1))"
        lower = _value_at(f"floor({position})")
        upper = _value_at(f"ceil({position})")
        columns.append(
            F.expr(
                f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
            ).alias(name)
        )
    return columns
