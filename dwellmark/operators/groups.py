"""Group-level statistics and consistency checks.

All operators use two-stage aggregation or fixed-size state, and none uses a window over the group. This avoids task
skew even when a single group holds a third of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, sql_literal, alias_columns
from dwellmark.operators.joins import attach
from dwellmark.operators.reshape import stack_columns
from dwellmark.staging import stage


def with_group_stats(
    frame: DataFrame,
    by: Sequence[str],
    stats: Mapping[str, Column],
    fitted_on: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Add group aggregates to each row, computed over ``fitted_on`` if given, otherwise over ``frame``."""
    if fitted_on is not None:
        return attach(
            frame,
            fitted_on.groupBy(*by).agg(*alias_columns(stats)),
            by,
            null_safe=null_safe,
        )
    group_stats = frame.groupBy(*by).agg(
        *alias_columns(stats), F.count("*").alias("_group_rows")
    )
    return attach(
        frame, group_stats, by, null_safe=null_safe, weight="_group_rows"
    ).drop("_group_rows")


def group_modes(
    frame: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str
) -> DataFrame:
    """Return the per-group mode of each numeric column, ignoring nulls and breaking ties by lowest value.

    Each row represents ``weight`` occurrences. Spark's ``mode`` would hold all of a group's distinct values in memory.
    """
    values = stack_columns(frame, columns, keep=[*by, weight])
    value_counts = values.groupBy(*by, "column_name", "value").agg(
        F.expr(f"-sum({ident(weight)}) AS rarity")
    )
    types = dict(frame.dtypes)
    mode_exprs = [
        f"CAST(min(if(column_name = {sql_literal(name)} AND value IS NOT NULL, struct(rarity, value), NULL)).value "
        f"AS {types[name]}) AS {ident(name)}"
        for name in columns
    ]
    return value_counts.groupBy(*by).agg(*map(F.expr, mode_exprs))


def inconsistent_groups(
    frame: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str
) -> DataFrame:
    """Return groups where any column has multiple distinct values or only nulls, listed in ``conflicting_columns``."""
    conflicts = [
        f"if(min({ident(name)}) = max({ident(name)}), NULL, {sql_literal(name)})"
        for name in sorted(columns)
    ]
    conflicting_columns = F.expr(
        f"array_compact(array({', '.join(conflicts)})) AS conflicting_columns"
    )
    return (
        frame.groupBy(*by)
        .agg(conflicting_columns, F.sum(weight).alias(weight))
        .where("size(conflicting_columns) > 0")
    )


def filter_mixed_groups(frame: DataFrame, by: Sequence[str], flag: str) -> DataFrame:
    """Return the rows of groups that contain both true and false values of ``flag``.

    Assumes the flag is rarely true: flagged groups are found first, and only their rows are processed further.
    """
    flagged_keys = frame.where(F.col(flag)).select(*by).distinct()
    candidates = stage(attach(frame, flagged_keys, by, how="left_semi")).frame
    return attach(
        candidates,
        candidates.where(~F.col(flag)).select(*by).distinct(),
        by,
        how="left_semi",
    )


def multi_valued_groups(frame: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return groups with multiple distinct non-null ``values`` in a low-cardinality column, and their ``row_count``."""
    value_counts = frame.groupBy(*by, column).count()
    values = F.sort_array(F.collect_list(column)).alias("values")
    return (
        value_counts.groupBy(*by)
        .agg(values, F.sum("count").alias("row_count"))
        .where(F.size("values") > 1)
    )
