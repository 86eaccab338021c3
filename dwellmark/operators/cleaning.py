"""Data cleaning operators for placeholder values, sparse columns and outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, sql_literal
from dwellmark.operators.quantiles import (
    QUARTILES,
    iqr_fences,
    frequencies,
    percentiles,
)

DEFAULT_MAX_NULL_SHARE = 0.9


def filter_missing(
    frame: DataFrame, columns: Sequence[str], how: str = "any"
) -> DataFrame:
    """Return the rows where ``any``, ``all`` or ``none`` of the columns are null."""
    predicate, logical_op = {
        "any": ("IS NULL", " OR "),
        "all": ("IS NULL", " AND "),
        "none": ("IS NOT NULL", " AND "),
    }[how]
    return frame.where(
        logical_op.join(f"{ident(name)} {predicate}" for name in columns)
    )


def clear_placeholders(frame: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    """Replace values that exactly match their column's placeholder with null."""
    return frame.withColumns(
        {
            name: F.nullif(ident(name), F.lit(text))
            for name, text in placeholders.items()
        }
    )


def screen_sparse_columns(
    frame: DataFrame,
    placeholders: Mapping[str, str],
    max_null_share: float = DEFAULT_MAX_NULL_SHARE,
    max_null_count: int | None = None,
) -> DataFrame:
    """Return each column's placeholder count, null count (including placeholders) and ``kept`` flag.

    The inclusive threshold for keeping a column is ``max_null_count`` if given, otherwise ``max_null_share``.
    """
    stat_exprs = []
    for name in frame.columns:
        placeholder_count = (
            f"count_if({ident(name)} = {sql_literal(placeholders[name])})"
            if name in placeholders
            else "0L"
        )
        null_count = f"count(*) - count({ident(name)}) + {placeholder_count}"
        stat_exprs.append(
            f"struct({sql_literal(name)} AS column_name, {placeholder_count} AS placeholder_count, {null_count} AS null_count)"
        )
    counts = frame.selectExpr(
        f"array({', '.join(stat_exprs)}) AS facts", "count(*) AS row_count"
    )
    within_limit = (
        F.coalesce("null_share", F.lit(0.0)) <= max_null_share
        if max_null_count is None
        else F.col("null_count") <= max_null_count
    )
    return (
        counts.select(F.inline("facts"), "row_count")
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
        .withColumn("kept", within_limit)
        .drop("row_count")
    )


def drop_sparse_columns(frame: DataFrame, null_stats: DataFrame) -> DataFrame:
    """Drop the columns whose ``kept`` flag is false in ``null_stats``."""
    return frame.drop(
        *[row.column_name for row in null_stats.where("NOT kept").collect()]
    )


def within_fences(fitted_on: DataFrame, column: str) -> Column:
    """Return a predicate for values within the 1.5 IQR fences, using the exact quartiles of ``fitted_on``."""
    bounds = (
        percentiles(frequencies(fitted_on, column), QUARTILES)
        .withColumns(iqr_fences())
        .first()
    )
    return F.col(column).between(F.lit(bounds.lower_bound), F.lit(bounds.upper_bound))
