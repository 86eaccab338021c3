"""Column-level data profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, sql_literal, numeric_columns
from dwellmark.functions.numbers import correlation, rounded_ratio
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.operators.reshape import fill_missing_column_stats, stack_columns
from dwellmark.staging import stage


def column_roles(
    frame: DataFrame, ids: Collection[str] = (), codes: Collection[str] = ()
) -> dict[str, str]:
    """Classify each column for modelling as ``id``, ``continuous`` (numeric) or ``categorical`` (text and codes)."""
    numeric = numeric_columns(frame, excluding=codes)
    return {
        name: (
            "id" if name in ids else "continuous" if name in numeric else "categorical"
        )
        for name in frame.columns
    }


def column_counts(frame: DataFrame) -> DataFrame:
    """Return each column's 0-based ``position``, ``data_type`` and ``non_null_count``, with the total ``row_count``."""
    column_stats = [
        f"struct({sql_literal(name)} AS column_name, {position} AS position, {sql_literal(data_type)} AS data_type, "
        f"count(*) AS row_count, count({ident(name)}) AS non_null_count)"
        for position, (name, data_type) in enumerate(frame.dtypes)
    ]
    return frame.selectExpr(f"array({', '.join(column_stats)}) AS facts").select(
        F.inline("facts")
    )


def null_profile(frame: DataFrame) -> DataFrame:
    """Return each column's 0-based ``position``, ``null_count``, and ``null_pct`` rounded to two decimals."""
    counts = column_counts(frame).withColumn(
        "null_count", F.expr("row_count - non_null_count")
    )
    null_pct = rounded_ratio(F.expr("100 * null_count"), "row_count", 2)
    return counts.select(
        "column_name", "position", "null_count", null_pct.alias("null_pct")
    )


def rank_columns_by_nulls(frame: DataFrame) -> DataFrame:
    """Return the null profile of columns with nulls, ranked by descending ``null_pct``, then by column position."""
    rank = F.row_number().over(Window.orderBy(F.desc("null_pct"), "position"))
    return (
        null_profile(frame)
        .where("null_count > 0")
        .withColumn("report_rank", rank)
        .drop("position")
    )


def joint_null_counts(
    frame: DataFrame, first_col: str, second_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's rows, and those with a null in the first column, the second column, and both."""
    return frame.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(first_col)).alias(f"{first_col}_nulls"),
        F.count_if(F.isnull(second_col)).alias(f"{second_col}_nulls"),
        F.count_if(F.isnull(first_col) & F.isnull(second_col)).alias("both_nulls"),
    )


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and ``value_rank`` per column and non-null value; rank by descending count, then value."""
    values = stack_columns(frame, columns, "string").where("value IS NOT NULL")
    counts = values.groupBy("column_name", "value").agg(
        F.count("*").alias("value_count")
    )
    staged = stage(counts.selectExpr("*", "-value_count AS rarity"))
    return with_row_numbers(
        staged, "value_rank", order_by=["rarity", "value"], by=["column_name"]
    ).drop("rarity")


def bin_number(column: str, width: float, num_bins: int) -> Column:
    """Assign values to bins 1 to ``num_bins``, starting at 0 in steps of ``width``.

    The last bin includes its upper edge. Bins 0 and ``num_bins + 1`` hold underflow and overflow.
    """
    value = ident(column)
    upper_edge = f"{float(width * num_bins)}D"
    return F.expr(f"""
        CASE WHEN {value} < 0 THEN 0
             WHEN {value} > {upper_edge} THEN {num_bins + 1}
             WHEN {value} = {upper_edge} THEN {num_bins}
             ELSE int({value} / {float(width)}D) + 1 END""")


def histogram(frame: DataFrame, column: str, width: float, num_bins: int) -> DataFrame:
    """Return the ``row_count`` and ``share`` of all rows for each :func:`bin_number`, including empty bins."""
    counts = frame.groupBy(bin_number(column, width, num_bins).alias("bin")).count()
    bin_counts_sql = ", ".join(
        f"coalesce(sum(count) FILTER (WHERE bin = {i}), 0)" for i in range(num_bins + 2)
    )
    return (
        counts.selectExpr(f"array({bin_counts_sql}) AS counts", "sum(count) AS total")
        .selectExpr("posexplode(counts) AS (bin, row_count)", "total")
        .selectExpr("bin", "row_count", "try_divide(row_count, total) AS share")
    )


def correlation_profile(
    frame: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation and correlation with ``target_col``.

    Only rows where both the column and ``target_col`` are present are included.
    """
    pairs = stack_columns(frame, columns, keep=[target_col]).dropna(
        subset=["value", target_col]
    )
    stats = pairs.groupBy("column_name").agg(
        F.expr("count(*) AS pair_count"),
        F.expr("avg(value) AS mean"),
        F.expr("stddev_samp(value) AS std"),
        correlation("value", target_col).alias("correlation"),
    )
    return fill_missing_column_stats(stats, columns, zero=["pair_count"])
