"""Pivot and unpivot helpers. In long format, one small aggregation covers any number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.errors import DataCheckError
from dwellmark.functions.columns import ident, sql_literal
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import StagedTable, stage


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``(keep..., column_name, value)`` rows, retaining nulls."""
    value_cols = [
        F.expr(f"CAST({ident(name)} AS {data_type}) AS {ident(name)}")
        for name in columns
    ]
    return df.unpivot(list(keep), value_cols, "column_name", "value")


def fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each column missing from ``stats_df``, with 0 for the ``zero`` statistics and null for the rest."""
    columns_df = create_small_table(
        stats_df.sparkSession, [(name,) for name in columns], {"column_name": "string"}
    )
    return columns_df.join(stats_df, "column_name", "left").fillna(0, list(zero))


def pivot_cells(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    aliases: Mapping[str, str],
) -> StagedTable:
    """Pivot to one row per ``index_cols`` key; ``aliases`` maps the labels in ``pivot_col`` to output column names.

    Raises ``DataCheckError`` on a duplicate key and label, rather than picking one of its values.
    """
    predicates = {
        name: f"{ident(pivot_col)} = {sql_literal(label)}"
        for label, name in aliases.items()
    }
    pivot_exprs = [
        F.expr(f"max(if({predicate}, {ident(value_col)}, NULL))").alias(name)
        for name, predicate in predicates.items()
    ]
    has_duplicates = F.expr(
        " OR ".join(f"count_if({predicate}) > 1" for predicate in predicates.values())
    ).alias("_repeated")
    first_duplicate_key = F.min(
        F.when(F.col("_repeated"), F.to_json(F.struct(*index_cols)))
    )
    pivoted = stage(
        df.groupBy(*index_cols).agg(*pivot_exprs, has_duplicates),
        repeated=first_duplicate_key,
    )
    if pivoted.metrics["repeated"]:
        raise DataCheckError(
            f"A {pivot_col} occurs more than once for {pivoted.metrics['repeated']}"
        )
    return pivoted.select(*index_cols, *aliases.values())
