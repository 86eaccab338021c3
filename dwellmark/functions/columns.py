"""Helpers for naming columns and for writing per-column SQL expressions safely."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

ColumnLike = Column | str


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier, since source file headers contain commas, dots and brackets."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def row_hash(df: DataFrame) -> Column:
    """Compute a 64-bit hash of each row. Non-numeric values are cast to string because Spark cannot hash maps."""
    numeric_cols = set(numeric_columns(df))
    exprs = [
        ident(name) if name in numeric_cols else f"string({ident(name)})"
        for name in df.columns
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.expr(f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in exprs)})")


def numeric_columns(df: DataFrame, excluding: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluding
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [f.name for f in df.schema if isinstance(f.dataType, StringType)]
