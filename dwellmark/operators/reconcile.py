"""Reconciliation checks to run on two tables before a join, union or submission."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.errors import DataCheckError
from dwellmark.functions.columns import ident, sql_literal
from dwellmark.sources.tables import create_small_table

SHAPE_COLUMNS = {
    "left_table": "string",
    "right_table": "string",
    "left_rows": "bigint",
    "right_rows": "bigint",
    "left_columns": "int",
    "right_columns": "int",
    "verdict": "string",
    "left_only": "array<string>",
    "right_only": "array<string>",
}

# Keyed by (row counts match, column counts match).
_VERDICTS = {
    (True, True): "both",
    (True, False): "rows_only",
    (False, True): "columns_only",
    (False, False): "neither",
}


def compare_shapes(
    tables: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare the row and column counts of each pair of tables, and list the columns found on only one side."""
    spark = next(iter(tables.values())).sparkSession
    row_counts = dict(
        zip(tables, run_concurrently(spark, *[df.count for df in tables.values()]))
    )
    report = []
    for left, right in pairs:
        left_cols = set(tables[left].columns)
        right_cols = set(tables[right].columns)
        num_rows = (row_counts[left], row_counts[right])
        num_cols = (len(left_cols), len(right_cols))
        verdict = _VERDICTS[num_rows[0] == num_rows[1], num_cols[0] == num_cols[1]]
        column_diffs = sorted(left_cols - right_cols), sorted(right_cols - left_cols)
        report.append((left, right, *num_rows, *num_cols, verdict, *column_diffs))
    return create_small_table(spark, report, SHAPE_COLUMNS)


def list_coverage(df: DataFrame, column: str, expected: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and ``status`` (listed, unlisted or absent) of each expected or observed value."""
    expected_df = create_small_table(
        df.sparkSession,
        [(value, 0) for value in expected],
        {column: "string", "rows": "int"},
    )
    counts_df = (
        df.select(column, F.lit(1))
        .toDF(column, "rows")
        .union(expected_df)
        .groupBy(column)
        .sum("rows")
    )
    status = (
        F.when(F.col("row_count") == 0, "absent")
        .when(F.col(column).isin(*expected), "listed")
        .otherwise("unlisted")
    )
    return (
        counts_df.toDF(column, "row_count")
        .dropna()
        .select(column, status.alias("status"), "row_count")
    )


def check_submission(
    submission_df: DataFrame,
    template_df: DataFrame,
    key_col: str = "row_id",
    price_col: str = "target",
) -> DataFrame:
    """Validate predictions against their template, returning ``(check_name, violations, passed)`` for seven checks.

    Any schema is accepted; a missing key or price column is treated as all null.
    """
    actual_types = dict(submission_df.dtypes)
    expected_types = dict(template_df.dtypes)
    key_expr, price_expr = (
        ident(name) if name in actual_types else "NULL" for name in (key_col, price_col)
    )
    is_valid_price = (
        f"try_cast(string({price_expr}) AS DOUBLE) BETWEEN 4.9E-324D AND 1.79E308D"
    )
    actual_df = submission_df.selectExpr(
        f"try_cast({key_expr} AS {expected_types[key_col]}) AS id",
        "1 AS sent",
        "0 AS asked",
        f"if({is_valid_price}, 0, 1) AS bad",
    )
    expected_df = template_df.selectExpr(
        f"{ident(key_col)} AS id", "0 AS sent", "1 AS asked", "0 AS bad"
    )
    id_counts_df = (
        actual_df.union(expected_df)
        .groupBy("id")
        .agg(*[F.sum(name).alias(name) for name in ("sent", "asked", "bad")])
    )
    violations = {
        "columns": len(actual_types.keys() ^ expected_types.keys()),
        "types": sum(
            actual_types[name] != expected_types[name]
            for name in actual_types.keys() & expected_types.keys()
        ),
        "row_count": "abs(sum(sent) - sum(asked))",
        "missing_ids": "count_if(sent = 0)",
        "extra_ids": "count_if(asked = 0)",
        "repeated_ids": "count_if(sent > 1)",
        "bad_targets": "sum(bad)",
    }
    check_exprs = [
        f"struct({sql_literal(name)} AS check_name, coalesce({count}, 0L) AS violations)"
        for name, count in violations.items()
    ]
    results_df = id_counts_df.selectExpr(
        f"array({', '.join(check_exprs)}) AS checks"
    ).select(F.inline("checks"))
    return results_df.selectExpr("*", "violations = 0 AS passed")


def require_equal(description: str, expected: object, actual: object) -> None:
    """Raise ``DataCheckError`` if two counts, or two sets of counts, differ."""
    if expected != actual:
        raise DataCheckError(f"{description}: expected {expected}, found {actual}")
