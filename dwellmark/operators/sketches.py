"""Single-pass approximate aggregates from mergeable sketches, for when exact results would shuffle too much data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, sql_literal
from dwellmark.operators.joins import attach
from dwellmark.operators.quantiles import iqr_fences
from dwellmark.operators.reshape import stack_columns
from dwellmark.staging import stage

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_500
# Grouped aggregations hold one sketch per group, so they trade accuracy for smaller sketches.
GROUP_RANK_ACCURACY = 500
# Distinct-count sketches keep 2^14 hashes: exact up to that many values, with a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14


def estimate_median(column: str) -> Column:
    """Return an aggregate expression for the approximate median, which is always one of the group's values."""
    return F.percentile_approx(column, 0.5, GROUP_RANK_ACCURACY)


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and the approximate percentile (``estimate``) for each column and percent."""
    return (
        _quantile_sketches(df, columns, [percent / 100 for percent in percents])
        .select("*", F.posexplode(F.lit(list(percents))).alias("index", "percent"))
        .selectExpr(
            "column_name", "percent", "value_count", "get(estimate, index) AS estimate"
        )
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``value_count`` and a distinct-count estimate that depends only on its value set."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch_expr = f"theta_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {DISTINCT_SKETCH_BITS})"
    estimates_df = _aggregate_per_column(
        df, columns, f"theta_sketch_estimate({sketch_expr})"
    )
    return estimates_df.withColumnRenamed("estimate", "distinct_estimate")


def estimate_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's IQR bounds from approximate quartiles, with exact outlier counts below and above them."""
    quartiles_df = _quantile_sketches(df, columns, [0.25, 0.75]).selectExpr(
        "column_name", "value_count", "get(estimate, 0) AS q1", "get(estimate, 1) AS q3"
    )
    bounds = stage(quartiles_df.withColumns(iqr_fences()))
    outlier_counts_df = (
        attach(stack_columns(df, columns), bounds, ["column_name"])
        .groupBy("column_name")
        .agg(
            F.expr("count_if(value < lower_bound) AS below_count"),
            F.expr("count_if(value > upper_bound) AS above_count"),
        )
    )
    return bounds.frame.join(outlier_counts_df, "column_name", "left").fillna(
        0, ["below_count", "above_count"]
    )


def _quantile_sketches(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in quantiles)
    return _aggregate_per_column(
        df,
        columns,
        f"percentile_approx(double({{0}}), array({quantiles_sql}), {RANK_ACCURACY})",
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Apply a SQL aggregate template (``{0}`` is the column) to all columns at once, returning one row per column."""
    agg_exprs = [
        f"struct({sql_literal(name)} AS column_name, count({ident(name)}) AS value_count, "
        f"{agg_template.format(ident(name))} AS estimate)"
        for name in columns
    ]
    return df.selectExpr(f"array({', '.join(agg_exprs)}) AS results").select(
        F.inline("results")
    )
