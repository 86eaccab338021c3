"""Null imputation using training set statistics.

Each operator takes the rows to impute separately from the rows to fit on, so test data never leaks into fill values.
It adds a ``<column>_filled`` indicator that is true where a null was imputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, sql_literal
from dwellmark.functions.numbers import has_multiple_values
from dwellmark.operators.joins import attach
from dwellmark.operators.quantiles import frequencies, percentiles
from dwellmark.operators.reshape import stack_columns


def most_frequent_values(frame: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's non-null mode, breaking ties by lowest value, or None if it has no non-null values."""
    counts = frame.groupingSets([[name] for name in columns], *columns).agg(
        F.expr("-count(*) AS _rarity")
    )
    mode_exprs = [
        f"min(if({ident(name)} IS NULL, NULL, struct(_rarity, {ident(name)} AS value))).value"
        for name in columns
    ]
    return dict(zip(columns, counts.selectExpr(*mode_exprs).first()))


def fill_with_mode(
    frame: DataFrame, fitted_on: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute nulls in each column with its mode."""
    return _fill(
        frame,
        {
            name: F.lit(mode)
            for name, mode in most_frequent_values(fitted_on, columns).items()
        },
    )


def group_centres(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str], statistic: str
) -> DataFrame:
    """Compute each column's exact ``median`` or ``mean`` per group, as ``<column>_centre``."""
    if statistic == "mean":
        return frame.groupBy(*by).agg(
            *[F.avg(name).alias(f"{name}_centre") for name in columns]
        )
    if statistic != "median":
        raise ValueError(f"statistic must be 'median' or 'mean', not {statistic!r}")
    group_keys = [*by, "column_name"]
    values = stack_columns(frame, columns, keep=by).where("value IS NOT NULL")
    medians = percentiles(
        frequencies(values, by=group_keys), {"median": 0.5}, group_keys
    )
    pivot_exprs = [
        F.expr(f"max(if(column_name = {sql_literal(name)}, median, NULL))").alias(
            f"{name}_centre"
        )
        for name in columns
    ]
    return medians.groupBy(*by).agg(*pivot_exprs)


def fill_by_group(
    frame: DataFrame,
    fitted_on: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    statistic: str = "median",
) -> DataFrame:
    """Impute nulls with the group's ``median`` or ``mean``; groups with no training values keep their nulls."""
    stat_columns = {name: f"{name}_centre" for name in columns}
    with_stats = attach(frame, group_centres(fitted_on, columns, by, statistic), by)
    return _fill(
        with_stats,
        {name: F.col(stat_column) for name, stat_column in stat_columns.items()},
    ).drop(*stat_columns.values())


def fill_by_regression(
    frame: DataFrame, fitted_on: DataFrame, column: str, predictor: str
) -> DataFrame:
    """Impute nulls by least-squares linear regression on ``predictor``; nulls remain if the fit is undefined."""
    slope, intercept = (
        fitted_on.dropna(subset=[column, predictor])
        .agg(
            F.when(has_multiple_values(predictor), F.regr_slope(column, predictor)),
            F.regr_intercept(column, predictor),
        )
        .first()
    )
    return _fill(
        frame,
        {
            column: (
                F.lit(None) if slope is None else F.col(predictor) * slope + intercept
            )
        },
    )


def _fill(frame: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    imputed = {name: F.coalesce(name, value) for name, value in fill_values.items()}
    indicators = {
        f"{name}_filled": F.isnull(name) & F.isnotnull(value)
        for name, value in fill_values.items()
    }
    return frame.withColumns({**imputed, **indicators})
