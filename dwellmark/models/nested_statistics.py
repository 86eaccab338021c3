"""Ordered target statistics for hierarchical categories, adjusted for market drift.

Flat target encoding has three problems: it merges same-named categories in different locations, an unseen category
falls back to the global mean instead of its parent, and it lags a rising market. This module expresses each label as a
premium over its period mean, keys each category by its full path, and shrinks each level towards its parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident
from dwellmark.models.target_statistics import (
    EXACT_LABEL_TYPE,
    TargetStatistics,
    as_category,
)
from dwellmark.operators.joins import attach
from dwellmark.staging import stage


@dataclass(frozen=True)
class HierarchicalSmoothing:
    """Smooths towards the parent premium by ``parent_weight`` pseudo-rows. The market mean spans ``market_periods``."""

    parent_weight: float = 1.0
    market_periods: int = 6

    def __post_init__(self) -> None:
        if self.parent_weight <= 0 or self.market_periods < 1:
            raise ValueError(
                "The parent needs a positive weight, and the market at least one period"
            )

    def fit(
        self, history_df: DataFrame, path: Sequence[str], period_col: str
    ) -> NestedStatistics:
        """Fit on rows with a non-null ``label`` and period. ``path`` lists the hierarchy columns, coarsest first."""
        train_df = history_df.select(
            "label", F.col(ident(period_col)).alias("_when"), *map(ident, path)
        )
        train_df = train_df.dropna(subset=["label", "_when"])
        agg_exprs = F.count("*").alias("_rows"), F.sum(
            F.col("label").cast(EXACT_LABEL_TYPE)
        ).alias("_sum")
        totals = stage(train_df.groupBy("_when").agg(*agg_exprs))
        premium = F.expr("label - double(_sum) / _rows")
        centred = attach(train_df, totals, ["_when"], weight="_rows").withColumns(
            {"label": premium, **_level_keys(path)}
        )
        premiums = TargetStatistics.fit(
            centred, list(_level_keys(path)), "_when", prior_weight=0
        )
        return NestedStatistics(self, list(path), period_col, totals.frame, premiums)


@dataclass(frozen=True)
class NestedStatistics:
    """A fitted hierarchical encoder: label totals in ``periods``, and ``premiums`` for each level of ``path``."""

    nesting: HierarchicalSmoothing
    path: Sequence[str]
    period: str
    periods: DataFrame
    premiums: TargetStatistics

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``market``, plus ``<name>_count`` and ``<name>_premium`` for each level, using only earlier periods.

        ``market`` is the mean label over the latest non-empty periods, or null without history. An unseen category
        falls back to its parent's premium, or to 0 at the top level. Null categories are treated as the empty string.
        """
        keys = _level_keys(self.path)
        parent_weight = self.nesting.parent_weight
        keyed = df.withColumns({"_when": F.col(ident(self.period)), **keys})
        unsmoothed = self.premiums.transform(keyed)
        encoded = attach(
            unsmoothed,
            self._markets(keyed),
            ["_when"],
            null_safe=True,
            weight="_asking",
        )
        level_cols, premium = [], F.lit(0.0)
        for name, key in zip(self.path, keys):
            count = F.col(f"{key}_count")
            category_mean = F.coalesce(f"{key}_mean", F.lit(0.0))
            premium = (count * category_mean + parent_weight * premium) / (
                count + parent_weight
            )
            level_cols += [
                count.alias(f"{name}_count"),
                premium.alias(f"{name}_premium"),
            ]
        return encoded.select(*map(ident, df.columns), "market", *level_cols)

    def _markets(self, df: DataFrame) -> DataFrame:
        """Return ``market`` and the row count ``_asking`` per input period. The windows run on one row per period."""
        rolling_window = Window.orderBy("_when").rowsBetween(
            1 - self.nesting.market_periods, 0
        )
        rolling_mean = F.sum("_sum").over(rolling_window).cast("double") / F.sum(
            "_rows"
        ).over(rolling_window)
        counts_df = df.groupBy("_when").agg(F.count("*").alias("_asking"))
        joined = counts_df.join(
            self.periods.select("_when", rolling_mean.alias("closing")), "_when", "full"
        )
        history_window = Window.orderBy("_when").rowsBetween(
            Window.unboundedPreceding, -1
        )
        market = (
            F.last("closing", ignorenulls=True).over(history_window).alias("market")
        )
        return joined.select("_when", "_asking", market).where("_asking > 0")


def _level_keys(path: Sequence[str]) -> dict[str, Column]:
    """Build a string key for each level that identifies a category by its full path from the top level."""
    exprs = [as_category(name) for name in path]
    return {
        f"_level{n}": F.expr(f"to_json(array({', '.join(exprs[:n])}))")
        for n in range(1, len(exprs) + 1)
    }
