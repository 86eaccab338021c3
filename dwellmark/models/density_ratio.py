"""Estimate the test-to-training density ratio of each row's features to correct for covariate shift.

The ratio is given by the odds of a classifier that separates test rows from training rows (Bickel et al., 2007). We use
an additive logistic model with a smooth curve per binned feature. It is cross-fitted: each fold is scored by a model
trained on the other folds. A single aggregation counts rows per fold and bin combination. All models, the exact AUC
and the effective sample size are computed from that table, whose size is bounded by the binning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident
from dwellmark.models.logistic import fit_logistic, one_hot_encode, sigmoid
from dwellmark.operators.joins import attach
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import StagedTable, stage

# Keeps every probability strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0


class UniformBins(NamedTuple):
    """Equal-width bins from ``low`` to ``high``. Outliers are clipped to the outer bins to avoid extreme weights."""

    low: float
    high: float
    bins: int

    def bin_of(self, value: Column) -> Column:
        """Return the zero-based bin index of a value. Nulls go to the first bin."""
        index = F.floor(
            (F.least(F.greatest(value, F.lit(self.low)), F.lit(self.high)) - self.low)
            / self.width
        )
        return F.least(index, F.lit(self.bins - 1)).cast("int")

    @property
    def width(self) -> float:
        """The width of a bin."""
        return (self.high - self.low) / self.bins


@dataclass(frozen=True)
class ShiftWeights:
    """Importance weights per fold and bin combination, with summary metrics.

    ``auc`` is the ROC AUC of the train/test classifier, with ties counted as half; 0.5 means no shift. It is None if
    either set is empty. ``effective_rows`` is the weighted training set's effective sample size, or None if that set is
    empty.
    """

    axes: Mapping[str, UniformBins]
    cells: StagedTable
    auc: float | None
    effective_rows: float | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``test_probability`` to the fitted rows and, for training rows, its odds as a ``weight`` with mean 1."""
        bin_cols = _bins(self.axes)
        scored_df = attach(
            df.withColumns(bin_cols), self.cells, ["fold", *bin_cols], weight="_rows"
        ).drop("_rows", *bin_cols)
        return scored_df.withColumn("weight", F.expr("if(is_test = 0, weight, NULL)"))


@dataclass(frozen=True)
class DensityRatio:
    """A density ratio estimator on binned features. ``smoothing`` penalizes curvature, ``ridge`` coefficient size."""

    axes: Mapping[str, UniformBins]
    smoothing: float = 300.0
    ridge: float = 0.05

    def cross_fit(self, df: DataFrame) -> ShiftWeights:
        """Cross-fit the classifier on a DataFrame with the feature columns, ``is_test`` and a ``fold`` index."""
        bin_cols = _bins(self.axes)
        count_exprs = F.expr("count_if(is_test = 0)"), F.expr("count_if(is_test = 1)")
        cell_counts = sorted(
            df.withColumns(bin_cols)
            .groupBy("fold", *bin_cols)
            .agg(*count_exprs)
            .collect()
        )
        table = np.array(cell_counts, np.int64).reshape(-1, len(bin_cols) + 3)
        folds = table[:, 0]
        n_train = table[:, -2].astype(float)
        n_test = table[:, -1].astype(float)

        design = one_hot_encode(
            table[:, 1:-2], [axis.bins for axis in self.axes.values()]
        )
        log_odds = np.zeros(len(table))
        for fold in np.unique(folds):
            fit_mask = folds != fold
            offset = np.log(
                (n_test[fit_mask].sum() + 0.5) / (n_train[fit_mask].sum() + 0.5)
            )
            coefs = fit_logistic(
                design[fit_mask],
                n_test[fit_mask],
                (n_train + n_test)[fit_mask],
                self._penalty(),
                offset,
            )
            log_odds[~fit_mask] = np.clip(
                offset + design[~fit_mask] @ coefs, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
            )

        probability = sigmoid(log_odds)
        odds = probability / (1 - probability)
        weight = odds * (n_train.sum() / (n_train @ odds) if n_train.any() else 1.0)
        results = zip(probability.tolist(), weight.tolist())
        cells = [
            (*cell[:-2], sum(cell[-2:]), *result)
            for cell, result in zip(cell_counts, results)
        ]
        schema = dict.fromkeys(["fold", *bin_cols], "int") | {"_rows": "bigint"}
        scored_df = create_small_table(
            df.sparkSession,
            cells,
            schema | {"test_probability": "double", "weight": "double"},
        )
        effective_sample_size = (
            float(n_train.sum() ** 2 / (n_train @ weight**2)) if n_train.any() else None
        )
        return ShiftWeights(
            self.axes,
            stage(scored_df),
            _weighted_auc(probability, n_train, n_test),
            effective_sample_size,
        )

    def _penalty(self) -> np.ndarray:
        penalty = self.ridge * np.eye(sum(axis.bins for axis in self.axes.values()))
        start = 0
        for axis in self.axes.values():
            second_diff = np.diff(np.eye(axis.bins), 2, axis=0)
            block = slice(start, start + axis.bins)
            penalty[block, block] += self.smoothing * second_diff.T @ second_diff
            start = block.stop
        return penalty


def _bins(axes: Mapping[str, UniformBins]) -> dict[str, Column]:
    return {
        f"_bin_{index}": axis.bin_of(F.col(ident(name)))
        for index, (name, axis) in enumerate(axes.items())
    }


def _weighted_auc(
    scores: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> float | None:
    if not (negatives.any() and positives.any()):
        return None
    _, rank = np.unique(scores, return_inverse=True)
    tied_negatives = np.bincount(rank, negatives)
    tied_positives = np.bincount(rank, positives)
    negatives_below = np.cumsum(tied_negatives) - tied_negatives / 2
    return float(tied_positives @ negatives_below / (negatives.sum() * positives.sum()))
