"""Exact Shapley values for boosted symmetric trees, against a background dataset of any size.

A feature's Shapley value is its marginal contribution to the prediction, averaged over all orders of replacing a
background row's features with the explained row's. In a symmetric tree the leaf index encodes every split outcome, so
the leaf of any such hybrid row follows from the two rows' leaves. Counting background rows per leaf once therefore
covers all row pairs, and the contributions reduce to a lookup table per tree that is evaluated on the executors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.errors import DataCheckError
from dwellmark.models.boosting import BoostedModel, Tree


@dataclass(frozen=True)
class ShapleyContributions:
    """The mean background prediction (``base``) and each feature's contributions by tree and leaf (``credits``)."""

    model: BoostedModel
    base: float
    credits: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls, model: BoostedModel, background_df: DataFrame, features: Sequence[str]
    ) -> ShapleyContributions:
        """Fit on all background rows in one aggregation. ``features`` must include every feature used in a split."""
        counts = np.zeros((len(model.trees), len(model.trees[0].leaves)))
        leaves_df = background_df.select(
            F.posexplode(model.leaves()).alias("tree", "leaf")
        )
        for tree, leaf, row_count in (
            leaves_df.groupBy("tree", "leaf").count().collect()
        ):
            counts[tree, leaf] = row_count
        if not counts.any():
            raise DataCheckError("An explanation needs sales to compare with")

        base = model.base
        contributions = {name: np.zeros_like(counts) for name in features}
        for tree_index, (tree, leaf_probs) in enumerate(
            zip(model.trees, counts / counts[0].sum())
        ):
            base += float(leaf_probs @ tree.leaves)
            for name, values in _tree_contributions(tree, leaf_probs).items():
                contributions[name][tree_index] = values
        return cls(model, base, contributions)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``base`` and ``<feature>_effect`` columns, which sum to the prediction. Unused features get 0."""
        effects = {
            f"{name}_effect": _sum_contributions(values, "_leaves")
            for name, values in self.credits.items()
        }
        leaves_df = df.withColumn("_leaves", self.model.leaves())
        return leaves_df.withColumns({"base": F.lit(self.base), **effects}).drop(
            "_leaves"
        )


def _tree_contributions(tree: Tree, leaf_probs: np.ndarray) -> dict[str, np.ndarray]:
    """Compute a tree's Shapley values by feature and leaf, given the fraction of background rows in each leaf."""
    shape = (2,) * len(tree.splits)
    leaf_values, leaf_probs = np.reshape(tree.leaves, shape), leaf_probs.reshape(shape)

    def compute_expectation(coalition: Collection[str]) -> np.ndarray:
        fixed_axes = tuple(
            axis for axis, split in enumerate(tree.splits) if split.feature in coalition
        )
        background_axes = tuple(
            axis for axis in range(len(shape)) if axis not in fixed_axes
        )
        return (leaf_values * leaf_probs.sum(fixed_axes, keepdims=True)).sum(
            background_axes, keepdims=True
        )

    contributions = {split.feature: np.zeros(shape) for split in tree.splits}
    for name, size in itertools.product(contributions, range(len(contributions))):
        weight = 1 / (len(contributions) * math.comb(len(contributions) - 1, size))
        for coalition in itertools.combinations(
            [other for other in contributions if other != name], size
        ):
            contributions[name] += weight * (
                compute_expectation({*coalition, name}) - compute_expectation(coalition)
            )
    return {name: values.ravel() for name, values in contributions.items()}


def _sum_contributions(contributions: np.ndarray, leaves_col: str) -> Column:
    """Sum a feature's contributions over a row's leaves. Most trees do not split on the feature and are skipped."""
    lookups = {
        tree: ", ".join(f"{x!r}D" for x in row)
        for tree, row in enumerate(contributions.tolist())
        if any(row)
    }
    terms = ", ".join(
        f"array({lookup})[{leaves_col}[{tree}]]" for tree, lookup in lookups.items()
    )
    return F.expr(
        f"aggregate(array({terms or '0D'}), 0D, (sum, credit) -> sum + credit)"
    )
