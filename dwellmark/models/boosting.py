"""Gradient boosting with native missing-value handling and patience-based early stopping, which Spark ML lacks.

Trees are symmetric (oblivious): all nodes at a level share one split. Each level needs one pass to sum residuals by
leaf, feature and bin, and only that histogram is collected. A fitted model is a plain column expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.errors import DataCheckError
from dwellmark.functions.columns import ident
from dwellmark.models.bin_blocks import BinnedDataset, BinSplit
from dwellmark.operators.quantiles import frequencies, quantile_edges
from dwellmark.sources import files
from dwellmark.staging import stage

# Labels and leaf values are rounded to multiples of 1 / scale. Sums of such doubles are exact, so the model does not
# depend on row order or partitioning.
_QUANTIZATION_SCALE = 2**20

BinEdges = Mapping[str, Sequence[float]]


class Split(NamedTuple):
    """A tree split. Values greater than ``above``, if set, go right; nulls go right if ``missing_right``."""

    feature: str
    above: float | None
    missing_right: bool

    def sql(self) -> str:
        """Return a SQL expression that evaluates to 1 for the right child and 0 for the left."""
        is_above = (
            "false"
            if self.above is None
            else f"{ident(self.feature)} > double('{self.above!r}')"
        )
        return f"if(isnull({ident(self.feature)}), {int(self.missing_right)}, int({is_above}))"


class Tree(NamedTuple):
    """A symmetric tree. The split outcomes, from the root down, form the bits of a row's index into ``leaves``."""

    splits: Sequence[Split]
    leaves: Sequence[float]

    def sql(self) -> str:
        """Return a SQL expression for a row's leaf value."""
        return f"array({', '.join(f'{value!r}D' for value in self.leaves)})[{_leaf_sql(self.splits)}]"


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model with the trees up to the best round and the validation RMSE of every training round."""

    base: float
    trees: Sequence[Tree]
    watched_rmse: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is finite for any feature values."""
        outputs = f"array({', '.join(tree.sql() for tree in self.trees)})"
        return df.withColumn(
            "prediction",
            F.expr(f"aggregate({outputs}, {self.base!r}D, (sum, leaf) -> sum + leaf)"),
        )

    def leaves(self) -> Column:
        """Return an array column of the row's leaf index in each tree."""
        return F.expr(
            f"array({', '.join(_leaf_sql(tree.splits) for tree in self.trees)})"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        files.write_record(spark, f"{path}/boosted_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a saved model."""
        record = files.read_record(spark, f"{path}/boosted_model.json")
        trees = [
            Tree([Split(*split) for split in splits], leaves)
            for splits, leaves in record.pop("trees")
        ]
        return cls(trees=trees, **record)


@dataclass(frozen=True)
class Boosting:
    """Adds trees until validation RMSE has not improved for ``patience`` rounds or ``most_rounds`` is reached."""

    most_rounds: int = 100
    patience: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 48
    # L2 regularization: shrinks each leaf value towards 0 as if the leaf had this many extra zero-residual rows.
    leaf_prior_rows: float = 5.0

    def __post_init__(self) -> None:
        if min(asdict(self).values()) <= 0 or self.bins < 2:
            raise ValueError(
                "All settings of boosting must be positive, and a feature needs two bins"
            )

    def fit(
        self, train_df: DataFrame, val_df: DataFrame, features: Sequence[str]
    ) -> BoostedModel:
        """Fit ``label`` with squared-error loss, ignoring null labels. ``val_df`` is only used for early stopping."""
        train_df, val_df = (df.where("label IS NOT NULL") for df in (train_df, val_df))
        edges = self._bin_edges(train_df, features)
        columns = [
            f"rint(label * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE} AS _label",
            *[f"double({ident(name)})" for name in edges],
        ]
        combined_df = train_df.selectExpr("0 AS _watched", *columns).union(
            val_df.selectExpr("1", *columns)
        )
        moments = {
            f"moment_{power}": F.expr(f"sum(_watched * pow(_label, {power}))")
            for power in range(3)
        }
        staged = stage(
            combined_df, mean=F.expr("avg(if(_watched = 0, _label, NULL))"), **moments
        )
        val_count, val_sum, val_sum_squares = (staged.metrics[name] for name in moments)
        if staged.metrics["mean"] is None or not val_count:
            raise DataCheckError("Boosting needs sales to fit on and sales to watch")

        base = round(staged.metrics["mean"] * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
        binned = BinnedDataset.pack(staged, list(edges.values()), self.bins).minus(
            [], [base]
        )
        squared_error = val_sum_squares - 2 * base * val_sum + val_count * base**2
        trees = []
        rmse_history = []
        while True:
            tree, error_delta = self._grow(binned, edges)
            squared_error += error_delta
            trees.append(tree)
            rmse_history.append(math.sqrt(max(squared_error, 0.0) / val_count))
            best_round = 1 + rmse_history.index(min(rmse_history))
            if len(trees) == min(best_round + self.patience, self.most_rounds):
                return BoostedModel(base, trees[:best_round], rmse_history)
            binned = binned.minus(self._routes(tree.splits, edges), tree.leaves)

    def _bin_edges(self, df: DataFrame, features: Sequence[str]) -> BinEdges:
        """Compute each feature's upper bin edges from exact quantiles. One more bin lies above the last edge."""
        values = F.posexplode(
            F.array(*[F.col(ident(name)).cast("double") for name in features])
        )
        counts = frequencies(
            df.select(values.alias("feature", "value")), by=["feature"]
        )
        edges_by_index = dict(quantile_edges(counts, self.bins, ["feature"]).collect())
        return {
            name: edges_by_index.get(index, []) for index, name in enumerate(features)
        }

    def _grow(self, binned: BinnedDataset, edges: BinEdges) -> tuple[Tree, float]:
        """Return the next tree and the change in validation squared error, derived from the last histogram."""
        splits: list[Split] = []
        histogram = binned.histogram([])
        for level in range(self.depth):
            if level:
                histogram = binned.refined(histogram, self._routes(splits, edges))
            split, leaf_totals = self._best_split(histogram, edges)
            splits.append(split)
        (counts, sums), (val_counts, val_sums) = leaf_totals
        leaf_values = (
            np.rint(
                self.learning_rate
                * sums
                / (counts + self.leaf_prior_rows)
                * _QUANTIZATION_SCALE
            )
            / _QUANTIZATION_SCALE
        )
        return Tree(splits, leaf_values.tolist()), float(
            val_counts @ leaf_values**2 - 2 * val_sums @ leaf_values
        )

    def _routes(self, splits: Sequence[Split], edges: BinEdges) -> list[BinSplit]:
        """Convert threshold splits to bin splits. Thresholds are bin edges, so all values in a bin go the same way."""
        bin_splits = []
        for feature, threshold, missing_right in splits:
            last_left_bin = (
                self.bins
                if threshold is None
                else np.searchsorted(edges[feature], threshold)
            )
            right = np.append(np.arange(self.bins) > last_left_bin, missing_right)
            bin_splits.append(
                BinSplit(list(edges).index(feature), right.astype(np.uint8))
            )
        return bin_splits

    def _best_split(
        self, histogram: np.ndarray, edges: BinEdges
    ) -> tuple[Split, np.ndarray]:
        """Return the split with the highest training gain and the histogram totals for the resulting leaves.

        Candidates are every threshold with nulls on either side, plus a split of nulls from non-null values.
        """
        cumulative = np.cumsum(histogram[..., :-1], axis=-1)
        left = np.stack([cumulative + histogram[..., -1:], cumulative], axis=-1)
        children = np.stack(
            [left, histogram.sum(axis=-1)[..., None, None] - left], axis=3
        )
        children = children.reshape(2, 2, -1, *children.shape[4:])
        counts, sums = children[0]
        gain = (sums**2 / (counts + self.leaf_prior_rows)).sum(axis=0)
        feature_index, bin_index, missing_right = np.unravel_index(
            gain.argmax(), gain.shape
        )
        name, feature_edges = list(edges.items())[feature_index]
        split = Split(
            name,
            feature_edges[bin_index] if bin_index < len(feature_edges) else None,
            bool(missing_right),
        )
        return split, children[..., feature_index, bin_index, missing_right]


def _leaf_sql(splits: Sequence[Split]) -> str:
    return (
        " + ".join(
            f"{2**power} * {split.sql()}"
            for power, split in enumerate(reversed(splits))
        )
        or "0"
    )
