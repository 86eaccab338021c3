"""Score a forest with one feature permuted at a time, re-evaluating only the decision paths that change."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ForestPaths:
    """The nodes of all trees, flattened into arrays. Both ``children`` of a leaf point to the leaf itself."""

    roots: np.ndarray
    features: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    outputs: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestPaths:
        """Load a saved Spark ML forest. All features must be continuous."""
        nodes_df = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*")
        split_exprs = (
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
        )
        child_offset_exprs = [
            f"greatest({side}Child, id) - id" for side in ("left", "right")
        ]
        nodes = sorted(
            nodes_df.selectExpr(
                "treeID", "id", *split_exprs, *child_offset_exprs, "prediction"
            ).collect()
        )
        _, ids, features, thresholds, left_offsets, right_offsets, outputs = map(
            np.array, zip(*nodes)
        )
        children = np.arange(len(ids))[:, None] + np.column_stack(
            [left_offsets, right_offsets]
        )
        return cls(np.flatnonzero(ids == 0), features, thresholds, children, outputs)

    def rises(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield squared error increases by feature and repeat from (repeat, label, inputs, permuted inputs) rows."""
        for batch in filter(len, batches):
            repeats, labels = (column.to_numpy() for column in batch.columns[:2])
            original, permuted = (
                column.flatten().to_numpy().reshape(len(batch), -1)
                for column in batch.columns[2:]
            )
            predictions, deltas = self._moves(original, permuted)
            error_increases = deltas * (deltas + 2 * (predictions - labels)[:, None])
            for repeat in np.unique(repeats):
                changed = np.flatnonzero(
                    (original != permuted)[repeats == repeat].any(axis=0)
                )
                totals = error_increases[repeats == repeat].sum(axis=0)[changed]
                key_cols = {
                    "index": changed.astype(np.int32),
                    "repeat": np.full(len(changed), repeat, np.int32),
                }
                yield pa.record_batch(key_cols | {"rise": totals})

    def _moves(
        self, original: np.ndarray, permuted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's baseline prediction and the change caused by permuting each feature."""
        num_rows, num_features = original.shape
        row_offsets = np.arange(num_rows) * num_features
        totals = np.zeros(num_rows)
        deltas = np.zeros(original.size)
        for root in self.roots:
            nodes = np.full(num_rows, root)
            path_changed = np.zeros(original.size, bool)
            while self._any_inner(nodes):
                indices = row_offsets + self.features.take(nodes)
                thresholds = self.limits.take(nodes)
                right = original.take(indices) > thresholds
                path_changed[
                    indices[right != (permuted.take(indices) > thresholds)]
                ] = True
                nodes = self.children.take(2 * nodes + right)
            outputs = self.outputs.take(nodes)
            changed = np.flatnonzero(path_changed)
            totals += outputs

            nodes = np.full(len(changed), root)
            values = permuted.take(changed)
            changed_row_offsets = changed // num_features * num_features
            while self._any_inner(nodes):
                indices = changed_row_offsets + self.features.take(nodes)
                right = np.where(
                    indices == changed, values, original.take(indices)
                ) > self.limits.take(nodes)
                nodes = self.children.take(2 * nodes + right)
            deltas[changed] += self.outputs.take(nodes) - outputs.take(
                changed // num_features
            )
        return totals / len(self.roots), deltas.reshape(original.shape) / len(
            self.roots
        )

    def _any_inner(self, nodes: np.ndarray) -> bool:
        return bool((self.children.take(2 * nodes) != nodes).any())
