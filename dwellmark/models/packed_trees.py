"""Random forest and gradient-boosted tree training for datasets that Spark ML's trainers cannot fit in memory.

Spark ML caches several JVM objects per row, separately for each model. Here all models share one packed copy of the
rows, and only histograms leave the executors. Parameters, binning, splits and leaves follow Spark ML, and the result
is a Spark ML model. Sampling uses a hash of ``row_id``, so the rows do not need to be sorted first.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
    RegressionModel,
    Regressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.models.tree_blocks import Level, Probe, TreeBlocks
from dwellmark.sources import files
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import resolve_output_dir

# Histograms are allocated for every node of a level, so deeper trees fall back to Spark ML.
MAX_DEPTH = 12
# Approximate sample size for computing bin edges, as in Spark ML. All rows are then binned and used for training.
BIN_EDGE_SAMPLE_ROWS = 10_000
_SUPPORTED_PARAMS = {
    "maxIter",
    "numTrees",
    "maxDepth",
    "maxBins",
    "stepSize",
    "minInstancesPerNode",
    "bootstrap",
    "seed",
}
_NODE_COLUMNS = {
    "id": "int",
    "prediction": "double",
    "impurity": "double",
    "impurityStats": "array<double>",
    "rawCount": "bigint",
    "gain": "double",
    "leftChild": "int",
    "rightChild": "int",
}
_SPLIT_COLUMNS = {
    "featureIndex": "int",
    "leftCategoriesOrThreshold": "array<double>",
    "numCategories": "int",
}


def can_pack(member: Regressor) -> bool:
    """Return whether :func:`fit_packed` supports the regressor and all of its parameters."""
    if type(member) not in (GBTRegressor, RandomForestRegressor):
        return False
    explicit_params = {param.name for param in member.params if member.isSet(param)} - {
        "featureSubsetStrategy"
    }
    uses_all_features = member.getFeatureSubsetStrategy() == "all"
    return (
        explicit_params <= _SUPPORTED_PARAMS
        and uses_all_features
        and 0 < member.getMaxDepth() <= MAX_DEPTH
    )


def fit_packed(
    members: Sequence[Regressor],
    train_df: DataFrame,
    features: int,
    rows: int,
    subsets: Sequence[Sequence[int]] = (),
) -> list[RegressionModel]:
    """Fit regressors on about ``rows`` rows of ``row_id``, ``label`` and ``features``, an array of finite doubles.

    ``subsets`` optionally lists the feature indices that each member trains on. Its model expects them in that order.
    """
    feature_cols = [
        F.col("features")[index].alias(f"value_{index}") for index in range(features)
    ]
    hashed = train_df.select(
        F.xxhash64("row_id").alias("hash"), F.col("label").cast("double"), *feature_cols
    )
    subsets = subsets or [range(features)] * len(members)
    builders = [
        _Growth(index, member, list(subsets[index]))
        for index, member in enumerate(members)
    ]
    exporters = {}
    for bins, seed in dict.fromkeys(builder.binning for builder in builders):
        is_sampled = F.pmod(F.xxhash64("hash", F.lit(seed)), rows) < max(
            BIN_EDGE_SAMPLE_ROWS, bins**2
        )
        sample = hashed.where(is_sampled).drop("hash", "label").toArrow()
        edges = [_bin_edges(column.to_numpy(), bins) for column in sample.columns]
        group = [builder for builder in builders if builder.binning == (bins, seed)]
        bags = {builder.number: builder.bag_seeds for builder in group}
        _grow(
            group,
            TreeBlocks(
                hashed,
                rows,
                edges,
                bags,
                {builder.number: builder.features for builder in group},
            ),
        )
        exporters |= {
            builder.number: partial(builder.as_model, train_df.sparkSession, edges)
            for builder in group
        }
    return run_concurrently(
        train_df.sparkSession, *[exporters[builder.number] for builder in builders]
    )


class _Tree:
    """A tree grown level by level. A node without a split routes all its rows to its left child."""

    def __init__(self, bag: int | None = None) -> None:
        self.bag = bag
        self.levels: list[Level] = []
        self.wanted = np.array([True])
        self.is_growing = True
        self._gains: list[np.ndarray] = []
        self._totals: list[np.ndarray] = []
        self._parents: np.ndarray | None = None

    def split(
        self, requested_histograms: np.ndarray, leaf_rows: int, max_depth: int
    ) -> None:
        """Add a level from the smaller siblings' histograms, deriving the others by subtraction from their parents."""
        histogram = requested_histograms
        if self._parents is None:
            self._totals.append(requested_histograms[:, 0].sum(axis=-1))
        else:
            histogram = np.repeat(self._parents - requested_histograms, 2, axis=2)
            histogram[:, :, self.wanted] = requested_histograms
        left = np.cumsum(histogram, axis=-1).swapaxes(1, 2)
        right = left[..., -1:] - left
        gains = (
            left[0]
            * right[0]
            * ((_means(left) - _means(right)) / np.maximum(left[0] + right[0], 1)) ** 2
        )
        gains[np.minimum(left[0], right[0]) < leaf_rows] = 0
        nodes = np.arange(len(gains))
        num_bins = gains.shape[-1]
        features, split_bins = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), num_bins
        )
        best_gains = gains[nodes, features, split_bins]
        split_bins[best_gains <= 0] = num_bins - 1
        child_totals = np.stack(
            [side[:, nodes, features, split_bins] for side in (left, right)], axis=-1
        )

        self.levels.append(Level(features, split_bins))
        self.wanted = (child_totals[0].argmin(axis=1)[:, None] == np.arange(2)).ravel()
        self.is_growing = len(self.levels) < max_depth and bool(best_gains.any())
        self._gains.append(best_gains)
        self._totals.append(child_totals.reshape(2, -1))
        self._parents = histogram if self.is_growing else None

    def leaves(self) -> np.ndarray:
        """Return the mean residual of each node below the last level of splits."""
        return _means(self._totals[-1])

    def node_rows(
        self,
        edges: Sequence[np.ndarray],
        scale: float,
        depth: int = 0,
        node: int = 0,
        number: int = 0,
    ) -> list[tuple]:
        """Serialise a subtree to rows in pre-order. Variances are left as NaN because no output depends on them."""
        count, total = self._totals[depth][:, node].tolist()
        node_fields = (
            number,
            scale * total / max(count, 1),
            math.nan,
            [count, scale * total, math.nan],
            int(count),
        )
        if depth == len(self.levels) or self._gains[depth][node] <= 0:
            return [(*node_fields, -1.0, -1, -1, -1, [], -1)]
        left = self.node_rows(edges, scale, depth + 1, 2 * node, number + 1)
        right = self.node_rows(
            edges, scale, depth + 1, 2 * node + 1, number + 1 + len(left)
        )
        feature, split_bin = (int(values[node]) for values in self.levels[depth])
        split = feature, [float(edges[feature][split_bin])], -1
        return [
            (
                *node_fields,
                scale**2 * float(self._gains[depth][node]),
                left[0][0],
                right[0][0],
                *split,
            ),
            *left,
            *right,
        ]


class _Growth:
    """Builds the trees of one regressor: in parallel for a random forest, sequentially for boosting."""

    def __init__(self, number: int, member: Regressor, features: list[int]) -> None:
        self.number = number
        self._member = member
        self._is_boosted = isinstance(member, GBTRegressor)
        self.features = features
        self.binning = member.getMaxBins(), member.getSeed()
        num_trees = 1 if self._is_boosted else member.getNumTrees()
        num_bags = 0 if self._is_boosted or not member.getBootstrap() else num_trees
        self.bag_seeds = (
            np.random.SeedSequence(member.getSeed() % 2**64)
            .generate_state(num_bags, np.uint64)
            .tolist()
        )
        self.trees = [_Tree(bag if num_bags else None) for bag in range(num_trees)]

    def advance(self, tree: _Tree, histogram: np.ndarray, blocks: TreeBlocks) -> None:
        """Add a level to a tree. If that completes a boosted tree, start the next boosting iteration."""
        tree.split(
            histogram, self._member.getMinInstancesPerNode(), self._member.getMaxDepth()
        )
        if (
            self._is_boosted
            and not tree.is_growing
            and len(self.trees) < self._member.getMaxIter()
        ):
            blocks.subtract(
                self.number,
                tree.levels,
                math.prod(self._factors(len(self.trees) - 1)) * tree.leaves(),
            )
            self.trees.append(_Tree())

    def as_model(
        self, spark: SparkSession, edges: Sequence[np.ndarray]
    ) -> RegressionModel:
        """Write the trees in Spark ML's model format and load them, as the model cannot be constructed directly."""
        model_cls = (
            GBTRegressionModel if self._is_boosted else RandomForestRegressionModel
        )
        edges = [edges[feature] for feature in self.features]
        model_dir = resolve_output_dir(spark, None, "trees")
        node_rows = []
        tree_rows = []
        for tree_id, tree in enumerate(self.trees):
            scale, weight = self._factors(tree_id)
            node_rows += [(tree_id, *row) for row in tree.node_rows(edges, scale)]
            tree_rows.append(
                (
                    tree_id,
                    _metadata(
                        spark, "DecisionTreeRegressionModel", f"tree_{tree_id}", {}
                    ),
                    weight,
                )
            )
        nodes_df = create_small_table(
            spark, node_rows, {"treeID": "int"} | _NODE_COLUMNS | _SPLIT_COLUMNS
        )
        node_struct = F.struct(
            *_NODE_COLUMNS, F.struct(*_SPLIT_COLUMNS).alias("split")
        ).alias("nodeData")
        trees_df = create_small_table(
            spark,
            tree_rows,
            {"treeID": "int", "metadata": "string", "weights": "double"},
        )
        for name, df in (
            ("data", nodes_df.select("treeID", node_struct)),
            ("treesMetadata", trees_df),
        ):
            df.coalesce(1).write.parquet(f"{model_dir}/{name}")
        params = {
            param.name: value for param, value in self._member.extractParamMap().items()
        }
        sizes = {"numFeatures": len(edges), "numTrees": len(self.trees)}
        metadata = _metadata(
            spark, model_cls.__name__, self._member.uid, params, **sizes
        )
        files.write_text(spark, f"{model_dir}/metadata/part-00000", metadata)
        return model_cls.load(model_dir)

    def _factors(self, number: int) -> tuple[float, float]:
        """Return a tree's label scale and weight. Boosted trees after the first fit the gradient (2 * residual)."""
        return (
            (2.0, self._member.getStepSize())
            if self._is_boosted and number
            else (1.0, 1.0)
        )


def _grow(builders: Sequence[_Growth], blocks: TreeBlocks) -> None:
    try:
        while active := [
            (builder, tree)
            for builder in builders
            for tree in builder.trees
            if tree.is_growing
        ]:
            probes = [
                Probe(builder.number, tree.bag, tree.levels, tree.wanted)
                for builder, tree in active
            ]
            for (builder, tree), histogram in zip(active, blocks.histograms(probes)):
                builder.advance(tree, histogram, blocks)
    finally:
        blocks.release()


def _bin_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return edges for at most ``bins`` quantile bins, using midpoints between adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    edges = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * len(sample) / bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return np.array(edges)


def _means(totals: np.ndarray) -> np.ndarray:
    return totals[1] / np.maximum(totals[0], 1)


def _metadata(
    spark: SparkSession, kind: str, uid: str, params: Mapping[str, Any], **sizes: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.regression.{kind}",
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    settings = {
        "uid": uid,
        "paramMap": {"impurity": "variance", **params},
        "defaultParamMap": {},
    }
    return json.dumps(header | settings | sizes)
