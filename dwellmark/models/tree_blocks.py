"""Training data for forests and boosted trees, stored as blocks of bin indices that tasks aggregate into histograms.

Each row uses one byte per feature and per bootstrap sample, and four or eight per residual. A single pass computes the
histograms for one level of every active tree, across all models.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from dwellmark.sizing import repeated_task_count
from dwellmark.staging import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 60_000
# Reduce histograms on the executors before collecting if their total size across tasks exceeds this.
MOST_COLLECTED_BYTES = 16 * 2**20
# Refresh the cached residuals once a model has this many pending trees to apply.
TREES_PER_REFRESH = 3
# Residuals are rounded to multiples of 1 / scale. Their sums are exact, so models do not depend on row order.
_QUANTIZATION_SCALE = 2**20
# For levels with up to this many nodes, comparing whole columns is faster than a per-row split lookup.
_SMALL_LEVEL_NODES = 32
_POISSON_CUMULATIVE = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(20)]
)

# (bin indices by feature, bootstrap counts by member, residuals by member)
Block = tuple[np.ndarray, dict[int, np.ndarray], dict[int, np.ndarray]]
ByMember = Mapping[int, list[int]]


class Level(NamedTuple):
    """The split feature and the highest bin routed left, for each node of a tree level."""

    features: np.ndarray
    last_left: np.ndarray


class Probe(NamedTuple):
    """A request for histograms of the nodes below ``levels``. The ``wanted`` mask selects one node per sibling pair."""

    member: int
    bag: int | None
    levels: Sequence[Level]
    wanted: np.ndarray


class TreeBlocks:
    """Checkpointed training blocks with cached residuals per member. Call :meth:`release` to free the cache."""

    def __init__(
        self,
        train_df: DataFrame,
        rows: int,
        edges: Sequence[np.ndarray],
        bags: ByMember,
        features: ByMember,
    ) -> None:
        """Pack rows consisting of a 64-bit hash, a label and one double per feature.

        ``bags`` maps each member to its bootstrap seeds, and ``features`` to the feature indices it trains on. A
        member's levels and histograms identify features by their position in that list.
        """
        self._tasks = repeated_task_count(train_df.sparkSession, rows)
        self._features = features
        self._bins = max(map(len, edges)) + 1
        packed = train_df.mapInArrow(
            partial(_pack_blocks, edges, bags), "block binary"
        ).repartition(self._tasks)
        blocks = stage(packed).frame.rdd.map(lambda row: pickle.loads(row.block))
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._pending: dict[int, list] = {member: [] for member in bags}

    def subtract(
        self, member: int, levels: Sequence[Level], leaf_values: np.ndarray
    ) -> None:
        """Queue a tree's predictions to be subtracted from a member's residuals."""
        self._pending[member] = [
            *self._pending[member],
            (levels, _quantize(leaf_values)),
        ]

    def histograms(self, probes: Sequence[Probe]) -> list[np.ndarray]:
        """Return a [count or residual sum, feature, node, bin] array per request. Members without one are dropped."""
        self._pending = {
            request.member: self._pending[request.member] for request in probes
        }
        if max(map(len, self._pending.values())) >= TREES_PER_REFRESH:
            refreshed = self._cached[-1].map(
                partial(_refresh_block, self._features, self._pending)
            )
            self._cached.append(refreshed.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            self._pending = {member: [] for member in self._pending}
        partials = self._cached[-1].mapPartitions(
            partial(
                _build_histograms, self._features, self._pending, probes, self._bins
            )
        )
        totals = _empty_histograms(self._features, probes, self._bins)
        if self._tasks * sum(total.nbytes for total in totals) > MOST_COLLECTED_BYTES:
            partials = partials.reduceByKey(
                np.add, min(self._tasks, partials.context.defaultParallelism)
            )
        for (request_index, feature), histogram in partials.collect():
            totals[request_index][feature] += histogram
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return [np.stack([total.real, total.imag]) for total in totals]

    def release(self) -> None:
        """Unpersist the cached blocks."""
        while self._cached:
            self._cached.pop().unpersist()


def _pack_blocks(
    edges: Sequence[np.ndarray],
    bags: Mapping[int, Sequence[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bin_dtype = np.min_scalar_type(max(map(len, edges)))
    for table in _iter_blocks(batches):
        hashes, labels, *values = (column.to_numpy() for column in table.columns)
        bins = np.array(
            [np.searchsorted(*pair).astype(bin_dtype) for pair in zip(edges, values)]
        )
        counts = {
            member: np.array([_bootstrap_counts(hashes, seed) for seed in seeds])
            for member, seeds in bags.items()
        }
        residuals = dict.fromkeys(bags, _downcast_if_lossless(_quantize(labels)))
        yield pa.record_batch({"block": [pickle.dumps((bins, counts, residuals))]})


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    row_count = 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _bootstrap_counts(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Return a Poisson(1) bootstrap count per row, derived from its hash and the seed using SplitMix64 mixing."""
    mixed = hashes.view(np.uint64) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON_CUMULATIVE, mixed / 2.0**64).astype(np.uint8)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _downcast_if_lossless(residuals: np.ndarray) -> np.ndarray:
    """Downcast to float32 if lossless, which always holds for quantized values up to 16 in magnitude."""
    with np.errstate(over="ignore"):
        downcast = residuals.astype(np.float32)
    return downcast if np.array_equal(downcast, residuals) else residuals


def _refresh_block(
    features: ByMember, pending: Mapping[int, Sequence], block: Block
) -> Block:
    bins, counts, residuals = _apply_pending_trees(features, pending, block)
    return (
        bins,
        counts,
        {member: _downcast_if_lossless(values) for member, values in residuals.items()},
    )


def _apply_pending_trees(
    features: ByMember,
    pending: Mapping[int, Sequence[tuple[Sequence[Level], np.ndarray]]],
    block: Block,
) -> Block:
    bins, counts, cached_residuals = block
    residuals = {member: cached_residuals[member] for member in pending}
    for member, trees in pending.items():
        for levels, leaf_values in trees:
            residuals[member] = residuals[member] - leaf_values.take(
                _assign_nodes(bins[features[member]], levels)
            )
    return bins, counts, residuals


def _assign_nodes(bins: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """Route each row through ``levels`` and return its node index, whose bits encode the split outcomes."""
    row_count = bins.shape[1]
    nodes = np.zeros(row_count, np.uint8)
    for features, split_bins in levels:
        if len(features) <= _SMALL_LEVEL_NODES:
            goes_right = np.zeros(row_count, bool)
            for node, (feature, split_bin) in enumerate(
                zip(features.tolist(), split_bins.tolist())
            ):
                goes_right |= (nodes == node) & (bins[feature] > split_bin)
        else:
            nodes = nodes.astype(np.intp, copy=False)
            goes_right = bins.take(
                (features * row_count).take(nodes) + np.arange(row_count)
            ) > split_bins.take(nodes)
        nodes = nodes + nodes + goes_right.view(np.uint8)
    return nodes


def _empty_histograms(
    features: ByMember, probes: Sequence[Probe], bins: int
) -> list[np.ndarray]:
    """Allocate complex histograms (real part: count, imaginary part: sum) so one addition per row updates both."""
    return [
        np.zeros((len(features[request.member]), request.wanted.sum(), bins), complex)
        for request in probes
    ]


def _build_histograms(
    features: ByMember,
    pending: Mapping[int, Sequence],
    probes: Sequence[Probe],
    width: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    totals = _empty_histograms(features, probes, width)
    for block in blocks:
        all_bins, bag_counts, residuals = _apply_pending_trees(features, pending, block)
        for (member, bag, levels, node_mask), total in zip(probes, totals):
            bins = all_bins[features[member]]
            weights = None if bag is None else bag_counts[member][bag]
            nodes = _assign_nodes(bins, levels)
            rows = np.flatnonzero(
                node_mask.take(nodes)
                if weights is None
                else node_mask.take(nodes) & (weights > 0)
            )
            values = np.empty(len(rows), complex)
            values.real = 1 if weights is None else weights.take(rows)
            values.imag = residuals[member].take(rows) * values.real
            offsets = (nodes.take(rows).astype(np.intp) >> 1) * width
            for feature_bins, histogram in zip(bins, total):
                flat_indices = offsets + (
                    feature_bins if len(rows) == len(nodes) else feature_bins.take(rows)
                )
                np.add.at(histogram.ravel(), flat_indices, values)
    for request_index, total in enumerate(totals):
        yield from (
            ((request_index, feature), histogram)
            for feature, histogram in enumerate(total)
        )
