"""Pack binned training rows into blocks and aggregate them into residual histograms.

Boosting scans the data hundreds of times. A packed row takes one byte per feature and eight for its residual, and a
pass needs only a few array operations per block. Each task emits one fixed-size histogram, so rows are not reshuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from dwellmark.sizing import task_count
from dwellmark.staging import StagedTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of histograms merged by a single task or by the driver.
FAN_IN = 64
# Checkpoint the residuals once computing them requires evaluating this many pending trees.
TREES_PER_CHECKPOINT = 8
BLOCK_ROWS = 60_000
_BLOCK_SCHEMA = "watched bigint, bins binary, residuals binary"
_TOTALS_SCHEMA = "totals binary"

Batches = Iterator[pa.RecordBatch]


class BinSplit(NamedTuple):
    """A split on a feature index. ``right`` maps each bin to 1 for the right child or 0 for the left."""

    feature: int
    right: np.ndarray


@dataclass(frozen=True)
class BinnedDataset:
    """Training and validation rows with their current residuals, checkpointed in ``tasks`` partitions."""

    blocks: DataFrame
    tasks: int
    reader: _BlockReader

    @classmethod
    def pack(
        cls, rows: StagedTable, edges: Sequence[Sequence[float]], bins: int
    ) -> BinnedDataset:
        """Bin and pack rows that consist of a validation flag (0 or 1), a label and one double per feature.

        A value's bin index is the number of its feature's ``edges`` below it. Nulls are assigned index ``bins``.
        """
        num_tasks = task_count(rows.frame.sparkSession, rows.rows)
        reader = _BlockReader(len(edges), bins)
        blocks_df = rows.frame.mapInArrow(
            partial(reader.pack, edges), _BLOCK_SCHEMA
        ).repartition(num_tasks)
        return cls(blocks_df.checkpoint(), num_tasks, reader)

    def minus(
        self, splits: Sequence[BinSplit], leaf_values: Sequence[float]
    ) -> BinnedDataset:
        """Return the dataset with a tree's predictions subtracted from its residuals."""
        reader = replace(
            self.reader, pending=(*self.reader.pending, (splits, np.array(leaf_values)))
        )
        if len(reader.pending) < TREES_PER_CHECKPOINT:
            return replace(self, reader=reader)
        blocks_df = self.blocks.mapInArrow(reader.rewrite, _BLOCK_SCHEMA).checkpoint()
        return replace(self, blocks=blocks_df, reader=replace(reader, pending=()))

    def refined(self, parents: np.ndarray, splits: Sequence[BinSplit]) -> np.ndarray:
        """Compute the histogram for ``splits`` from ``parents``, the histogram for all but the last split.

        Only the smaller side of the last split is aggregated; the other is derived by histogram subtraction.
        """
        feature, right = splits[-1]
        bin_counts = parents[:, 0, :, feature].sum(axis=(0, 1))
        smaller_side = int(2 * (bin_counts @ right) < bin_counts.sum())
        smaller_histogram = self.histogram(
            splits[:-1], BinSplit(feature, right == smaller_side)
        )
        children = np.repeat(parents - smaller_histogram, 2, axis=2)
        children[:, :, smaller_side::2] = smaller_histogram
        return children

    def histogram(
        self, splits: Sequence[BinSplit], row_filter: BinSplit | None = None
    ) -> np.ndarray:
        """Compute a histogram with axes (training/validation, count/residual sum, leaf, feature, bin).

        The last bin holds missing values. If ``row_filter`` is given, only the rows it sends right are included.
        """
        totals_df, num_partitions = (
            self.blocks.mapInArrow(
                partial(self.reader.histogram, splits, row_filter), _TOTALS_SCHEMA
            ),
            self.tasks,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            totals_df = totals_df.repartition(num_partitions).mapInArrow(
                _sum_totals, _TOTALS_SCHEMA
            )
        return sum(np.frombuffer(row.totals) for row in totals_df.collect()).reshape(
            self.reader.shape(splits)
        )


@dataclass(frozen=True)
class _BlockReader:
    """Executor-side block operations. ``pending`` holds the trees not yet applied to the stored residuals."""

    features: int
    bins: int
    pending: Sequence[tuple[Sequence[BinSplit], np.ndarray]] = ()

    def shape(self, splits: Sequence[BinSplit]) -> tuple[int, ...]:
        return 2, 2, 2 ** len(splits), self.features, self.bins + 1

    def pack(self, edges: Sequence[Sequence[float]], batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches):
            is_validation, labels, *values = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bins = np.array(
                list(map(np.searchsorted, edges, values)), np.min_scalar_type(self.bins)
            )
            bins[np.stack([column.is_null() for column in batch.columns[2:]])] = (
                self.bins
            )
            for side in np.unique(is_validation):
                yield _block(
                    side, bins[:, is_validation == side], labels[is_validation == side]
                )

    def rewrite(self, batches: Batches) -> Batches:
        return (_block(*block) for block in self._unpacked(batches))

    def histogram(
        self, splits: Sequence[BinSplit], row_filter: BinSplit | None, batches: Batches
    ) -> Batches:
        # Store the count in the real part and the sum in the imaginary part, so one addition per row updates both.
        totals = np.zeros((2, self.features, 2 ** len(splits), self.bins + 1), complex)
        for side, bins, residuals in self._unpacked(batches, row_filter):
            leaf_offsets = _leaves(bins, splits).astype(np.intp) * (self.bins + 1)
            values = np.empty(len(residuals), complex)
            values.real, values.imag = 1, residuals
            for feature_bins, feature_totals in zip(bins, totals[side]):
                np.add.at(feature_totals.ravel(), leaf_offsets + feature_bins, values)
        yield pa.record_batch(
            {
                "totals": [
                    np.stack([totals.real, totals.imag], axis=1)
                    .swapaxes(2, 3)
                    .tobytes()
                ]
            }
        )

    def _unpacked(
        self, batches: Batches, row_filter: BinSplit | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for side, packed_bins, packed_residuals in zip(*batch.columns):
                bins = np.frombuffer(
                    packed_bins.as_buffer(), np.min_scalar_type(self.bins)
                ).reshape(self.features, -1)
                residuals = np.frombuffer(packed_residuals.as_buffer())
                if row_filter is not None:
                    row_indices = np.flatnonzero(
                        row_filter.right.take(bins[row_filter.feature])
                    )
                    bins, residuals = bins.take(row_indices, axis=1), residuals.take(
                        row_indices
                    )
                predictions = sum(
                    leaf_values.take(_leaves(bins, splits))
                    for splits, leaf_values in self.pending
                )
                yield side.as_py(), bins, residuals - predictions


def _coalesce_batches(batches: Batches) -> Batches:
    buffer: list[pa.RecordBatch] = []
    num_rows = 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= BLOCK_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, num_rows = [], 0
    if num_rows:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _block(side: int, bins: np.ndarray, residuals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "watched": [int(side)],
            "bins": [bins.tobytes()],
            "residuals": [residuals.tobytes()],
        }
    )


def _leaves(bins: np.ndarray, splits: Sequence[BinSplit]) -> np.ndarray:
    """Return each row's leaf index, with one bit per split outcome."""
    leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(splits) - 1))
    for feature, right in splits:
        leaf_indices = leaf_indices + leaf_indices + right.take(bins[feature])
    return leaf_indices


def _sum_totals(batches: Batches) -> Batches:
    histograms = [
        np.frombuffer(value.as_py()) for batch in batches for value in batch["totals"]
    ]
    if histograms:
        yield pa.record_batch({"totals": [sum(histograms).tobytes()]})
