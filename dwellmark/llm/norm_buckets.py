"""Maximum inner product search over sparse integer vectors, bucketed by norm (LEMP; Teflioudi et al., 2015).

An inner product never exceeds the product of the two norms, so a query can scan buckets in descending norm order and
stop at the first whose norms are too small. Within a bucket, a few coordinates give an upper bound for each vector, and
only vectors whose bound reaches the threshold are scored. Bounds are floating-point with a tolerance; scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Safety margin, well above the floating-point rounding error in a bound.
TOLERANCE_FACTOR = 1 + 1e-9
# Maximum fraction of the threshold that skipped coordinates (bounded rather than read) may contribute in total.
_UNREAD_SHARE = 0.3


@dataclass(frozen=True)
class Query:
    """A sparse query vector with non-negative integer ``weights`` at distinct ``coordinates``."""

    coordinates: np.ndarray
    weights: np.ndarray

    @cached_property
    def length(self) -> float:
        """The Euclidean norm."""
        return float(np.linalg.norm(self.weights))


@dataclass(frozen=True)
class NormBucket:
    """An inverted index of vectors with similar norms. ``rows`` holds their input indices, in descending norm order.

    Each entry is keyed by ``coordinate * len(rows) + member``. ``cells`` holds the sorted keys and ``values`` their
    non-negative values; a trailing sentinel keeps searches in bounds. ``highest`` is the maximum value per coordinate.
    """

    rows: np.ndarray
    squared_lengths: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    highest: np.ndarray

    def can_reach(self, query: Query, threshold: int) -> bool:
        """Return False if, by Cauchy-Schwarz, no vector in this or any later bucket can reach ``threshold``."""
        return (
            query.length * np.sqrt(self.squared_lengths[0]) * TOLERANCE_FACTOR
            >= threshold
        )

    def survivors(self, query: Query, threshold: int) -> np.ndarray:
        """Return the members whose inner product with the query may reach the threshold.

        Only the coordinates with the largest potential contribution are read. The rest are covered by the tighter of
        two bounds: one from their maximum values in the bucket, and one from the residual norms of query and member.
        """
        upper_bounds = query.weights * self.highest[query.coordinates]
        order = np.argsort(upper_bounds)
        skipped, focus = np.split(
            order,
            [
                np.searchsorted(
                    np.cumsum(upper_bounds[order]), _UNREAD_SHARE * threshold, "right"
                )
            ],
        )

        size = len(self.rows)
        starts, ends = (
            np.searchsorted(self.cells, (query.coordinates[focus] + offset) * size)
            for offset in (0, 1)
        )
        entries = concat_ranges(starts, ends)
        members = self.cells[entries] % size
        values = self.values[entries]
        partial_scores = np.bincount(
            members, values * np.repeat(query.weights[focus], ends - starts), size
        )
        residual_norms = np.sqrt(
            self.squared_lengths * TOLERANCE_FACTOR
            - np.bincount(members, np.square(values), size)
        )
        residual_bounds = np.minimum(
            upper_bounds[skipped].sum(),
            np.linalg.norm(query.weights[skipped]) * residual_norms,
        )
        return np.flatnonzero(
            (partial_scores + residual_bounds) * TOLERANCE_FACTOR >= threshold
        )

    def products(self, query: Query, members: np.ndarray) -> np.ndarray:
        """Compute the exact inner products of the given members with the query."""
        present = self.highest[query.coordinates] > 0
        lookup_keys = query.coordinates[present, None] * len(self.rows) + members
        indices = np.searchsorted(self.cells, lookup_keys)
        return query.weights[present] @ np.where(
            self.cells[indices] == lookup_keys, self.values[indices], 0
        )


def build_norm_buckets(
    offsets: np.ndarray,
    coordinates: np.ndarray,
    values: np.ndarray,
    dimensions: int,
    bucket_size: int,
) -> Iterator[NormBucket]:
    """Lazily build buckets from vectors in CSR format, whose entries lie between consecutive ``offsets``."""
    sizes = np.diff(offsets)
    squared_norms = np.bincount(
        np.repeat(np.arange(len(sizes)), sizes), np.square(values), len(sizes)
    )
    norm_order = np.argsort(-squared_norms)
    for start in range(0, len(sizes), bucket_size):
        rows = norm_order[start : start + bucket_size]
        entries = concat_ranges(offsets[rows], offsets[rows + 1])
        cells = coordinates[entries] * len(rows) + np.repeat(
            np.arange(len(rows)), sizes[rows]
        )
        order = np.argsort(cells)
        max_values = np.zeros(dimensions, np.int64)
        np.maximum.at(max_values, coordinates[entries], values[entries])
        with_sentinel = np.append(cells[order], dimensions * len(rows)), np.append(
            values[entries][order], 0
        )
        yield NormBucket(rows, squared_norms[rows], *with_sentinel, max_values)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    counts = ends - starts
    return np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
