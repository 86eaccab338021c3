"""Array-backed BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, built and searched level by level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Hamming distances range from 0 to 64 inclusive.
_NUM_DISTANCES = 65
# Maximum number of (query, node) pairs processed in one search step.
_STEP_PAIRS = 200_000


class BkForest(NamedTuple):
    """A forest with one BK-tree per bucket. Children are keyed by their Hamming distance to the parent.

    Nodes are numbered breadth-first, so the roots come first, in ``buckets`` order. Edges are encoded as
    ``parent * 65 + distance`` and sorted in ascending order. Edge ``i`` points to node ``len(buckets) + i``.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BkForest:
        """Bulk-insert fingerprints. When several map to the same new edge, one becomes the child and the rest descend."""
        bucket_ids, inserted_indices, parents = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        nodes = [fingerprints[inserted_indices]]
        edges = [np.empty(0, np.int64)]
        level_start = 0
        while len(fingerprints) > len(inserted_indices):
            fingerprints = np.delete(fingerprints, inserted_indices)
            parents = np.delete(parents, inserted_indices)
            candidate_edges = (level_start + parents) * _NUM_DISTANCES + hamming(
                fingerprints, nodes[-1][parents]
            )
            level_start += len(nodes[-1])
            new_edges, inserted_indices, parents = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            nodes.append(fingerprints[inserted_indices])
            edges.append(new_edges)
        return cls(bucket_ids, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for matches within ``radius`` in each query's bucket.

        By the triangle inequality, a query at distance d from a node only needs edges d - radius through d + radius.
        """
        query_indices = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(query_indices, np.searchsorted(self.buckets, buckets[query_indices]))]
        while stack:
            query_indices, nodes = stack.pop()
            if len(query_indices) > _STEP_PAIRS:
                stack += zip(np.array_split(query_indices, 2), np.array_split(nodes, 2))
            elif len(query_indices):
                distance = hamming(queries[query_indices], self.fingerprints[nodes])
                yield query_indices[distance <= radius], nodes[distance <= radius]
                lower, upper = np.maximum(distance - radius, 0), np.minimum(
                    distance + radius + 1, _NUM_DISTANCES
                )
                start, end = (
                    np.searchsorted(self.edges, nodes * _NUM_DISTANCES + bound)
                    for bound in (lower, upper)
                )
                counts = end - start
                edge_indices = np.repeat(end - np.cumsum(counts), counts) + np.arange(
                    counts.sum()
                )
                stack.append(
                    (np.repeat(query_indices, counts), len(self.buckets) + edge_indices)
                )


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
