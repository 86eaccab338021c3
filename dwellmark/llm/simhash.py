"""Near-duplicate detection with SimHash (Charikar, 2002), using BK-trees for Hamming distance search.

Exact duplicates share a fingerprint and are collapsed before any comparison. Distinct fingerprints are assigned to
size-bounded buckets so that any two within the radius share a bucket. Each bucket is indexed by a BK-tree, and the
trees are grouped into shards. Every fingerprint is then queried against the trees of its buckets, and the resulting
edges are clustered into connected components.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike
from dwellmark.llm.bk_trees import BkForest
from dwellmark.llm.rows import ROW_KEY, select_distinct_documents, select_with_row_key
from dwellmark.llm.text import map_texts
from dwellmark.operators.components import connected_components
from dwellmark.operators.joins import attach
from dwellmark.staging import StagedTable, stage

HASH_SEED = 42
# Number of shingle hashes to unpack into bits at a time.
_SHINGLE_BATCH_SIZE = 65_536
# Each shard's queries are split into this many batches, which can run in separate tasks.
_BATCHES_PER_SHARD = 4


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Shingles have ``shingle_words`` words; ``radius`` is the maximum Hamming distance of a match.

    ``tree_size`` (a maximum) and ``shard_size`` (an average) are fingerprint counts and only affect partitioning.
    """

    shingle_words: int = 3
    radius: int = 3
    tree_size: int = 4096
    shard_size: int = 16_384

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.radius < 0 or self.tree_size < 2**self.radius:
            raise ValueError(
                "A shingle needs a word, and a tree room for two to the power of the radius"
            )


def fingerprint(text: ColumnLike, shingle_words: int = 3) -> Column:
    """Return the SimHash as a ``bigint``: a bit is set if it is set in the XXH64 of more than half of the shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null text and text without words have fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprint, shingle_words), pa.int64(), text)


def find_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's row key, ``fingerprint``, ``component_id`` and ``leads`` flag.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all of them are null.
    ``leads`` marks the component's representative: the row with that id, with ties broken by lowest row hash. Null and
    empty texts are matched like any other. All rows are preserved, including duplicates, and empty input gives an empty
    result. Texts of any length are hashed in full and never shuffled. Other columns, regardless of name, are only used
    to distinguish rows.
    """
    hashed = stage(
        select_with_row_key(
            documents, fingerprint=fingerprint("text", config.shingle_words)
        )
    ).frame
    min_row_key = F.min(
        F.struct(F.isnull("doc_id").alias("unnumbered"), *ROW_KEY)
    ).alias("leader")
    distinct = stage(
        hashed.groupBy("fingerprint").agg(min_row_key, F.count("*").alias("copies"))
    )

    components = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), config)
    )
    nodes = distinct.frame.withColumnRenamed("fingerprint", "node")
    clustered = stage(
        attach(nodes, components, ["node"], "inner", weight=F.lit(1))
    ).frame
    leaders = clustered.groupBy("component").agg(
        F.min("leader").alias("reached"), F.count("*").alias("nodes")
    )
    resolved = attach(clustered, leaders, ["component"], weight="nodes").selectExpr(
        "node AS fingerprint", "reached"
    )
    # Most documents have no exact or near duplicate and represent themselves, so they need no row in the lookup table.
    all_fingerprints = attach(
        distinct.frame, resolved, ["fingerprint"], weight=F.lit(1)
    )
    duplicates = all_fingerprints.where("copies > 1 OR reached IS NOT NULL")
    lookup = duplicates.selectExpr(
        "fingerprint", "copies", "coalesce(reached, leader) AS leader"
    )
    return attach(hashed, lookup, ["fingerprint"], weight="copies").selectExpr(
        *ROW_KEY,
        "fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "isnull(leader) OR (leader.doc_id <=> doc_id AND leader.row_hash = row_hash) AS leads",
    )


def without_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate to one representative row, with all its columns, per component of :func:`find_near_duplicates`."""
    leaders = (
        find_near_duplicates(documents, config)
        .where("leads")
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("rows"))
    )
    return select_distinct_documents(documents, leaders)


def find_near_duplicate_edges(
    fingerprints: StagedTable, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints that give the same components as all pairs within the radius.

    The shards' trees are broadcast to the search tasks if their measured size allows; otherwise each is shuffled to
    the batches that query it. Each batch emits a spanning forest of its matches rather than every pair.
    """
    members, num_rows = _build_bounded_buckets(fingerprints, config)
    num_shards = max(1, math.ceil(num_rows / config.shard_size))
    batch_id = F.pmod(F.xxhash64("fingerprint"), _BATCHES_PER_SHARD).alias("batch")
    member_list = F.collect_list(F.struct("bucket", "fingerprint")).alias("members")
    grouped = members.groupBy(
        F.pmod("bucket", num_shards).alias("shard"), batch_id
    ).agg(member_list)
    batches = stage(
        grouped.selectExpr(
            "shard", "members.bucket AS asked", "members.fingerprint AS probes"
        )
    ).frame
    tree_schema = ", ".join(
        ["shard bigint", *[f"{name} array<bigint>" for name in BkForest._fields]]
    )
    trees = batches.groupBy("shard").applyInArrow(_build_shard, tree_schema)
    searches = attach(
        batches, trees, ["shard"], "inner", weight=F.lit(_BATCHES_PER_SHARD)
    )
    return searches.mapInArrow(
        partial(_search_shards, config.radius), "a bigint, b bigint"
    )


def _build_bounded_buckets(
    fingerprints: StagedTable, config: SimHashConfig
) -> tuple[DataFrame, int]:
    """Return ``(bucket, fingerprint)`` rows and their count, with between 2 and ``tree_size`` rows per bucket.

    For an oversized bucket, the bits that vary among its members are divided into ``radius + 1`` blocks. Two members
    within the radius must match on at least one block, so they still share a bucket after splitting on each block's
    value. Every split fixes more bits, so even a dense cluster of near duplicates ends up within the size limit.
    """
    (initial_masks,) = fingerprints.frame.sparkSession.sql(
        f"SELECT {_block_masks_sql('-1L', config.radius)}"
    ).first()
    pending = fingerprints.frame.withColumns(
        {"bucket": F.lit(0), "masks": F.lit(initial_masks)}
    )
    is_small = F.col("size") <= config.tree_size
    agg_exprs = F.count("*").alias("size"), F.expr(
        "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    )
    finalized, num_rows = [], 0
    while True:
        by_block = pending.selectExpr("bucket", "fingerprint", "explode(masks) AS mask")
        members = by_block.selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        sizes = members.groupBy("bucket").agg(*agg_exprs).where("size > 1")
        buckets = stage(
            sizes,
            small_rows=F.sum(F.when(is_small, F.col("size"))),
            too_large=F.count_if(~is_small),
        )
        finalized.append(
            attach(
                members, buckets.where(is_small), ["bucket"], "left_semi", weight="size"
            )
        )
        num_rows += buckets.metrics["small_rows"] or 0
        if not buckets.metrics["too_large"]:
            return reduce(DataFrame.union, finalized), num_rows
        splits = buckets.frame.where(~is_small).selectExpr(
            "bucket", "size", _block_masks_sql("varying", config.radius)
        )
        pending = attach(members, splits, ["bucket"], "inner", weight="size")


def _block_masks_sql(varying_bits: str, radius: int) -> str:
    """Build the SQL for ``masks``: the set bits of ``varying_bits``, assigned round-robin to ``radius + 1`` masks."""
    set_bits = f"filter(sequence(0, 63), bit -> getbit({varying_bits}, bit) = 1)"
    block_bits = f"filter({set_bits}, (bit, i) -> i % {radius + 1} = block)"
    mask = f"aggregate({block_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return f"transform(sequence(0, {radius}), block -> {mask}) AS masks"


def _compute_fingerprint(shingle_words: int, data: bytes) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_shard(batches: pa.Table) -> pa.Table:
    forest = BkForest.build(
        *[
            batches[name].combine_chunks().flatten().to_numpy()
            for name in ("asked", "probes")
        ]
    )
    return pa.table(
        {
            "shard": batches["shard"][:1],
            **{name: [array] for name, array in forest._asdict().items()},
        }
    )


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(
            *[batch[name] for name in ("asked", "probes", *BkForest._fields)]
        ):
            probe_buckets, probes, *forest_arrays = (
                cell.values.to_numpy() for cell in row
            )
            forest = BkForest(*forest_arrays)
            distinct, node_indices = np.unique(forest.fingerprints, return_inverse=True)
            probe_indices = np.searchsorted(distinct, probes)
            roots = np.arange(len(distinct))
            for matched_probes, matched_nodes in forest.search(
                probe_buckets, probes, radius
            ):
                roots = _union_components(
                    roots, probe_indices[matched_probes], node_indices[matched_nodes]
                )
            is_non_root = distinct[roots] != distinct
            yield pa.record_batch(
                {"a": distinct[roots[is_non_root]], "b": distinct[is_non_root]}
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` pairwise and return the updated ``roots`` (each component's smallest index)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots
