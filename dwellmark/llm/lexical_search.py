"""Rank documents against a set of queries with BM25, using integer arithmetic for exact scores and ties.

A score is the inner product of a query's term weights and a document's term impacts. Queries are processed in blocks
of bounded size. For each block, the corpus is reduced to counts of the block's terms, corpus statistics are aggregated,
and each task searches its own partition using norm buckets. Neither texts nor postings are shuffled: each task emits
only its top-k documents per query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.llm.norm_buckets import Query, build_norm_buckets
from dwellmark.llm.text import map_texts, encode_utf8
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_running_totals
from dwellmark.staging import StagedTable, stage

# Translation table that replaces non-alphanumeric ASCII characters with spaces and lowercases A-Z.
_TERM_BYTES = bytes(
    code if code > 127 or bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()
_TERM_COUNTS_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"
# Fixed-point scales: term weights are in thousandths and impacts in millionths.
WEIGHT_SCALE = 1000
IMPACT_SCALE = 1_000_000


@dataclass(frozen=True)
class RankingConfig:
    """BM25 configuration, with k1 in tenths, b in percent and up to ``top`` results per query.

    The size settings affect batching only, not results: ``block_bytes`` is the amount of query text per block, and
    ``bucket_size`` is the number of documents per norm bucket.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    block_bytes: int = 2 * 2**20
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.top, self.block_bytes, self.bucket_size, self.k1_tenths + 1) < 1
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "Counts and sizes must be positive, k1 not negative, and b between 0 and 100 percent"
            )


def terms(data: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return data.translate(_TERM_BYTES).split()


def rank_documents(
    items: DataFrame, documents: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top matches for each item's ``text`` as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Only positive scores are returned, with ties broken by ascending ``doc_id``, nulls last. Texts are never truncated.
    Null and empty texts have no terms, so they match nothing and are excluded from the document count. Duplicate
    documents are counted and returned separately. Items are deduplicated, but different texts sharing an id (including
    null) are ranked independently. Other columns are ignored. The result is empty if either input is empty.
    """
    queries = _assign_query_blocks(items, ranking.block_bytes)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    result_dfs = [
        texts.limit(0).selectExpr("0L AS query", "doc_id", "0L AS score", "0 AS rank")
    ]
    for block in queries.metrics["blocks"]:
        query_texts = dict(
            queries.frame.where(F.col("block") == block)
            .select("query", "text")
            .collect()
        )
        result_dfs.append(stage(_rank_block(query_texts, texts, ranking)).frame)
    ranked_df = attach(
        reduce(DataFrame.union, result_dfs),
        queries.select("query", "item_id"),
        ["query"],
        weight=F.lit(1),
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def _assign_query_blocks(items: DataFrame, block_bytes: int) -> StagedTable:
    """Deduplicate items and assign ``query`` and ``block`` ids. A block can exceed ``block_bytes`` by its last text."""
    distinct_df = (
        items.select("item_id", encode_utf8("text").alias("text"))
        .where("length(text) > 0")
        .distinct()
    )
    with_sizes = stage(
        distinct_df.selectExpr(
            "*", "sha2(text, 256) AS digest", "bigint(length(text)) AS bytes"
        )
    )
    cumulative_df = with_running_totals(with_sizes, ["bytes"], ["digest", "item_id"])
    id_exprs = (
        "running_bytes AS query",
        f"(running_bytes - bytes) DIV {block_bytes} AS block",
    )
    return stage(
        cumulative_df.selectExpr("item_id", "text", *id_exprs),
        blocks=F.collect_set("block"),
    )


def _rank_block(
    query_texts: Mapping[int, bytes], texts: DataFrame, ranking: RankingConfig
) -> DataFrame:
    term_to_id: dict[bytes, int] = {}
    query_term_counts = {
        query_id: Counter(
            term_to_id.setdefault(term, len(term_to_id)) for term in terms(bytes(text))
        )
        for query_id, text in query_texts.items()
    }
    counts_df = texts.select(
        "doc_id",
        map_texts(partial(_count_terms, term_to_id), _TERM_COUNTS_TYPE, "text").alias(
            "counted"
        ),
    )
    corpus_stats = {
        "documents": F.expr("count_if(length > 0)"),
        "terms": F.sum("length"),
    }
    vectors = stage(counts_df.select("doc_id", "counted.*"), **corpus_stats)

    idf = np.zeros(len(term_to_id), np.int64)
    for term, doc_freq in (
        vectors.frame.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        idf[term] = math.floor(
            WEIGHT_SCALE
            * math.log((2 * vectors.metrics["documents"] + 2) / (2 * doc_freq + 1))
        )
    queries = {}
    for query_id, term_counts in query_term_counts.items():
        term_ids = np.fromiter(term_counts, np.int64)
        queries[query_id] = Query(
            term_ids, idf[term_ids] * np.fromiter(term_counts.values(), np.int64)
        )

    searcher = _BlockSearcher(queries, len(term_to_id), ranking, **vectors.metrics)
    candidates_df = vectors.frame.where("size(terms) > 0").mapInArrow(
        searcher.best_of, _HIT_SCHEMA
    )
    # Spark also applies the row_number limit before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST) AS rank"
    return candidates_df.selectExpr("*", rank_expr).where(F.col("rank") <= ranking.top)


def _count_terms(
    numbers: Mapping[bytes, int], data: bytes
) -> tuple[int, list[int], list[int]]:
    tokens = terms(data)
    counts = Counter(map(numbers.get, tokens))
    counts.pop(None, None)
    return len(tokens), list(counts), list(counts.values())


@dataclass
class _TopDocuments:
    """Running top-k documents for a query, stored as rows of (negated score, id is null, id)."""

    top: int
    rows: np.ndarray = field(default_factory=lambda: np.empty((0, 3), np.int64))

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top k."""
        return -self.rows[-1, 0] if len(self.rows) == self.top else 1

    def admit(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if (meets_threshold := scores >= self.threshold).any():
            rows = np.vstack(
                [
                    self.rows,
                    np.column_stack([-scores[meets_threshold], ids[meets_threshold]]),
                ]
            )
            self.rows = rows[np.lexsort(rows.T[::-1])[: self.top]]


@dataclass(frozen=True)
class _BlockSearcher:
    """Runs a query block with ``dimensions`` distinct terms. ``documents`` and ``terms`` are corpus-wide counts."""

    queries: Mapping[int, Query]
    dimensions: int
    ranking: RankingConfig
    documents: int
    terms: int

    def best_of(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition's top-k documents per query. Thresholds carry over between batches to improve pruning."""
        top_k_by_query = {
            query_id: _TopDocuments(self.ranking.top) for query_id in self.queries
        }
        for batch in batches:
            self._search(batch, top_k_by_query)
        query_ids = np.repeat(
            list(top_k_by_query), [len(top_k.rows) for top_k in top_k_by_query.values()]
        )
        negated_scores, is_null, ids = np.vstack(
            [top_k.rows for top_k in top_k_by_query.values()]
        ).T
        yield pa.record_batch(
            {
                "query": query_ids,
                "doc_id": pa.array(ids, mask=is_null > 0),
                "score": -negated_scores,
            }
        )

    def _search(
        self, batch: pa.RecordBatch, top_k_by_query: Mapping[int, _TopDocuments]
    ) -> None:
        ids = np.column_stack([batch["doc_id"].is_null(), batch["doc_id"].fill_null(0)])
        sizes = batch["terms"].value_lengths().to_numpy()
        term_ids, counts = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        length_norms = np.repeat(
            [self._damping(length) for length in batch["length"].to_pylist()], sizes
        )
        impacts = 1000 * IMPACT_SCALE * counts // (1000 * counts + length_norms)

        offsets = np.append(0, np.cumsum(sizes))
        active_queries = [
            (self.queries[query_id], top_k)
            for query_id, top_k in top_k_by_query.items()
        ]
        for bucket in build_norm_buckets(
            offsets, term_ids, impacts, self.dimensions, self.ranking.bucket_size
        ):
            active_queries = [
                (query, top_k)
                for query, top_k in active_queries
                if bucket.can_reach(query, top_k.threshold)
            ]
            if not active_queries:
                break
            for query, top_k in active_queries:
                if len(candidates := bucket.survivors(query, top_k.threshold)):
                    top_k.admit(
                        bucket.products(query, candidates), ids[bucket.rows[candidates]]
                    )

    def _damping(self, length: int) -> int:
        """Return the half-saturation term frequency in thousandths, using Python integers to avoid overflow."""
        b = self.ranking.b_percent
        return self.ranking.k1_tenths * (
            100 - b + b * length * self.documents // self.terms
        )
