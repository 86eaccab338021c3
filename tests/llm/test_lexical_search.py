"""Tests comparing pruned BM25 search with brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from dwellmark.llm.jobs import benchmark_search
from dwellmark.llm.lexical_search import RankingConfig, rank_documents
from dwellmark.llm.norm_buckets import Query, build_norm_buckets
from dwellmark.sources.tables import create_small_table
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import read_input_rows, settings

ITEM_COLUMNS = {"item_id": "bigint", "text": "string"}


def reference_tokenize(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_bm25_ranking(items, rows, top_k=10, k1=8, b=75):
    term_freqs = [
        (row[0], counts)
        for row in rows
        if (counts := Counter(reference_tokenize(row[1])))
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    n_docs = len(term_freqs)
    total_terms = sum(counts.total() for _, counts in term_freqs)
    length_norms = [
        k1 * (100 - b + b * counts.total() * n_docs // total_terms)
        for _, counts in term_freqs
    ]
    ranked = []
    for item_id, text in set(items):
        idfs = [
            (t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1))))
            for t in reference_tokenize(text)
        ]
        scored = [
            (
                doc_id,
                sum(
                    idf * (10**9 * counts[t] // (1000 * counts[t] + length_norm))
                    for t, idf in idfs
                ),
            )
            for (doc_id, counts), length_norm in zip(term_freqs, length_norms)
        ]
        hits = sorted(
            (hit for hit in scored if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        ranked += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)]
    return ranked


def test_bounds_prune_most_vectors_without_false_negatives():
    rng = np.random.default_rng(1)
    dense = (
        rng.integers(1, 1000, (2000, 60))
        * (rng.random((2000, 60)) < 0.2)
        * rng.integers(1, 1000, (2000, 1))
    )
    rows, coordinates = np.nonzero(dense)
    buckets = list(
        build_norm_buckets(
            np.searchsorted(rows, range(2001)),
            coordinates,
            dense[rows, coordinates],
            60,
            50,
        )
    )
    for _ in range(30):
        query = Query(rng.choice(60, 12, replace=False), rng.integers(0, 9000, 12))
        exact_scores = dense[:, query.coordinates] @ query.weights
        threshold = np.sort(exact_scores)[-10]
        candidate_buckets, scores = [
            bucket for bucket in buckets if bucket.can_reach(query, threshold)
        ], {}
        for bucket in candidate_buckets:
            candidates = bucket.survivors(query, threshold)
            scores |= dict(
                zip(bucket.rows[candidates], bucket.products(query, candidates))
            )
        assert scores == {
            row: exact_scores[row]
            for row in {*scores, *np.flatnonzero(exact_scores >= threshold)}
        }
        assert len(candidate_buckets) < 0.8 * len(buckets)
        assert len(scores) < 200


@pytest.mark.parametrize(
    "ranking",
    [RankingConfig(), RankingConfig(3, 12, 40, block_bytes=300, bucket_size=4)],
)
def test_ranking_matches_brute_force_on_edge_cases(spark, either_plan, ranking):
    duplicates = [
        (doc_id, prose(7), "a") for doc_id in [*range(520, 500, -1), None, 2**63 - 1]
    ]
    rows = [
        *make_edge_case_documents(),
        *duplicates,
        *[(n, prose(n, 5 + 3 * n), "a") for n in range(100)],
    ]
    items = [(n, prose(n, 10)) for n in range(9)] + [
        (3, prose(3, 10)),
        (4, prose(1003)),
        (None, prose(1001, 20)),
    ]
    items += [
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, "unheard"),
        (24, "LONE, lone ÄÖ 😀"),
        (25, prose(-6, 3000)),
    ]
    items_df = create_small_table(spark, items, ITEM_COLUMNS)
    docs_df = documents(spark, rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        ranked = rank_documents(
            with_conflicting_columns(items_df),
            with_conflicting_columns(docs_df),
            ranking,
        ).collect()
    assert sort_rows(ranked) == sort_rows(
        reference_bm25_ranking(
            items, rows, ranking.top, ranking.k1_tenths, ranking.b_percent
        )
    )


@pytest.mark.parametrize(
    "items, rows",
    [([], [(1, "a", "a")]), ([(1, "a")], []), ([(1, "!")], [(1, None, "a")])],
)
def test_empty_queries_or_corpus_return_no_rows(spark, items, rows):
    ranked = rank_documents(
        create_small_table(spark, items, ITEM_COLUMNS), documents(spark, rows)
    )
    assert ranked.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert ranked.collect() == []


def test_benchmark_search_matches_brute_force_on_sample_data(spark, medium_data):
    items = [
        (row["item_id"], row["text"])
        for row in read_input_rows(medium_data, "benchmark")
    ]
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(medium_data, "documents")
    ]
    assert sort_rows(benchmark_search(spark, medium_data).collect()) == sort_rows(
        reference_bm25_ranking(items, rows)
    )
