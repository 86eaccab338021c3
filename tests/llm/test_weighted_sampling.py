"""Test signature collision rates against the exact generalised Jaccard similarity."""

import math
import statistics
from collections import Counter

import pytest

from dwellmark.llm import weighted_sampling
from dwellmark.llm.weighted_sampling import (
    estimate_jaccard_similarity,
    signature_to_hex,
    with_signatures,
)
from tests.llm.samples import (
    reference_xxhash64,
    documents,
    to_little_endian,
    make_edge_case_documents,
    prose,
    uniform,
    with_conflicting_columns,
)

NUM_SAMPLES = 8


def collect_signatures(df):
    return with_signatures(df, NUM_SAMPLES).select("doc_id", "signature").collect()


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    counts = [
        ({"a": 1}, {"a": 2}),
        ({"a": 10}, {"a": 30}),
        ({"a": 20, "b": 1}, {"a": 1, "b": 20}),
        ({"a": 9, "b": 3, "c": 1}, {"a": 8, "b": 4, "d": 2}),
        ({"a": 60, **dict.fromkeys(map(str, range(60)), 1)}, {"a": 60}),
        (
            dict.fromkeys(map(str, range(100)), 1),
            dict.fromkeys(map(str, range(25, 125)), 1),
        ),
        ({"a": 5}, {"b": 5}),
    ]
    # A per-trial word suffix makes the trials independent, which is equivalent to taking more samples.
    rows = [
        (
            1000 * case + 2 * trial + side,
            " ".join(f"{word}_{trial}" for word in Counter(bag).elements()),
            "a",
        )
        for case, bags in enumerate(counts)
        for trial in range(500)
        for side, bag in enumerate(bags)
    ]
    signatures = dict(collect_signatures(documents(spark, rows)))
    for case, (left, right) in enumerate(counts):
        similarity = (Counter(left) & Counter(right)).total() / (
            Counter(left) | Counter(right)
        ).total()
        pairs = [
            zip(signatures[n], signatures[n + 1])
            for n in range(1000 * case, 1000 * case + 1000, 2)
        ]
        assert statistics.mean(
            a == b for pair in pairs for a, b in pair
        ) == pytest.approx(similarity, abs=0.025)


def test_candidate_pruning_does_not_change_signatures(spark, monkeypatch):
    df = documents(spark, [(n, prose(n, 20 * n + 1), "a") for n in range(100)])
    pruned = collect_signatures(df)
    monkeypatch.setattr(weighted_sampling, "HOPELESS_BID", 1e12)
    assert sorted(collect_signatures(df)) == sorted(pruned)


def test_edge_case_rows_are_preserved_and_only_equal_word_counts_share_signatures(
    spark,
):
    rows = [*make_edge_case_documents(), (1, "b a  a", "a"), (2, "a\nb a", "a")]
    output_rows = with_signatures(
        with_conflicting_columns(documents(spark, rows)), NUM_SAMPLES
    ).collect()
    assert {row.terms for row in output_rows} == {"extra"}
    groups = {}
    for row in output_rows:
        groups.setdefault(tuple(row.signature), []).append(row.doc_id)
    assert sorted(sorted(ids) for ids in groups.values() if len(ids) > 1) == [
        [-8, -8],
        [-3, -2, -1],
        [1, 2],
    ]
    assert len(output_rows) == len(rows)
    assert collect_signatures(documents(spark, [])) == []


def test_signature_similarity_and_hex_encoding(spark):
    df = spark.range(1).selectExpr("array(1, -1, 3, 4) AS a", "array(1, -1, 4, 4) AS b")
    actual = df.select(
        estimate_jaccard_similarity("a", "b"), signature_to_hex("a")
    ).first()
    assert actual == (0.75, "00000001ffffffff0000000300000004")


def reference_weighted_sample(text, sample_index):
    """Return the ``(word, t)`` selected by the published consistent weighted sampling algorithm, without pruning."""
    scores = {}
    for word, weight in Counter(text.split()).items():
        salted = (
            reference_xxhash64(to_little_endian(0, 4), word.encode())
            ^ (sample_index * weighted_sampling._SALT_STEP) % 2**63
        )
        hashed = reference_xxhash64(to_little_endian(salted))
        u = uniform(reference_xxhash64(to_little_endian(hashed)), 0, 52)
        v = uniform(hashed, 0, 28)
        r = -math.log(u * v)
        c = -math.log(uniform(hashed, 28, 18) * uniform(hashed, 46, 18))
        beta = -math.log(u) / r
        t = math.floor(math.log(weight) / r + beta)
        scores[word, t] = c / math.exp(r * (t - beta + 1))
    return min(scores, key=scores.get)


def test_signature_values_map_one_to_one_to_reference_samples(spark):
    texts = [prose(n, 5 + 4 * n) for n in range(100)]
    signatures = collect_signatures(
        documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    )
    for i in range(NUM_SAMPLES):
        pairs = {
            (signature[i], reference_weighted_sample(texts[n], i))
            for n, signature in signatures
        }
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({sample for _, sample in pairs})
            < len(texts)
        )
