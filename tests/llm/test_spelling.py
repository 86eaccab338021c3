"""Test tiled single-edit search, bucketing and canonical forms against an all-pairs reference."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellmark.llm.edit_tiles import find_single_edit_pairs
from dwellmark.llm.jobs import spelling_variants
from dwellmark.llm.spelling import SpellingConfig, group_variants, extract_words
from dwellmark.sources.tables import create_small_table
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import read_input_rows


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_tokenize(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_variants(occurrences, config=SpellingConfig()):
    counts = Counter(
        word for word in occurrences if len(word or "") >= config.shortest_word
    )
    counts = {word: n for word, n in counts.items() if n >= config.fewest_occurrences}
    neighbours = {word: [] for word in counts}
    for a, b in itertools.combinations(counts, 2):
        if (
            a[0] == b[0] or a[-1] == b[-1] or len(a) == len(b) == 1
        ) and is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    best_matches = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    canonical = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= config.dominance * counts[word]
    }

    def find_root(word):
        return find_root(canonical[word]) if word in canonical else word

    return [
        (
            w,
            canonical.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(canonical.get(w)),
        )
        for w, n in counts.items()
    ]


def create_occurrences_table(spark, words):
    return create_small_table(spark, [(word,) for word in words], {"word": "string"})


@given(
    st.sets(st.text("a\0😀", min_size=3, max_size=4), min_size=1, max_size=100),
    st.integers(1, 3),
)
def test_single_edit_pairs_match_brute_force_within_each_bucket(words, bucket_count):
    words = sorted(words)
    buckets = np.arange(len(words)) * bucket_count // len(words)
    actual = [
        pair
        for left, right, _ in find_single_edit_pairs(words, buckets, 4)
        for pair in zip(left, right)
    ]
    pairs = itertools.combinations(range(len(words)), 2)
    candidates = [
        (i, j)
        for i, j in pairs
        if buckets[i] == buckets[j] and 4 in (len(words[i]), len(words[j]))
    ]
    assert sorted(actual) == [
        (i, j) for i, j in candidates if is_one_edit_apart(words[i], words[j])
    ]


@pytest.mark.parametrize("bucket_size", [1024, 3])
def test_dense_vocabulary_grouping_is_independent_of_bucket_size(
    spark, either_plan, bucket_size
):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(700)]
    words = rng.choices(
        vocabulary, [1 / (rank + 1) for rank in range(len(vocabulary))], k=8000
    )
    config = SpellingConfig(
        shortest_word=1, dominance=2, bucket_size=bucket_size, shard_size=2000
    )
    result = group_variants(create_occurrences_table(spark, words), config)
    assert sort_rows(result.collect()) == sort_rows(reference_variants(words, config))


def test_canonical_forms_require_10x_count_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinn": 20,
        "spelinnn": 2,
        "spelinm": 21,
        "spellinq": 1,
    }
    counts |= {
        "variant": 30,
        "varíant": 30,
        "varrant": 3,
        "variantt": 4,
        "short": 9,
        None: 3,
    }
    result = group_variants(
        with_conflicting_columns(
            create_occurrences_table(spark, Counter(counts).elements())
        )
    )
    actual = {row.word: row[1:] for row in result.collect()}
    assert actual.keys() == counts.keys() - {"spellinq", "short", None}
    assert actual["spelinnn"] == ("spelinn", "spelling", 2, 1, 20)
    assert actual["spelinm"] == (None, "spelinm", 21, 2, None)
    assert actual["varrant"] == ("variant", "variant", 3, 2, 30)
    assert actual["variantt"] == (None, "variantt", 4, 1, None)


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_words = " ".join(["x" * 100_000] * 19 + ["x" * 99_999, "X" * 99_999])
    rows = [
        *make_edge_case_documents(),
        (1, long_words, "a"),
        (2, "ÄBCDEFG äbcdefg×h ÄbcdefgĀÄBCDEFG", "a"),
    ]
    result = group_variants(
        extract_words(with_conflicting_columns(documents(spark, rows)), 7)
    )
    assert sort_rows(result.collect()) == sort_rows(
        reference_variants(
            token for row in rows for token in reference_tokenize(row[1])
        )
    )


def test_empty_input_returns_no_words(spark):
    assert group_variants(extract_words(documents(spark, []))).collect() == []


def test_sample_corpus_variants_match_reference(spark, small_data):
    tokens = [
        token
        for row in read_input_rows(small_data, "documents")
        for token in reference_tokenize(row["text"])
    ]
    assert sort_rows(spelling_variants(spark, small_data).collect()) == sort_rows(
        reference_variants(tokens)
    )


def test_config_requires_dominance_greater_than_one():
    with pytest.raises(ValueError, match="more frequent"):
        SpellingConfig(dominance=1)
