"""Tests comparing source targets with a reference redistribution, and sampled word counts with their budgets."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dwellmark.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.samples import (
    reference_xxhash64,
    documents,
    to_little_endian,
    make_edge_case_documents,
    prose,
    sort_rows,
    with_conflicting_columns,
    split_words,
)

SOURCES = ["hot"] * 6 + ["B", "a", "é", "😀", "～", None]
ROWS = [
    *make_edge_case_documents(),
    (-20, "", "wordless"),
    *[(n, prose(n, 5 + 7 * n % 150), SOURCES[n % len(SOURCES)]) for n in range(600)],
]


def count_words_by_source(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def reference_targets(sizes):
    weights = dict(
        zip([*sorted(sizes.keys() - {None}), None], itertools.cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_each_source_meets_its_redistributed_target(spark, either_plan):
    sizes = count_words_by_source(ROWS)
    targets = reference_targets(sizes)
    plan = plan_mix(documents(spark, ROWS)).collect()
    assert sort_rows([(row.doc_id, row.size) for row in plan]) == sort_rows(
        [(n, len(split_words(t))) for n, t, _ in ROWS]
    )
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert [(row.source_size, row.target) for row in rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(rows)
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5)
        epochs = [row.taken / row.size for row in rows if row.size]
        assert all(max(epochs) - 1 <= doc_epochs <= 2 for doc_epochs in epochs)
        assert sum(doc_epochs % 1 > 0 for doc_epochs in epochs) <= 1


def test_plan_depends_on_seed_but_not_row_order(spark):
    def collect_allocations(rows, seed):
        plan = plan_mix(documents(spark, rows), MixConfig(volume=0.5, seed=seed))
        return sort_rows(plan.select("doc_id", "taken").collect())

    assert (
        collect_allocations(ROWS, 0)
        == collect_allocations(ROWS[::-1], 0)
        != collect_allocations(ROWS, 1)
    )


def test_mixed_word_counts_match_explicit_source_weights(spark):
    rows = [*ROWS, *[(1000, " one  repeated\nrow ", "twins")] * 5]
    df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    targets = {"hot": 30_001, None: 500, "twins": 23}
    mixed = mix_documents(
        df,
        MixConfig(targets, sum(targets.values()) / count_words_by_source(rows).total()),
    )
    assert mixed.dtypes == df.dtypes
    actual = mixed.select("doc_id", "text", "source", "n_chars").collect()
    assert count_words_by_source([row[:3] for row in actual]) == targets
    assert all(row.n_chars == len(row.text) for row in actual)
    duplicate_counts = Counter(row.text for row in actual if row.source == "twins")
    assert duplicate_counts == {" one  repeated\nrow ": 7, " one  repeated": 1}


def test_unreachable_volume_is_capped_at_max_epochs(spark):
    plan = plan_mix(
        documents(spark, [(1, "a b c", "x"), (2, "d", "y")]), MixConfig(volume=9)
    )
    assert sorted(map(tuple, plan.select("doc_id", "target", "taken").collect())) == [
        (1, 6.0, 6),
        (2, 2.0, 2),
    ]


def test_allocations_match_per_source_round_robin_in_hash_order(spark):
    def hash_sort_key(row):
        key = [
            to_little_endian(part)
            for part in (row.doc_id, row.row_hash)
            if part is not None
        ]
        return reference_xxhash64(to_little_endian(0, 4), *key) ^ 2**63

    df = documents(spark, ROWS)
    expected = Counter()
    planned = Counter()
    mixed = Counter()
    plan = sorted(plan_mix(df).collect(), key=hash_sort_key)
    for source, target in reference_targets(count_words_by_source(ROWS)).items():
        budget = int(target + 0.5)
        for row in [row for row in plan if row.source == source] * 2:
            expected[row.doc_id] += min(row.size, budget)
            budget -= min(row.size, budget)
    for row in plan:
        planned[row.doc_id] += row.taken
    for row in mix_documents(df).collect():
        mixed[row.doc_id] += len(split_words(row.text))
    assert planned == mixed == expected


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, [])).collect() == []
