"""Test SimHash fingerprints, BK-tree search and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from dwellmark.llm import bk_trees
from dwellmark.llm.jobs import near_duplicate_groups
from dwellmark.llm.simhash import (
    SimHashConfig,
    find_near_duplicates,
    find_near_duplicate_edges,
    without_near_duplicates,
)
from dwellmark.operators.components import connected_components
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import stage
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    sort_rows,
    with_conflicting_columns,
    split_words,
)


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def make_clustered_fingerprints(seed):
    """Generate a dense cluster, a long chain, isolated pairs at Hamming distances 1 to 5, and boundary values."""
    rng = random.Random(seed)

    def flip_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centre = rng.getrandbits(64)
    cluster = [flip_bits(centre, range(0, 64, 5), rng.randrange(7)) for _ in range(150)]
    chain = itertools.accumulate(
        range(60), lambda value, _: flip_bits(value, range(64), 3), initial=2**63
    )
    isolated = [rng.getrandbits(64) for _ in range(100)]
    neighbours = [
        flip_bits(value, range(64), 1 + i % 5) for i, value in enumerate(isolated)
    ]
    return sorted(map(signed, {*cluster, *chain, *isolated, *neighbours, 0, 2**64 - 1}))


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_forest_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_STEP_PAIRS", 500)
    values = np.array(make_clustered_fingerprints(1))
    forest = bk_trees.BkForest.build(values % 2, values)
    probes = values ^ 6
    tree_ids = np.arange(len(probes)) % 3
    batches = forest.search(tree_ids, probes, radius)
    actual = [
        pair
        for probe_indices, nodes in batches
        for pair in zip(probe_indices, forest.fingerprints[nodes])
    ]
    all_pairs = itertools.product(enumerate(probes.tolist()), values.tolist())
    expected = [
        (i, node)
        for (i, probe), node in all_pairs
        if tree_ids[i] == node % 2 and hamming_distance(probe, node) <= radius
    ]
    assert sorted(actual) == expected


def test_bk_forest_search_prunes_edges_outside_radius(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 4096)
    forest = bk_trees.BkForest.build(0 * values, values)
    comparison_counts = []
    hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    list(forest.search(0 * values[:100], values[:100], 3))
    assert sum(comparison_counts) < 100 * 4096 / 4


def test_near_duplicate_edges_preserve_components_with_fewer_rows(spark, either_plan):
    values = make_clustered_fingerprints(2)
    staged = stage(
        create_small_table(
            spark, [(value,) for value in values], {"fingerprint": "bigint"}
        ).coalesce(2)
    )
    edges = find_near_duplicate_edges(
        staged, SimHashConfig(tree_size=32, shard_size=400)
    ).collect()
    pairs = [
        pair
        for pair in itertools.combinations(values, 2)
        if hamming_distance(*pair) <= 3
    ]
    assert find_connected_components(edges) == find_connected_components(pairs)
    assert len(set(edges)) < len(pairs)


def test_connected_components_handles_long_chain_and_star(spark):
    edges = [
        *[(n, n + 1) for n in range(100)],
        *[(-1, -n) for n in range(2, 200)],
        (500, 501),
        (501, 500),
    ]
    df = create_small_table(
        spark, [*edges, (7, None), (900, 900)], {"a": "bigint", "b": "bigint"}
    ).coalesce(2)
    actual = connected_components(df).collect()
    assert find_connected_components(actual) == find_connected_components(edges)
    assert len({component for _, component in actual}) == 3


def make_sample_corpus():
    long_text = prose(1, 3000)
    near_duplicates = [
        (10 + n, f"{long_text} {prose(9, 12 * n)}", "b") for n in range(4)
    ]
    exact_duplicates = [
        (100 + n, prose(2).upper() if n == 3 else prose(2), "a") for n in range(30)
    ]
    edge_case_duplicates = [
        (None, prose(2), "a"),
        (5, prose(3), "a"),
        (5, prose(3), "b"),
    ]
    return [
        *make_edge_case_documents(),
        *near_duplicates,
        *exact_duplicates,
        *edge_case_duplicates,
    ]


def test_documents_get_reference_fingerprint_and_min_id_in_component(spark):
    rows = make_sample_corpus()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    groups = find_connected_components(
        (a, b)
        for (_, a), (_, b) in itertools.product(fingerprints, fingerprints)
        if hamming_distance(a, b) <= 3
    )
    assert any(len(group) > 1 for group in groups)
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    other
                    for other, v in fingerprints
                    if v in group and other is not None
                ),
                default=None,
            ),
        )
        for group in groups
        for doc_id, value in fingerprints
        if value in group
    ]
    result = find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert sort_rows(
        result.select("doc_id", "fingerprint", "component_id").collect()
    ) == sort_rows(expected)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(
    spark, either_plan
):
    df = with_conflicting_columns(documents(spark, make_sample_corpus()))
    deduplicated_df = without_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    ids = [-8, -8, -7, -6, -5, -4, -3, 5, 10, 100, 103, None, None]
    assert sort_rows(
        deduplicated_df.select("doc_id", "fingerprint").collect()
    ) == sort_rows([(n, "extra") for n in ids])


def test_deduplication_handles_empty_input(spark):
    assert without_near_duplicates(documents(spark, [])).collect() == []


def test_job_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    rows = [*make_edge_case_documents(), *[(n, prose(n), "a") for n in range(40)]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        near_duplicate_groups(spark, str(tmp_path))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        [(n, f"{reference_simhash(text) % 2**64:016x}") for n, text, _ in rows]
    )
