"""Test key distribution, stability and slot assignment in rendezvous sharding."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dwellmark.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.samples import (
    reference_xxhash64,
    documents,
    to_little_endian,
    make_edge_case_documents,
    uniform,
    sort_rows,
    with_conflicting_columns,
)


def test_shard_sizes_follow_weights_and_keys_move_only_to_or_from_changed_shard(spark):
    layouts = [1, 2, 5], [1, 2, 5, 2], [1, 0, 5]
    shards = (
        spark.range(20_000)
        .select(*[rendezvous_shard("id", weights) for weights in layouts])
        .collect()
    )
    for weights, assignments in zip(layouts, zip(*shards)):
        counts = Counter(assignments)
        assert [counts[shard] for shard in range(len(weights))] == pytest.approx(
            [20_000 * weight / sum(weights) for weight in weights], rel=0.06
        )
    assert all(
        after_add in (old, 3) and (after_remove == old or old == 1)
        for old, after_add, after_remove in shards
    )


def test_shard_assignment_is_independent_of_key_type(spark):
    keys = spark.range(200).selectExpr("id", "int(id) AS narrow", "string(id) AS text")
    shards = keys.select(*[rendezvous_shard(key, [1] * 9) for key in keys.columns])
    assert all(len(set(row)) == 1 for row in shards.collect())


def test_slots_are_contiguous_deterministic_and_in_file_order(
    spark, either_plan, tmp_path
):
    rows = [
        *make_edge_case_documents(),
        *[(n, "copy", "a") for n in range(400)],
        *[(7, f"hot key {n}", "a") for n in range(200)],
    ]
    df = with_conflicting_columns(documents(spark, rows))
    output_rows = write_shards(
        assign_shards(df, [6, 1, 1]), str(tmp_path / "shards")
    ).collect()
    assert sort_rows(
        [(row.doc_id, row.text, row.source) for row in output_rows]
    ) == sort_rows(rows)
    assert len({row.shard for row in output_rows if row.doc_id == 7}) == 1
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))

    reversed_df = assign_shards(
        with_conflicting_columns(documents(spark, rows[::-1])), [6, 1, 1]
    )
    expected = [
        (row.doc_id, row.text, row.shard, row.slot, "extra") for row in output_rows
    ]
    assert sort_rows(
        reversed_df.select("doc_id", "text", "shard", "slot", "draw").collect()
    ) == sort_rows(expected)


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), [1, 1]), str(tmp_path / "shards")
        ).collect()
        == []
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_assignments_match_reference_rendezvous_hashing(spark):
    weights = [1, 0, 2.5, 1]
    rows = [(None, "", "a"), *[(n, "", "a") for n in range(-50, 150)]]

    def reference_shard(key):
        key_hash = to_little_endian(
            reference_xxhash64(
                to_little_endian(0, 4), *([] if key is None else [str(key).encode()])
            )
        )
        uniforms = {
            shard: uniform(reference_xxhash64(key_hash, to_little_endian(shard, 4)))
            for shard in (0, 2, 3)
        }
        return min(
            uniforms, key=lambda shard: -math.log(uniforms[shard]) / weights[shard]
        )

    result = assign_shards(documents(spark, rows), weights).select("doc_id", "shard")
    assert dict(result.collect()) == {key: reference_shard(key) for key, *_ in rows}
