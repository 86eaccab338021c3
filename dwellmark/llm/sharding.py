"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column, row_hash
from dwellmark.functions.numbers import hash_to_uniform
from dwellmark.llm.rows import restore_columns, stash_columns
from dwellmark.operators.ordering import with_row_numbers


def rendezvous_shard(
    key: ColumnLike, weights: Sequence[float], seed: int = 0
) -> Column:
    """Return the zero-based shard index for a key. Each shard receives keys in proportion to its weight.

    Each shard gets an exponentially distributed score, seeded by the key and its own index, and the lowest is chosen.
    Adding or reweighting a shard therefore only moves keys to or from that shard; a weight of 0 disables it. Keys are
    hashed as strings, so widening their type does not change assignments. Null is treated like any other key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError(
            "Shard weights must not be negative, and at least one must be positive"
        )
    key_hash = F.xxhash64(F.lit(seed), as_column(key).cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        score = -F.log(hash_to_uniform(F.xxhash64(key_hash, shard))) / weight
        return F.when(weight > 0, F.struct(score.alias("wait"), shard.alias("shard")))

    return F.array_min(F.transform(F.lit(list(map(float, weights))), score_shard))[
        "shard"
    ]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: ColumnLike = "doc_id",
    shuffle_by: Sequence[str] = ("*",),
    seed: int = 0,
) -> DataFrame:
    """Add or overwrite each record's ``shard`` and ``slot``, its consecutive zero-based index within the shard.

    Slots are ordered by a hash of the ``shuffle_by`` columns, which shuffles each shard deterministically. Rows are
    numbered by range, so a shard can be far larger than one task could hold. Computing the ranges takes two passes over
    those columns, so pass a unique key if there is one. Records with equal keys share a shard, and those that also have
    equal ``shuffle_by`` values get adjacent slots. Empty input yields an empty result. Record size is ignored, so a
    very long text is assigned like any other.
    """
    sort_key = F.xxhash64(F.lit(seed), row_hash(records.select(*shuffle_by)))
    sharded = stash_columns(
        records, shard=rendezvous_shard(key, weights, seed), draw=sort_key
    )
    numbered = with_row_numbers(sharded, "number", ["draw"], by=["shard"], fine=True)
    return restore_columns(
        numbered.withColumn("slot", F.col("number") - 1), records, "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` as Parquet partitioned by shard, and read it back.

    Reading a shard's files in name order yields its records in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
