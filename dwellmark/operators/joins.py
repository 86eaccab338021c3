"""Joins between a large fact table and a lookup table of any size, with handling for skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column, ident, row_hash
from dwellmark.sizing import task_rows, wide_task_count
from dwellmark.staging import StagedTable, as_staged, stage

# Keep salt buckets well below the target task size, since several may hash to the same partition.
SALT_BUCKETS_PER_TASK = 4
SAMPLES_PER_SALT_BUCKET = 16
MAX_SALTED_KEYS = 100_000

# A join function that accepts ``facts``, ``lookup``, ``on``, ``how`` and ``weight`` like :func:`attach`.
Join = Callable[..., DataFrame]


def attach(
    facts: DataFrame,
    lookup: DataFrame | StagedTable,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    weight: ColumnLike | None = None,
    skip_null_keys: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on columns of the same name; the fact columns come first in the result.

    The lookup is staged and, if small enough, broadcast to avoid shuffling the facts. Otherwise both sides are
    shuffled, and hot keys are salted in proportion to their row counts. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``; with ``null_safe``, null keys match each other.

    Two options speed up the shuffle join without changing its result. If the lookup was aggregated from the facts,
    pass its fact row count per key as ``weight`` to avoid sampling the facts. With ``skip_null_keys``, fact rows with
    unmatchable null keys are scanned separately and bypass the shuffle, which helps when there are many of them.

    Use ``wide`` for a fact table with many columns and a lookup with unique keys. It selects a shuffle hash join, with
    no sort and partitions sized by row count. Spark sizes by compressed bytes and would give a task gigabytes of rows.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be attached with a {how} join")
    staged_lookup = as_staged(lookup)
    if staged_lookup.fits_broadcast:
        return _join(facts, staged_lookup.frame, on, how, null_safe, "broadcast")

    if skip_null_keys and how in ("left", "left_anti"):
        is_unmatchable = _has_unmatchable_key(on, null_safe)
        joined = attach(
            facts.where(~is_unmatchable),
            staged_lookup,
            on,
            how,
            null_safe,
            weight,
            wide=wide,
        )
        return joined.unionByName(facts.where(is_unmatchable), allowMissingColumns=True)
    return _salted_join(facts, staged_lookup, on, how, null_safe, weight, wide)


def attach_by_shuffle(
    facts: DataFrame,
    lookup: DataFrame | StagedTable,
    on: Sequence[str],
    how: str = "left",
    weight: ColumnLike | None = None,
    *,
    heaviest: int,
) -> DataFrame:
    """Join like :func:`attach` but never broadcast the lookup, for operators that run dozens of joins.

    Unless its key is an integer, even a tiny broadcast allocates a memory page of up to 64 MB on the driver.
    ``heaviest`` is an upper bound on fact rows per key. If that fits one task, staging and skew detection are skipped.
    """
    if heaviest > task_rows(facts.sparkSession):
        return _salted_join(
            facts,
            as_staged(lookup),
            on,
            how,
            null_safe=False,
            weight=weight,
            wide=False,
        )
    return _join(
        facts,
        lookup.frame if isinstance(lookup, StagedTable) else lookup,
        on,
        how,
        False,
        "shuffle_merge",
    )


def first_match(
    rows: DataFrame, candidates: Mapping[str, Column], lookup: DataFrame, key: str
) -> DataFrame:
    """Join each distinct row to the lookup on its first matching candidate key, recorded in ``matched_by``.

    All candidates are tried in a single join, and unmatched rows are dropped. ``key`` must be unique in the lookup.
    """
    ranked_candidates = [
        F.struct(
            F.lit(rank).alias("_rank"),
            F.lit(name).alias("matched_by"),
            candidate.alias(key),
        )
        for rank, (name, candidate) in enumerate(candidates.items())
    ]
    matches = attach(
        rows.select("*", F.inline(F.array(*ranked_candidates))),
        lookup,
        [key],
        how="inner",
    )
    best_match = F.min_by(
        F.struct("matched_by", *lookup.drop(key).columns), "_rank"
    ).alias("_best")
    return (
        matches.groupBy(*rows.columns).agg(best_match).select(*rows.columns, "_best.*")
    )


def _has_unmatchable_key(on: Sequence[str], null_safe: bool) -> Column:
    return F.expr(
        "false" if null_safe else " OR ".join(f"isnull({ident(name)})" for name in on)
    )


def _salted_join(
    facts: DataFrame,
    lookup: StagedTable,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    weight: ColumnLike | None,
    wide: bool,
) -> DataFrame:
    is_unmatchable = _has_unmatchable_key(on, null_safe)
    key_hash = _key_hash(facts, lookup.frame, on)
    if weight is not None:
        key_counts = lookup.frame.select(
            key_hash.alias("_key_hash"), as_column(weight).alias("_rows")
        )
    elif facts.isStreaming:
        # A stream cannot be sampled; the micro-batch size limits the skew instead.
        return _join(facts, lookup.frame, on, how, null_safe, "shuffle_merge")
    else:
        key_counts = _estimate_key_counts(facts.where(~is_unmatchable), key_hash)
    staged_counts = stage(key_counts, facts=F.sum("_rows")) if wide else None
    hot_keys = _hot_keys(staged_counts.frame if staged_counts else key_counts)
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    fact_hash = F.xxhash64("row_id") if "row_id" in facts.columns else row_hash(facts)
    fact_salt = F.when(is_unmatchable, fact_hash).otherwise(
        F.pmod(fact_hash, F.expr("coalesce(_salts, 1L)"))
    )
    salted_facts = _with_salt(facts, hot_keys, key_hash, fact_salt)
    lookup_salts = F.expr("explode(sequence(0L, coalesce(_salts, 1L) - 1))")
    salted_lookup = _with_salt(lookup.frame, hot_keys, key_hash, lookup_salts)
    sides, join_keys = (salted_facts, salted_lookup), [*on, "_salt"]
    if staged_counts:
        row_count = int(staged_counts.metrics["facts"] or 0) + lookup.rows
        num_partitions = wide_task_count(
            facts.sparkSession,
            row_count,
            len(facts.columns) + len(lookup.frame.columns),
        )
        sides = [
            side.repartition(num_partitions, *map(ident, join_keys)) for side in sides
        ]
    return _join(
        *sides, join_keys, how, null_safe, "shuffle_hash" if wide else "shuffle_merge"
    ).drop("_salt")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    hint: str,
) -> DataFrame:
    renames = {name: f"_lookup_{name}" for name in on}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{ident(left)} {equality_op} {ident(right)}" for left, right in renames.items()
    )
    return facts.join(
        lookup.withColumnsRenamed(renames).hint(hint), F.expr(condition), how
    ).drop(*renames.values())


def _key_hash(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys after widening them to a common type, since equal int and bigint values hash differently."""
    common_schema = (
        facts.select(*map(ident, on)).union(lookup.select(*map(ident, on))).schema
    )
    return F.xxhash64(
        *[F.col(ident(field.name)).cast(field.dataType) for field in common_schema]
    )


def _estimate_key_counts(facts: DataFrame, key_hash: Column) -> DataFrame:
    """Estimate the row count per key from a sample just large enough to detect hot keys."""
    fraction = min(
        1.0,
        SAMPLES_PER_SALT_BUCKET * SALT_BUCKETS_PER_TASK / task_rows(facts.sparkSession),
    )
    sampled = facts.select(key_hash.alias("_key_hash")).sample(fraction, seed=0)
    return sampled.groupBy("_key_hash").agg((F.count("*") / fraction).alias("_rows"))


def _hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    The counts and ``MAX_SALTED_KEYS`` only affect partitioning; a missed hot key is still joined correctly.
    """
    rows_per_bucket = task_rows(key_counts.sparkSession) / SALT_BUCKETS_PER_TASK
    hot_key_counts = key_counts.where(F.col("_rows") > rows_per_bucket)
    salt_counts = hot_key_counts.groupBy("_key_hash").agg(
        F.ceil(F.max("_rows") / rows_per_bucket).alias("_salts")
    )
    return stage(salt_counts.orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS)).frame


def _with_salt(
    table: DataFrame, hot_keys: DataFrame, key_hash: Column, salt: Column
) -> DataFrame:
    with_salt_counts = table.withColumn("_key_hash", key_hash).join(
        F.broadcast(hot_keys), "_key_hash", "left"
    )
    return with_salt_counts.select(*map(ident, table.columns), salt.alias("_salt"))
