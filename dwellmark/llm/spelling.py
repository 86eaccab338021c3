"""Grouping rare spellings under a far more frequent word that is one edit away.

Two words that differ by an edit within some window of positions agree on everything outside it. Words are bucketed by
what lies outside a window, and the windows of crowded buckets are halved until every bucket is small. Each bucket is
then compared in dense tiles, and passes on only a count and a best neighbour per word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.llm.edit_tiles import find_single_edit_pairs
from dwellmark.llm.text import ascii_lower, null_to_empty
from dwellmark.operators.joins import attach
from dwellmark.sizing import MAX_TASKS
from dwellmark.staging import StagedTable, stage

# Word characters: ASCII letters and the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_NEIGHBOUR_SCHEMA = "word string, n_near bigint, near string, near_n bigint"


@dataclass(frozen=True)
class SpellingConfig:
    """Which words count, and how many times more frequent a word must be to be another's form.

    The two sizes, in words, change only how the work is spread: ``bucket_size`` is a bound and ``shard_size`` a mean.
    """

    shortest_word: int = 7
    fewest_occurrences: int = 2
    dominance: float = 10.0
    bucket_size: int = 1024
    shard_size: int = 100_000

    def __post_init__(self) -> None:
        if (
            self.dominance <= 1
            or min(self.shortest_word, self.bucket_size, self.shard_size) < 1
        ):
            raise ValueError(
                "A form must be more frequent than its variants, and lengths and sizes must be positive"
            )


def extract_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every run of at least ``min_length`` letters.

    Texts are scanned in full; null and empty ones yield no rows. Duplicate rows each count. Other columns are ignored.
    """
    matches = F.explode(
        F.regexp_extract_all(
            null_to_empty("text"), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
        )
    )
    return documents.select("doc_id", matches.alias("word")).withColumn(
        "word", ascii_lower("word")
    )


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word`` meeting the thresholds.

    ``n`` is the word's row count and ``n_near`` its number of neighbours at edit distance 1. The most frequent
    neighbour, with ties broken by code point order, is its canonical ``form`` if it meets the ``dominance`` ratio.
    ``root`` is the result of following ``form`` transitively. Null words and other columns are ignored, very long words
    are compared in full, and empty input gives an empty result.
    """
    long_words = occurrences.select("word").where(
        F.length("word") >= config.shortest_word
    )
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    words = stage(word_counts.where(F.col("n") >= config.fewest_occurrences))

    is_dominant = F.col("near_n") >= config.dominance * F.col("n")
    with_forms = attach(
        words.frame, find_edit_neighbours(words, config), ["word"], weight=F.lit(1)
    ).select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, F.col("near")).alias("form"),
        F.when(is_dominant, F.col("near_n")).alias("form_n"),
    )
    word_forms = stage(with_forms).frame
    candidate_forms = word_forms.where(
        F.col("n") >= config.dominance * config.fewest_occurrences
    )
    with_roots = attach(
        word_forms, _resolve_roots(candidate_forms), ["form"], skip_null_keys=True
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def find_edit_neighbours(
    words: StagedTable, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """For each distinct ``word`` with neighbours at edit distance 1, return their count ``n_near`` and the best one.

    The best neighbour, ``near``, has the highest ``n`` (returned as ``near_n``), with ties broken by code point order.
    Pairs are aggregated within each task and never shuffled.
    """
    members, num_rows = _build_bounded_buckets(words, config.bucket_size)
    num_shards = max(1, math.ceil(num_rows / config.shard_size))
    sharded = members.withColumn("shard", F.pmod("bucket", num_shards).cast("int"))
    by_shard = sharded.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    agg_exprs = F.expr("sum(n_near) AS n_near"), F.expr(
        "min(struct(-near_n AS rarity, near)) AS best"
    )
    neighbours = (
        by_shard.applyInArrow(_compare_shard, _NEIGHBOUR_SCHEMA)
        .groupBy("word")
        .agg(*agg_exprs)
    )
    return neighbours.selectExpr(
        "word", "n_near", "best.near", "-best.rarity AS near_n"
    )


def _build_bounded_buckets(
    words: StagedTable, bucket_size: int
) -> tuple[DataFrame, int]:
    """Assign words to buckets and return the assignments with an estimated row count.

    A bucket covers the pairs whose longer word has ``longer`` code points and whose first difference falls in
    ``[start, stop)``, so each pair belongs to exactly one bucket. A single-position window cannot be split; its bucket
    holds at most one word per letter of the alphabet, plus one.
    """
    by_length = words.frame.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS longer"
    )
    pending = by_length.selectExpr("*", "0 AS start", "longer AS stop")
    finalized = []
    num_rows = 4 * words.rows
    midpoint = "int((start + stop) DIV 2)"
    halves = f"inline(array(struct(start, {midpoint} AS stop), struct({midpoint} AS start, stop)))"
    bucket_key = "xxhash64(longer, start, stop, left(word, start), right(word, longer - stop)) AS bucket"
    while True:
        members = (
            pending.selectExpr("word", "n", "longer", halves)
            .where("start < stop")
            .selectExpr("*", bucket_key)
        )
        sizes = (
            members.where("stop - start > 1")
            .groupBy("bucket")
            .agg(F.count("*").alias("size"))
        )
        oversized = stage(
            sizes.where(F.col("size") > bucket_size), members=F.sum("size")
        )
        if not oversized.rows:
            return reduce(DataFrame.union, finalized, members), num_rows
        finalized.append(
            attach(members, oversized, ["bucket"], "left_anti", weight="size")
        )
        pending = stage(
            attach(members, oversized, ["bucket"], "left_semi", weight="size")
        ).frame
        num_rows += oversized.metrics["members"]


def _compare_shard(members: pa.Table) -> pa.Table:
    _, bucket_indices, sizes = np.unique(
        members["bucket"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Sort so that a word's best neighbour is the one with the lowest index.
    sort_keys = [
        ("longer", "ascending"),
        ("bucket", "ascending"),
        ("n", "descending"),
        ("word", "ascending"),
    ]
    rows = members.filter(sizes[bucket_indices] > 1).sort_by(sort_keys)
    lengths, buckets, starts, stops = (
        rows[name].to_numpy() for name in ("longer", "bucket", "start", "stop")
    )
    counts = np.zeros(len(rows), np.int64)
    best_indices = np.full(len(rows), len(rows))
    for length, offset, size in zip(
        *np.unique(lengths, return_index=True, return_counts=True)
    ):
        span = slice(offset, offset + size)
        for left, right, diff_pos in find_single_edit_pairs(
            rows["word"][span].to_numpy(), buckets[span], int(length)
        ):
            in_window = (starts[span][left] <= diff_pos) & (
                diff_pos < stops[span][left]
            )
            pair_indices = offset + np.stack([left[in_window], right[in_window]])
            np.add.at(counts, pair_indices, 1)
            np.minimum.at(best_indices, pair_indices, pair_indices[::-1])
    matched = np.flatnonzero(counts)
    words = rows["word"].take(matched)
    neighbours = rows.take(best_indices[matched])
    return pa.table(
        {
            "word": words,
            "n_near": counts[matched],
            "near": neighbours["word"],
            "near_n": neighbours["n"],
        }
    )


def _resolve_roots(word_forms: DataFrame) -> StagedTable:
    """Map each variant, keyed as ``form``, to its ``root`` by pointer jumping, which doubles the hops on each pass."""
    roots = stage(
        word_forms.where("form IS NOT NULL").selectExpr("word AS form", "form AS root")
    )
    while True:
        next_hops = roots.select(F.expr("form AS root"), F.expr("root AS further"))
        joined = stage(
            attach(roots.frame, next_hops, ["root"]), moved=F.count("further")
        )
        if not joined.metrics["moved"]:
            return roots
        roots = joined.select("form", F.expr("coalesce(further, root) AS root"))
