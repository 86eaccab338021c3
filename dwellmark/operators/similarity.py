"""Exact edit-distance join using q-gram prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

One edit changes at most q of a string's q-grams. Under a global q-gram ordering, two strings within k edits therefore
share one of their first qk + 1 q-grams. Ordering by fewest candidate pairs keeps the candidate set small, even when all
strings have substrings in common. Edit distance is computed only for those candidates.

A string has about as many q-grams as code points, so q-gram shuffles are kept to a minimum. Strings can match only
within a *block*, that is, with equal ``by`` values. Small blocks skip q-gram indexing, and blocks that fit in one task
rank their q-grams within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident
from dwellmark.operators.joins import attach, attach_by_shuffle
from dwellmark.operators.ordering import PLAIN_WINDOW_SHARE
from dwellmark.sizing import task_count, task_rows
from dwellmark.staging import stage

# A block this size has at most 64 pairs per string. Comparing them all is cheaper than building and ranking q-grams.
MAX_UNINDEXED_TEXTS = 256
# A task that ranks q-grams within its partition holds each one in two sorts at once.
COPIES_PER_GRAM = 2


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    text_col: str,
    max_edits: int = 1,
    by: Sequence[str] = (),
    gram_length: int = 3,
) -> DataFrame:
    """Return the distinct left/right string pairs within ``max_edits`` as ``(by..., text_col, match, edits)``.

    An edit inserts, deletes or replaces one code point. Pairs must also match on the ``by`` columns, using null-safe
    equality. Null strings never match. Skewed q-grams are split across as many tasks as their pair count requires.
    """
    if max_edits < 0 or gram_length < 1:
        raise ValueError("The limit cannot be negative, and a gram needs a code point")
    projection = F.struct(*map(ident, by), F.lit(0).alias("_any")).alias(
        "block"
    ), F.col(ident(text_col)).alias("text")
    combined_df = left_df.select(F.lit(True).alias("is_left"), *projection).union(
        right_df.select(F.lit(False), *projection)
    )
    texts_df = stage(combined_df.where("text IS NOT NULL").distinct()).frame.withColumn(
        "bucket", F.xxhash64("block")
    )

    # A bucket is the hash of a blocking key; a collision only overestimates the size of the blocks involved.
    max_texts = min(MAX_UNINDEXED_TEXTS, task_rows(left_df.sparkSession))
    bucket_sizes_df = texts_df.groupBy("bucket").agg(
        F.expr("count(*) AS bucket_texts"), F.expr("sum(length(text)) AS bucket_grams")
    )
    large_buckets = stage(bucket_sizes_df.where(F.col("bucket_texts") > max_texts))
    small_df, large_df = (
        attach(texts_df, large_buckets, ["bucket"], how, weight="bucket_texts")
        for how in ("left_anti", "inner")
    )

    small_right_df = small_df.where("NOT is_left").select(
        "block", F.expr("text AS match")
    )
    small_pairs_df = attach_by_shuffle(
        small_df.where("is_left"),
        small_right_df,
        ["block"],
        "inner",
        heaviest=max_texts,
    )
    large_pairs_df = _candidate_pairs(
        large_df, gram_length, gram_length * max_edits + 1
    )
    candidates_df = small_pairs_df.select("block", "text", "match").union(
        large_pairs_df.select("block", "text", "match")
    )
    matches_df = (
        candidates_df.withColumn("edits", F.levenshtein("text", "match", max_edits))
        .where("edits >= 0")
        .distinct()
    )
    return matches_df.select(
        *[F.col("block")[name].alias(name) for name in by],
        F.col("text").alias(text_col),
        "match",
        "edits",
    )


def _candidate_pairs(df: DataFrame, gram_length: int, prefix_length: int) -> DataFrame:
    """Pair each left ``text`` with each right ``match`` in its ``block``, once per q-gram shared by their prefixes."""
    spark = df.sparkSession
    fits_in_task = F.col("bucket_grams") <= PLAIN_WINDOW_SHARE * task_rows(spark)
    # Checkpoint the generated ids so they are stable before anything references them.
    texts = stage(
        df.withColumn("id", F.monotonically_increasing_id()),
        in_place=F.sum(F.when(fits_in_task, F.length("text")).otherwise(0)),
        spread=F.sum(F.when(~fits_in_task, F.length("text"))),
    )
    num_partitions = task_count(
        spark, COPIES_PER_GRAM * (texts.metrics["in_place"] or 0)
    )
    grams_df = _hashed_ngrams(
        texts.frame.where(fits_in_task).repartition(num_partitions, "bucket"),
        gram_length,
    )
    prefixes_df = _prefixes(
        _count_pairs_within_partitions(grams_df), ["bucket", "id"], prefix_length
    )
    if texts.metrics["spread"]:
        num_partitions = task_count(spark, texts.metrics["spread"])
        grams_df = _hashed_ngrams(
            texts.frame.where(~fits_in_task).repartition(num_partitions, "id"),
            gram_length,
        )
        prefixes_df = prefixes_df.union(
            _prefixes(_count_pairs_across_partitions(grams_df), ["id"], prefix_length)
        )

    prefix_index = stage(
        attach(
            prefixes_df,
            texts.select("id", "is_left", "block", "text"),
            ["id"],
            weight=F.lit(1),
        )
    )
    postings = prefix_index.where("NOT is_left").select(
        "gram", "pairs", "block", F.expr("text AS match")
    )
    return attach(
        prefix_index.frame.where("is_left").drop("pairs"),
        postings,
        ["gram", "block"],
        "inner",
        weight="pairs",
    )


def _hashed_ngrams(texts_df: DataFrame, gram_length: int) -> DataFrame:
    """Return each string's distinct q-grams, hashed with their block; a collision only adds candidate pairs.

    Every string also gets an empty sentinel q-gram, which sorts last. It enters the prefix only for strings short
    enough to match without sharing any q-gram.
    """
    padded_expr = (
        f"concat(repeat(' ', {gram_length - 1}), text, repeat(' ', {gram_length - 1}))"
    )
    chars_df = texts_df.selectExpr(
        "id", "is_left", "bucket", f"split({padded_expr}, '') AS letters"
    )
    substrings_expr = f"transform(letters, (letter, at) -> array_join(slice(letters, at + 1, {gram_length}), ''))"
    grams_expr = f"slice({substrings_expr}, 1, size(letters) - {gram_length - 1})"
    exploded_df = chars_df.selectExpr(
        "*", f"explode(array_union({grams_expr}, array(''))) AS piece"
    )
    return exploded_df.selectExpr(
        "bucket",
        "id",
        "is_left",
        "xxhash64(bucket, piece) AS gram",
        "piece = '' AS is_last",
    )


def _count_pairs_within_partitions(grams_df: DataFrame) -> DataFrame:
    """Add the number of ``pairs`` sharing each q-gram, without a shuffle if the input is partitioned by bucket."""
    gram_window = Window.partitionBy("bucket", "gram")
    left_count, right_count = (
        F.count_if(side).over(gram_window)
        for side in (F.col("is_left"), ~F.col("is_left"))
    )
    return grams_df.withColumn("pairs", left_count.cast("double") * right_count)


def _count_pairs_across_partitions(grams_df: DataFrame) -> DataFrame:
    """Add the number of ``pairs`` sharing each q-gram, for buckets of any size; null if only one side has it."""
    staged_df = stage(grams_df.drop("bucket")).frame
    count_exprs = F.expr(
        "double(count_if(is_left)) * count_if(NOT is_left) AS pairs"
    ), F.expr("count(*) AS holders")
    return attach(
        staged_df,
        staged_df.groupBy("gram").agg(*count_exprs).where("pairs > 0"),
        ["gram"],
        weight="holders",
    )


def _prefixes(
    grams_df: DataFrame, partition_cols: Sequence[str], prefix_length: int
) -> DataFrame:
    """Return the prefix q-grams of each ``id`` that occur on both sides, with the number of ``pairs`` sharing each."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        "is_last", F.asc_nulls_first("pairs"), "gram"
    )
    ranked_df = grams_df.withColumn("place", F.row_number().over(rank_window))
    return (
        ranked_df.where(F.col("place") <= prefix_length)
        .where("pairs > 0")
        .select("id", "gram", "pairs")
    )
