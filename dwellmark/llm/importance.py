"""Select documents similar to high-quality examples using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted, one on the positive examples and one on the full corpus. A document's importance
weight is its likelihood ratio under these models. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, with probability proportional to weight.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike
from dwellmark.functions.numbers import hash_to_uniform
from dwellmark.llm.rows import ROW_KEY, select_with_row_key
from dwellmark.llm.text import map_texts, encode_utf8
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.staging import StagedTable, stage

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY = bytes(ord(" ") if code in _PUNCTUATION else code for code in range(256))
_PUNCTUATION_ONLY = bytes(
    code if code in _PUNCTUATION else ord(" ") for code in range(256)
)
# Matches one UTF-8 character from a script written without spaces: U+0E00 to U+0FFF (Thai, Lao, Tibetan), Myanmar,
# Khmer, and U+3000 to U+9FFF (Chinese and Japanese).
_UNSPACED_SCRIPT_PATTERN = re.compile(
    rb"(?s)[\xe0-\xe9].(?<=\xe0[\xb8-\xbf]|\xe1[\x80-\x82\x9e\x9f]|[\xe3-\xe9].)."
)
# Fibonacci hashing: multiplying by 2**64 / golden ratio mixes a hash into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BIGRAM_OFFSET = 2**40


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for the n-gram models and sampling."""

    bucket_bits: int = 16
    # Pseudocount that shrinks each bucket's ratio toward 1, limiting the influence of rare n-grams.
    smoothing: float = 10.0
    # Weights are normalized to this many n-grams so that document length does not dominate.
    passage_ngrams: int = 256
    # Larger label sets are hash-sampled down to roughly this size. The corpus is always counted in full.
    most_labels: int = 1_000_000
    seed: int = 0


@dataclass(frozen=True)
class NgramRatioModel:
    """Log ratio of target to raw corpus probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        is_target: Column,
        settings: ResamplingConfig = ResamplingConfig(),
    ) -> NgramRatioModel:
        """Fit both models in one pass over ``text``. Each task emits at most one row per bucket."""
        input_df = texts.select(
            encode_utf8("text").alias("text"),
            is_target.eqNullSafe(True).alias("is_target"),
        )
        counts_df = input_df.mapInArrow(
            partial(_count_buckets, settings.bucket_bits),
            "bucket long, raw long, target long",
        )
        totals = (
            counts_df.groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        bucket, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.zeros(2**settings.bucket_bits)
        log_ratios[bucket] = np.log(
            (target_counts + settings.smoothing)
            / (expected_counts + settings.smoothing)
        )
        return cls(log_ratios)

    def mean_log_ratio(self, text: ColumnLike) -> Column:
        """Return the mean log ratio over all n-grams in the text, or null if there are none."""
        return map_texts(partial(_mean_log_ratio, self.log_ratios), pa.float64(), text)


@dataclass(frozen=True)
class QualityClassifier:
    """Classifies text from any source as low quality if its mean log ratio, rounded to 0.01, is at most ``cut``."""

    model: NgramRatioModel
    cut: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ResamplingConfig = ResamplingConfig(),
    ) -> QualityClassifier:
        """Fit the model as in :func:`resample_documents` and choose the threshold that best separates the classes."""
        labelled_df = attach(
            documents.select("doc_id", "text"),
            _sample_examples(labels, settings),
            ["doc_id"],
        )
        model = NgramRatioModel.fit(labelled_df, F.col("good"), settings)
        scored_df = labelled_df.where("good IS NOT NULL").withColumn(
            "log_ratio", model.mean_log_ratio("text")
        )
        return cls(model, _find_best_threshold(scored_df)[0])

    def is_poor(self, text: ColumnLike) -> Column:
        """Return a predicate that is true for low-quality text, including text with no n-grams."""
        return F.coalesce(
            F.round(self.model.mean_log_ratio(text), 2) <= self.cut, F.lit(True)
        )


def resample_documents(
    documents: DataFrame,
    labels: DataFrame,
    count: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each document's row key, ``good`` label, ``log_ratio``, ``log_weight``, ``draw`` and ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for positive, 0 for negative). Null labels are ignored, and conflicting
    labels resolve to negative. ``count`` is the sample size. It defaults to the number of documents scoring above the
    threshold that best separates the classes, or to all documents if either class has no examples.

    Null, empty and blank texts have weight 0: their log values and draw are null, and they are never kept. Duplicate
    rows get the same draw, and all ties at the cutoff are kept. Empty input produces empty output. Texts are read
    twice, without truncation, and never shuffled. Other columns, regardless of name, are only used to distinguish rows.
    """
    examples = _sample_examples(labels, settings)
    model = NgramRatioModel.fit(
        attach(documents.select("doc_id", "text"), examples, ["doc_id"]),
        F.col("good"),
        settings,
    )
    scored_df = attach(
        select_with_row_key(documents, log_ratio=model.mean_log_ratio("text")),
        examples,
        ["doc_id"],
    )
    weighted = stage(
        scored_df.withColumn("log_weight", F.col("log_ratio") * settings.passage_ngrams)
    )
    return gumbel_top_k(
        weighted,
        _find_best_threshold(weighted.frame)[1] if count is None else count,
        settings.seed,
    )


def gumbel_top_k(weighted: StagedTable, count: int, seed: int = 0) -> DataFrame:
    """Add ``draw`` (``log_weight`` plus Gumbel noise hashed from the row key) and flag the top rows as ``kept``.

    The cutoff at rank ``count`` is found with a distributed range sort, so ``count`` can cover most of the table.
    """
    noise = -F.log(-F.log(hash_to_uniform(F.xxhash64(F.lit(seed), *ROW_KEY))))
    perturbed = weighted.select("*", (F.col("log_weight") + noise).alias("draw"))
    cutoff = -math.inf if count > 0 else math.inf
    if 0 < count < perturbed.rows:
        sort_keys = perturbed.where("draw IS NOT NULL").select(
            F.expr("-draw AS descending")
        )
        ranked_df = with_row_numbers(sort_keys, "place", ["descending"], fine=True)
        cutoff = max(
            (
                -row.descending
                for row in ranked_df.where(F.col("place") == count).collect()
            ),
            default=cutoff,
        )
    return perturbed.frame.withColumn(
        "kept", F.coalesce(F.col("draw") >= cutoff, F.lit(False))
    )


def ngram_buckets(data: bytes, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of each word, punctuation run and word bigram.

    Bigrams are hashed by the difference of their word hashes, so all repeated-word bigrams, such as "the the", share
    one bucket. In scripts written without spaces, each character is treated as a word.
    """
    segmented_text = _UNSPACED_SCRIPT_PATTERN.sub(
        rb" \g<0> ", data.translate(_WORDS_ONLY)
    )
    word_hashes = np.fromiter(map(zlib.crc32, segmented_text.split()), np.uint64)
    punctuation_hashes = np.fromiter(
        map(zlib.crc32, data.translate(_PUNCTUATION_ONLY).split()), np.uint64
    )
    hashes = np.concatenate(
        [word_hashes, punctuation_hashes, np.diff(word_hashes) + _BIGRAM_OFFSET]
    )
    return (hashes * _HASH_MULTIPLIER >> (64 - bucket_bits)).astype(np.int64)


def _sample_examples(labels: DataFrame, settings: ResamplingConfig) -> StagedTable:
    valid_labels_df = labels.select(
        "doc_id", F.col("quality").cast("boolean").alias("good")
    ).dropna()
    sample_fraction = settings.most_labels / max(valid_labels_df.count(), 1)
    sampled_df = valid_labels_df.where(
        hash_to_uniform(F.xxhash64(F.lit(settings.seed), "doc_id")) < sample_fraction
    )
    return stage(sampled_df.groupBy("doc_id").agg(F.bool_and("good").alias("good")))


def _find_best_threshold(scored_df: DataFrame) -> tuple[float, int]:
    """Return the lowest ``log_ratio`` threshold that minimizes misclassifications, and the row count above it.

    Collects a histogram with bin width 0.01, which stays small because log ratios have a limited range.
    """
    counts = F.count("*"), F.count_if("good"), F.count_if(~F.col("good"))
    histogram = scored_df.groupBy(F.round("log_ratio", 2)).agg(*counts).collect()
    bins = [
        (-math.inf, 0, 0, 0),
        *sorted(row for row in histogram if row[0] is not None),
    ]
    running_rows, running_positives, running_negatives = (
        np.array([bin_row[1:] for bin_row in bins]).cumsum(axis=0).T
    )
    best_index = (
        np.argmax(running_negatives - running_positives) if running_positives[-1] else 0
    )
    return bins[best_index][0], int(running_rows[-1] - running_rows[best_index])


def _count_buckets(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    non_target_counts, target_counts = np.zeros((2, 2**bucket_bits), np.int64)
    for batch in batches:
        for text, is_target in zip(batch["text"], batch["is_target"].to_pylist()):
            np.add.at(
                target_counts if is_target else non_target_counts,
                ngram_buckets(text.as_py(), bucket_bits),
                1,
            )
    raw_counts = non_target_counts + target_counts
    buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": buckets,
            "raw": raw_counts[buckets],
            "target": target_counts[buckets],
        }
    )


def _mean_log_ratio(log_ratios: np.ndarray, data: bytes) -> float | None:
    buckets = ngram_buckets(data, len(log_ratios).bit_length() - 1)
    return float(log_ratios[buckets].mean()) if len(buckets) else None
