"""Document-level quality rules and host-level filtering based on document failure rates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column
from dwellmark.llm.rows import select_with_row_key
from dwellmark.llm.text import map_texts
from dwellmark.operators.joins import attach
from dwellmark.staging import StagedTable, stage

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are base rules that reject a document; all affect its host's failure rate."""

    fewest_words: int = 50
    most_repeated_percent: int = 50
    most_symbols_per_word: float = 0.1
    most_duplicate_lines_per_word: float = 0.05
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    # A host is rejected if its smoothed failure rate exceeds this threshold.
    most_host_failure_rate: float = 0.5
    # Bounds on the prior weight, in documents. The upper bound keeps the prior from dominating a large host's data.
    prior_documents: tuple[float, float] = (5.0, 1000.0)

    def base_failed(self) -> Column:
        """Return a predicate over :data:`METRIC_COLUMNS` for documents that are too short or too repetitive."""
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.most_repeated_percent * F.col("n_words")
        return (F.col("n_words") < self.fewest_words) | too_repetitive

    def any_failed(self) -> Column:
        """Return a predicate over :data:`METRIC_COLUMNS` for documents that fail any rule."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.most_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.most_duplicate_lines_per_word * n_words)
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def text_metrics(text: ColumnLike) -> Column:
    """Compute a struct of quality metrics over the full text. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words and ``n_symbols`` counts occurrences of :data:`SYMBOLS`. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once.
    """
    return map_texts(
        _compute_metrics,
        pa.struct([(name, pa.int64()) for name in METRIC_COLUMNS]),
        text,
    )


def evaluate_documents(
    documents: DataFrame,
    host: ColumnLike = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each document against the document-level and host-level quality rules.

    Returns the row key, ``host``, :data:`METRIC_COLUMNS`, ``base_failed``, ``failed``, ``host_rate`` and ``kept``.
    A document is kept unless it fails a base rule or :func:`evaluate_hosts` rejects its host. Documents without a host
    have a null ``host_rate`` and skip the host check. Duplicate rows are counted separately and get the same result.
    Empty input produces empty output. Texts are read once, without truncation, and never shuffled. Other columns,
    regardless of name, are only used to distinguish rows.
    """
    metrics_df = select_with_row_key(
        documents, host=as_column(host), measures=text_metrics("text")
    )
    failure_flags = {"base_failed": rules.base_failed(), "failed": rules.any_failed()}
    evaluated_df = stage(
        metrics_df.select("*", "measures.*").drop("measures").withColumns(failure_flags)
    ).frame
    host_stats = evaluate_hosts(evaluated_df, rules).select(
        "host", "documents", "host_rate", "rejected"
    )
    joined_df = attach(evaluated_df, host_stats, ["host"], weight="documents").drop(
        "documents"
    )
    return joined_df.withColumn(
        "kept", F.expr("NOT base_failed AND rejected IS NOT TRUE")
    ).drop("rejected")


def evaluate_hosts(
    evaluated_df: DataFrame, rules: QualityRules = QualityRules()
) -> StagedTable:
    """Aggregate the ``failed`` flag by ``host`` into ``documents``, ``failures``, ``host_rate`` and ``rejected``.

    The rate is the posterior mean under a beta prior fitted to all hosts, so a small host is not rejected for a few
    bad pages. A host exactly at the threshold is not rejected.
    """
    counts = F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    host_stats = stage(
        evaluated_df.where("host IS NOT NULL").groupBy("host").agg(*counts),
        total=F.expr("sum(double(documents))"),
        failed=F.expr("sum(double(failures))"),
        squared_sizes=F.expr("sum(pow(documents, 2))"),
        squared_rates=F.expr("sum(pow(failures, 2) / documents)"),
    )
    alpha, beta = _fit_beta_prior(
        host_stats.rows, rules.prior_documents, **host_stats.metrics
    )
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.select(
        "*",
        rate.alias("host_rate"),
        (rate > rules.most_host_failure_rate).alias("rejected"),
    )


def _fit_beta_prior(
    n_hosts: int,
    weights: tuple[float, float],
    total: float,
    failed: float,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to host failure rates by the weighted method of moments (Kleinman, 1973).

    Variance beyond sampling noise is attributed to real differences between hosts. Less excess variance gives a
    stronger prior.
    """
    min_weight, max_weight = weights
    mean = failed / total if n_hosts else 0.0
    prior_weight = max_weight
    if 0 < mean < 1:
        overdispersion = (squared_rates - total * mean**2) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        max_overdispersion = total - squared_sizes / total - (n_hosts - 1)
        if overdispersion > 0 and max_overdispersion > 0:
            prior_weight = min(
                max(max_overdispersion / overdispersion - 1, min_weight), max_weight
            )
    return mean * prior_weight, (1 - mean) * prior_weight


def _compute_metrics(data: bytes) -> tuple[int, ...]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words),
    )


def _count_words_in_repeats(words: list[bytes]) -> int:
    ngrams = zip(*[words[offset:] for offset in range(REPEAT_WINDOW_WORDS)])
    first_index_by_ngram: dict[tuple[bytes, ...], int] = {}
    first_indices = np.fromiter(
        map(first_index_by_ngram.setdefault, ngrams, range(len(words))), np.int64
    )
    if len(first_index_by_ngram) == len(first_indices):
        return 0
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS))))
