"""Test importance resampling on held-out labels, and quality rules against Python and SQL references."""

import itertools
import math
import re
import statistics
import zlib
from collections import Counter

import numpy as np
import pytest

from dwellmark.definitions import get_sql_definition
from dwellmark.llm.host_rules import METRIC_COLUMNS, evaluate_documents, evaluate_hosts
from dwellmark.llm.importance import (
    ResamplingConfig,
    gumbel_top_k,
    ngram_buckets,
    resample_documents,
)
from dwellmark.llm.jobs import quality_verdicts
from dwellmark.llm.rows import filter_documents
from dwellmark.llm.tables import read_corpus
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import stage
from tests.llm.samples import (
    reference_xxhash64,
    documents,
    to_little_endian,
    make_edge_case_documents,
    prose,
    uniform,
    sort_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


def make_spam_text(seed):
    """Generate synthetic spam by inserting symbols between words."""
    return prose(seed).replace(" ", "$$$ ")


def reference_quality_metrics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = Counter(zip(words, words[1:], words[2:]))
    repeated = {
        i + offset
        for i in range(len(words))
        if trigrams[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    duplicates = sum(
        bool(split_words(line)) and lines.index(line) < i
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        duplicates,
        len(repeated),
    )


def test_resampling_is_accurate_on_held_out_documents(spark, medium_data):
    labels = read_corpus(spark, medium_data, "labels")
    verdicts = resample_documents(
        read_corpus(spark, medium_data, "documents"), labels.where("doc_id % 2 = 0")
    )
    held_out = verdicts.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.1


def test_resampling_handles_edge_cases_with_capped_label_sample(spark, either_plan):
    rows = [
        *make_edge_case_documents(),
        *[(n, make_spam_text(n) if n % 4 == 0 else prose(n), "a") for n in range(200)],
    ]
    dirty_labels = [(0, 1), (1, None), (None, 1), (999, 1)]
    labels = create_small_table(
        spark,
        [*[(n, int(n % 4 > 0)) for n in range(100)], *dirty_labels],
        LABEL_COLUMNS,
    )
    df = with_conflicting_columns(documents(spark, rows))
    non_spam_rows = [row for row in rows if split_words(row[1]) and "$$$" not in row[1]]
    verdicts = resample_documents(
        df, labels, len(non_spam_rows), ResamplingConfig(most_labels=60)
    )
    assert 30 < verdicts.where("good IS NOT NULL").count() < 80
    filtered_df = filter_documents(df, verdicts)
    assert filtered_df.dtypes == df.dtypes
    assert sort_rows(
        filtered_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(non_spam_rows)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_keeps_all_documents_with_text_when_a_label_class_is_missing(spark, labels):
    df = documents(
        spark, [(1, prose(1), "a"), (2, make_spam_text(2), "a"), (3, None, None)]
    )
    verdicts = resample_documents(df, create_small_table(spark, labels, LABEL_COLUMNS))
    assert [row.kept for row in verdicts.collect()] == [True, True, False]


def plain_buckets(text):
    words = [
        zlib.crc32(word.encode()) for word in re.findall(r"[^\s!-/:-@[-`{-~]+", text)
    ]
    punctuation = [
        zlib.crc32(token.encode()) for token in re.findall(r"[!-/:-@[-`{-~]+", text)
    ]
    bigrams = [second - first + 2**40 for first, second in itertools.pairwise(words)]
    return [
        hashed * 0x9E3779B97F4A7C15 % 2**64 >> 48
        for hashed in words + punctuation + bigrams
    ]


def test_log_ratios_threshold_and_gumbel_scores_match_reference(spark):
    texts = [make_spam_text(n) if n % 5 == 0 else prose(n) for n in range(80)]
    buckets = list(map(plain_buckets, texts))
    is_good = {n: n % 5 > 0 for n in range(40)}
    raw = Counter(itertools.chain(*buckets))
    target = Counter(b for n in is_good if is_good[n] for b in buckets[n])
    scale = target.total() / raw.total()
    log_ratios = [
        statistics.fmean(
            math.log((target[b] + 10) / (raw[b] * scale + 10)) for b in doc
        )
        for doc in buckets
    ]
    rounded_ratios = [round(ratio, 2) for ratio in log_ratios]
    threshold = min(
        sorted(rounded_ratios),
        key=lambda t: sum((rounded_ratios[n] > t) != is_good[n] for n in is_good),
    )

    labels = create_small_table(
        spark, [(n, int(label)) for n, label in is_good.items()], LABEL_COLUMNS
    )
    rows = sorted(
        resample_documents(
            documents(spark, [(n, t, "a") for n, t in enumerate(texts)]), labels
        ).collect()
    )
    uniforms = [
        uniform(
            reference_xxhash64(
                to_little_endian(0, 4),
                to_little_endian(row.doc_id),
                to_little_endian(row.row_hash),
            )
        )
        for row in rows
    ]
    scores = [
        256 * ratio - math.log(-math.log(u)) for ratio, u in zip(log_ratios, uniforms)
    ]
    assert [row.draw for row in rows] == pytest.approx(scores)
    assert [row.kept for row in rows] == [
        s >= sorted(scores)[sum(r <= threshold for r in rounded_ratios)] for s in scores
    ]


def test_scripts_without_spaces_are_tokenized_per_character():
    for text, spaced in {"日本語のtext": "日 本 語 の text", "ไทย": "ไ ท ย"}.items():
        assert ngram_buckets(text.encode(), 16).tolist() == plain_buckets(spaced)
    assert ngram_buckets("한국어 né—e हिंदी".encode(), 16).tolist() == plain_buckets(
        "한국어 né—e हिंदी"
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        resample_documents(
            documents(spark, []), create_small_table(spark, [(1, 1)], LABEL_COLUMNS)
        ).collect()
        == []
    )
    assert evaluate_documents(documents(spark, [])).collect() == []


def test_fitted_prior_recovers_beta_distribution_of_host_failure_rates(spark):
    rng = np.random.default_rng(1)
    rates = np.repeat(rng.beta(4, 12, 3000), sizes := rng.integers(1, 60, 3000))
    pages = zip(
        np.repeat(np.arange(3000), sizes).tolist(),
        (rng.random(len(rates)) < rates).tolist(),
    )
    hosts = evaluate_hosts(
        create_small_table(spark, list(pages), {"host": "int", "failed": "boolean"})
    ).frame.toPandas()
    assert hosts.host_rate.to_numpy() == pytest.approx(
        (hosts.failures + 4) / (hosts.documents + 16), abs=0.015
    )


def test_gumbel_top_k_selects_k_rows_in_proportion_to_weights(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "0L AS row_hash", "id % 2 * ln(3) AS log_weight"
    )
    counts = Counter(
        row.doc_id % 2
        for row in gumbel_top_k(stage(weighted_df), 2000).where("kept").collect()
    )
    assert counts.total() == 2000
    assert counts[1] / 2000 == pytest.approx(0.75, abs=0.03)


def test_quality_metrics_match_reference(spark):
    texts = [
        "a b c a b c",
        "a a a a",
        "a b c x a b c d b c d",
        "x\n\n \n\nx\nx\r\nx \n<|>",
        prose(1, 49),
        prose(1, 50),
    ]
    half_repeated = " ".join(map(str, [*range(100, 115), *range(30), *range(100, 115)]))
    texts += [half_repeated, "99 " + half_repeated.replace(" 29 ", " 99 ")]
    rows = [
        *make_edge_case_documents(),
        *[(n, text, "a") for n, text in enumerate(texts)],
    ]
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows]
    result = evaluate_documents(
        with_conflicting_columns(documents(spark, rows))
    ).select("doc_id", *METRIC_COLUMNS, "base_failed")
    assert sort_rows(result.collect()) == sort_rows(
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected]
    )


def test_drops_all_pages_of_spam_host_but_tolerates_single_bad_page(
    spark, either_plan, tmp_path
):
    pages = [(f"fine{n % 8}", n % 7 == 0) for n in range(320)] + [
        ("farm", n > 2) for n in range(20)
    ]
    pages += [("tiny", True), *[(None, True)] * 30]
    rows = [
        (n, make_spam_text(n) if is_spam else prose(n), host)
        for n, (host, is_spam) in enumerate(pages)
    ]
    documents(spark, [*rows, (999, "too short", "fine0")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    verdicts = quality_verdicts(spark, str(tmp_path))
    assert sorted(row.doc_id for row in verdicts.where("NOT kept").collect()) == [
        *range(320, 340),
        999,
    ]
    assert_matches_sql(verdicts, str(tmp_path), get_sql_definition("quality_verdicts"))


def test_sample_corpus_verdicts_match_sql_definition(spark, small_data):
    assert_matches_sql(
        quality_verdicts(spark, small_data),
        small_data,
        get_sql_definition("quality_verdicts"),
    )
