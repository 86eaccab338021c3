"""Tests for PII detection: base spans against Python regexes, and classifier accuracy on held-out data.

All names, addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from dwellmark.errors import InputError
from dwellmark.llm.jobs import personal_data_report, redacted_documents
from dwellmark.llm.personal_data import SpanModel, find_personal_data, redact
from dwellmark.llm.weak_supervision import (
    ABSTAIN,
    AGAINST,
    FOR,
    LabelModelPriors,
    VoteClassifier,
)
from dwellmark.models.logistic import one_hot_encode
from dwellmark.sources import files
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import read_input_rows, read_json_record


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(BASE_PII_RULES.items())
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    )
    formatted_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
    counts = [sum(span[2] == kind for span in spans) for kind in BASE_PII_RULES]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        formatted_spans,
    )


def assert_base_spans(report, rows):
    actual = [
        (
            *row[:-1],
            [
                span
                for span in row.spans.split(",")
                if span.split(":")[0] in BASE_PII_RULES
            ],
        )
        for row in report
    ]
    assert sort_rows(actual) == sort_rows(
        [reference_report(doc_id, text) for doc_id, text, *_ in rows]
    )


def make_pii_sample(seed):
    """Return a text with one candidate span and its expected {(kind, start, end)} set, which is empty for non-PII."""
    rng = random.Random(seed)

    def digits(length):
        return "".join(rng.choices("2345678", k=length))

    token = "".join(rng.choices("0123456789abcdef", k=40))
    date = f"19{digits(2)}-0{digits(1)}-1{digits(1)}"
    surname = rng.choice(["Vorni", "Kasale", "Tunpe", "Dalmi"])
    context, value, kind = rng.choice(
        [
            (rng.choice(['token = "', "password: ", "the key is "]), token, "secret"),
            (rng.choice(["commit ", "sha1: "]), token, None),
            (
                rng.choice(["call me on ", "phone: ", "try "]),
                f"(2{digits(2)}) 555-{digits(4)}",
                "local_phone",
            ),
            (rng.choice(["order no. ", "part "]), f"{digits(3)}-{digits(4)}", None),
            (
                rng.choice(["SSN: ", "under "]),
                f"2{digits(2)}-{digits(2)}-{digits(4)}",
                "national_id",
            ),
            (rng.choice(["born on ", "date of birth: "]), date, "birth_date"),
            (rng.choice(["it rained on ", "release "]), date, None),
            (
                rng.choice(["Dear ", "Yesterday ", "with "]),
                f"{rng.choice(['Maria', 'Jürgen'])} {surname}",
                "name",
            ),
            ("signed: ", f"Karomi {surname}", "name"),
            ("near ", f"{surname} {rng.choice(['River', 'Museum', 'Heights'])}", None),
            ("lives at ", f"{digits(2)} {surname} Road", "street_address"),
            ("to ", f"{surname.lower()} [at] example [dot] org", "spelled_email"),
            ("IBAN ", "GB82 WEST 1234 5698 7654 32", "iban"),
        ]
    )
    prefix = f"{prose(seed, 8)} Then {context}"
    return f"{prefix}{value} was it.", (
        {(kind, len(prefix), len(prefix) + len(value))} if kind else set()
    )


def test_base_spans_match_reference_regexes(spark, tmp_path):
    pieces = [
        *"@.-_+ ()\n😀a019",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000000255",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    rows = [
        *make_edge_case_documents(),
        *[
            (n, "".join(random.Random(n).choices(pieces, k=25)), "a")
            for n in range(600)
        ],
    ]
    adversarial = [
        "a@b.c_d@e.f+g@h.i",
        "1 " * 50_000,
        "x@" + "y." * 20_000 + "z",
        "😀 a@b.cd 10.0.0.1," * 1500,
        "0" * 12,
    ]
    rows += [(1000 + n, text, "a") for n, text in enumerate(adversarial)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_base_spans(personal_data_report(spark, str(tmp_path)).collect(), rows)


def test_em_recovers_labeler_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.6, 0.55, 0.5])
    labels = rng.random(40_000) < 0.3
    positive_votes = labels[:, None] == (rng.random((len(labels), 5)) < accuracies)
    votes = np.where(
        rng.random(positive_votes.shape) < 0.3,
        ABSTAIN,
        np.where(positive_votes, FOR, AGAINST),
    )
    samples = np.column_stack([votes, labels == (rng.random(len(labels)) < 0.7)])
    patterns, counts = np.unique(samples, axis=0, return_counts=True)
    weak_priors = LabelModelPriors(weight=0.001, least_precision=0)
    model = VoteClassifier.fit(
        patterns[:, :5], patterns[:, 5:], [2], counts, weak_priors
    )

    assert model.rates[1, :, FOR] / 0.7 == pytest.approx(accuracies, abs=0.03)
    assert model.rates[0, :, AGAINST] / 0.7 == pytest.approx(accuracies, abs=0.03)
    assert np.diff(model.trait_weights) == pytest.approx(
        2 * np.log(0.7 / 0.3), abs=0.15
    )
    predictions = (
        model.intercept + one_hot_encode(samples, [3] * 5 + [2]) @ model.weights > 0
    )
    assert (
        np.mean(predictions == labels)
        > np.mean(((votes - ABSTAIN).sum(axis=1) > 0) == labels) + 0.05
    )


@pytest.mark.parametrize(
    "counts", [(50, 0, 50), (10**6, 0, 1), (1, 0, 10**6), (1, 10**6, 1), (30, 60, 10)]
)
def test_predictions_follow_only_active_labeler_regardless_of_coverage(counts):
    votes = np.array([[vote, *[ABSTAIN] * 4] for vote in (AGAINST, ABSTAIN, FOR)])
    features = np.zeros((3, 3), np.int64)
    model = VoteClassifier.fit(votes, features, [1] * 3, np.array(counts))
    log_odds = (
        model.intercept
        + one_hot_encode(np.hstack([votes, features]), [3] * 5 + [1] * 3)
        @ model.weights
    )
    assert log_odds[AGAINST] < 0 < log_odds[FOR]
    assert not counts[ABSTAIN] or log_odds[ABSTAIN] < 0


def test_classifier_has_high_precision_and_recall_on_held_out_texts(spark):
    samples = {seed: make_pii_sample(seed) for seed in range(900)}
    df = documents(spark, [(seed, text, "a") for seed, (text, _) in samples.items()])
    annotated = find_personal_data(
        df.where("doc_id >= 600"), SpanModel.fit(df.where("doc_id < 600"))
    )
    predicted = {
        (row.doc_id, *span[:3])
        for row in annotated.collect()
        for span in row.spans
        if not span.is_base
    }
    expected = {
        (seed, *span)
        for seed, (_, spans) in samples.items()
        if seed >= 600
        for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_detection_preserves_rows_and_columns_without_python_udfs_or_shuffles(
    spark, capsys
):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).selectExpr("*", "7 AS spans", "7 AS kind")
    annotated = find_personal_data(df)
    assert annotated.columns == df.columns
    assert sort_rows(annotated.drop("spans").collect()) == sort_rows(
        df.drop("spans").collect()
    )
    assert [row.spans for row in annotated.collect()] == [[]] * len(
        make_edge_case_documents()
    )
    annotated.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redaction_replaces_only_detected_spans(spark):
    expected = {
        "😀 a@b.org, 8.8.4.4\n": "😀 [EMAIL], [IP]\n",
        "1.2.3.4@b.org": "[EMAIL]",
        "+4222 2222 22222.": "[PHONE].",
        "invoice 2012 8878 8988 1883!": "invoice 2012 8878 8988 1883!",
        "visa card 4539 1488 0343 6468!": "visa card [CARD_LIKE]!",
        "": "",
        None: None,
    }
    annotated = find_personal_data(
        documents(spark, [(1, text, "a") for text in expected])
    )
    assert dict(annotated.select("text", redact("text", "spans")).collect()) == expected


def test_report_flags_secrets_but_not_clean_texts_in_sample_corpus(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(medium_data, "documents")
    }
    report = personal_data_report(spark, medium_data).collect()
    assert_base_spans(report, texts.items())
    secret_doc_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search(r'(?i)token = "\w{40}"', text)
    }
    assert (
        {row.doc_id for row in report if "secret" in row.spans}
        >= secret_doc_ids
        != set()
    )
    assert all(re.search("[0-9@]", texts[row.doc_id]) for row in report if row.spans)


def test_redacted_corpus_has_no_detectable_pii(spark, small_data, tmp_path):
    redacted = redacted_documents(spark, small_data, str(tmp_path))
    assert redacted.count() == len(read_input_rows(small_data, "documents"))
    assert redacted.where("contains(text, '[EMAIL]')").count() > 0
    assert (
        personal_data_report(spark, f"{tmp_path}/redacted_documents/run-000001")
        .where("spans <> ''")
        .count()
        == 0
    )
    priors = LabelModelPriors()
    rates = read_json_record(tmp_path, "reliabilities.json")["email"]["form"][
        "personal"
    ]
    expected_rate = (1 + priors.weight * priors.vote_rates[1][FOR]) / (
        1 + priors.weight
    )
    assert rates[FOR] == pytest.approx(expected_rate, abs=0.01)


def test_saved_model_on_stream_matches_fitted_model_on_batch(spark, tmp_path):
    df = documents(
        spark,
        [(seed, make_pii_sample(seed)[0], "a") for seed in range(100)]
        + [(None, None, None)],
    )
    df.write.parquet(f"{tmp_path}/arrived")
    model = SpanModel.fit(df)
    model.save(spark, str(tmp_path))

    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/arrived")
    writer = find_personal_data(
        stream_df, SpanModel.load(spark, str(tmp_path))
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/judged", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    streamed = spark.read.parquet(f"{tmp_path}/judged").collect()
    assert any(not span.is_base for row in streamed for span in row.spans)
    assert sort_rows(streamed) == sort_rows(find_personal_data(df, model).collect())


def test_redaction_uses_provided_model_without_refitting(spark, tmp_path):
    df = documents(spark, [(1, "visa card 4539 1488 0343 6468 of a@b.org", "a")])
    df.write.parquet(f"{tmp_path}/documents.parquet")
    model = SpanModel.fit(df)
    always_negative = [
        replace(classifier, intercept=-99.0) for classifier in model.classifiers
    ]
    SpanModel(model.kinds, always_negative).save(spark, f"{tmp_path}/model")
    redacted = redacted_documents(
        spark, str(tmp_path), str(tmp_path), model_dir=f"{tmp_path}/model"
    )
    assert redacted.first().text == "visa card 4539 1488 0343 6468 of [EMAIL]"


@pytest.mark.parametrize(
    ("field", "complaint"),
    [("evidence", "other labelers"), ("classifiers", "for email")],
)
def test_load_rejects_model_with_mismatched_labelers_or_kinds(
    spark, tmp_path, field, complaint
):
    SpanModel([], []).save(spark, f"{tmp_path}/stored")
    files.write_record(
        spark,
        f"{tmp_path}/span_model.json",
        read_json_record(tmp_path, "span_model.json") | {field: []},
    )
    with pytest.raises(InputError, match=complaint):
        SpanModel.load(spark, str(tmp_path))
