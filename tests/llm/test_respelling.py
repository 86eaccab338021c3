"""Test spelling variant replacement against a reference substitution. All misspellings are synthetic."""

import re

from dwellmark.llm.jobs import respelled_documents
from dwellmark.llm.respelling import respell
from dwellmark.llm.spelling import SpellingConfig
from dwellmark.sources.tables import create_small_table
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.llm.test_spelling import reference_tokenize, reference_variants
from tests.support import read_input_rows

ROOTS = {
    "speling": "spelling",
    "spelling": "spelling",
    "écolle": "école",
    "x" * 99_999: "y",
}


def create_variants_table(spark, roots):
    return create_small_table(
        spark, list(roots.items()), {"word": "string", "root": "string"}
    )


def test_replaces_whole_words_preserving_case_and_other_content(spark, either_plan):
    cases = [
        (
            1,
            "Speling, SPELING\n😀speling_2 spelling",
            "Spelling, SPELLING\n😀spelling_2 spelling",
            3,
        ),
        (1, "spelings misspeling Écolle écolle", "spelings misspeling Écolle école", 1),
        *[(None, "speling " * 40_000, "spelling " * 40_000, 40_000)] * 2,
    ]
    rows = [
        (doc_id, text, "a") for doc_id, text, *_ in cases
    ] + make_edge_case_documents()
    df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS roots", "2 AS changed", "3 AS word"
    )
    result = respell(
        df.selectExpr("*", "'given' AS n_respelled"),
        create_variants_table(spark, ROOTS),
    )
    assert result.columns == [*df.columns, "n_respelled"]

    extra_values = df.first()[3:]
    expected = [
        (doc_id, text, "a", *extra_values, count) for doc_id, _, text, count in cases
    ]
    assert sort_rows(result.collect()) == sort_rows(
        expected + [(*row, *extra_values, 0) for row in make_edge_case_documents()]
    )


def test_handles_empty_variant_and_document_tables(spark):
    row = (1, "speling", "a")
    assert respell(
        documents(spark, [row]), create_variants_table(spark, {})
    ).collect() == [(*row, 0)]
    assert (
        respell(documents(spark, []), create_variants_table(spark, ROOTS)).collect()
        == []
    )


def test_job_replaces_all_variants_with_roots_in_sample_corpus(
    spark, small_data, tmp_path
):
    config = SpellingConfig(fewest_occurrences=1, dominance=2, shortest_word=9)
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(small_data, "documents")
    }
    variants = reference_variants(
        [token for text in texts.values() for token in reference_tokenize(text)], config
    )
    roots = {word: root for word, canonical, root, *_ in variants if canonical}
    output_rows = respelled_documents(
        spark, small_data, str(tmp_path), config
    ).collect()
    assert roots and sorted(row.doc_id for row in output_rows) == sorted(texts)
    for row in output_rows:
        tokens = reference_tokenize(texts[row.doc_id])
        assert reference_tokenize(row.text) == [
            roots.get(token, token) for token in tokens
        ]
        assert re.split("[A-Za-zÀ-ÿ]+", row.text) == re.split(
            "[A-Za-zÀ-ÿ]+", texts[row.doc_id]
        )
        assert (row.n_respelled, row.n_chars) == (
            sum(token in roots for token in tokens),
            len(row.text),
        )
