"""End-to-end pipeline tests on a corpus seeded with test cases for each stage."""

import re

import pytest

import corpus_pipeline
from dwellmark.llm.positions import row_position
from dwellmark.sizing import BROADCAST_BYTES_SETTING
from dwellmark.sources.tables import create_small_table
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import settings


def write_corpus(spark, directory, rows, labels):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_small_table(
        spark, labels, {"doc_id": "bigint", "quality": "int"}
    ).write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_stages_drop_expected_documents_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    # Synthetic documents: clean text, symbol spam, short text, one exact duplicate and one near-duplicate.
    clean = [
        (n, prose(n, 4000 if n == 1 else 120), f"source{n % 4}") for n in range(100)
    ]
    spam = [(n, prose(100).replace(" ", "### "), "source0") for n in range(100, 110)]
    too_short = [(n, prose(n, 20), "source1") for n in range(110, 115)]
    duplicates = [
        (120, clean[0][1], "source2"),
        (121, clean[1][1] + " Karomi.", "source3"),
    ]
    edge_cases = [
        (doc_id, text, source and "source3")
        for doc_id, text, source in make_edge_case_documents()
    ]
    labels = [(n, int(n < 100)) for n in range(0, 110, 2)]
    data_dir = write_corpus(
        spark, tmp_path, [*clean, *spam, *too_short, *duplicates, *edge_cases], labels
    )

    tokenized = corpus_pipeline.run(spark, data_dir, data_dir).collect()
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/corpus_pipeline/{name}/*")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    raw, selected, filtered, deduped, mixed = (
        df.select("doc_id", "text").collect() for df in [input_df, *stage_dfs]
    )

    def get_dropped_ids(before, after):
        return {row.doc_id for row in before} - {row.doc_id for row in after}

    assert get_dropped_ids(raw, selected) == {*range(100, 110), -1, -2, -3}
    assert get_dropped_ids(selected, filtered) == {*range(110, 115), -4, -5, -7}
    assert get_dropped_ids(filtered, deduped) == {120, 121}
    assert len(deduped) == len(set(deduped)) == len(filtered) - 3
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3)
    assert [row.round_trips for row in tokenized] == [True] * len(mixed)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, data_dir).count() == len(tokenized)


def test_encode_tokens_preserves_input_columns_named_like_temporary_columns(
    spark, tmp_path
):
    df = documents(spark, [(1, "a", None)]).selectExpr(
        "*", "'own' AS text_hash", "7 AS decoded", "'x' AS n_tokens"
    )
    (row,) = corpus_pipeline.encode_tokens(spark, df, str(tmp_path)).collect()
    passthrough = {"doc_id": 1, "source": None, "text_hash": "own", "decoded": 7}
    assert row.asDict() == passthrough | {
        "token_ids": [64],
        "n_tokens": 1,
        "round_trips": True,
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "name", ["quality_classifier", "quality_rules", "near_dedup", "source_mixing"]
)
def test_text_is_not_shuffled_when_per_document_results_exceed_broadcast_limit(
    spark, tmp_path, capsys, name
):
    rows = [
        (n, prose(n % 90, 60 if n % 5 else 20).replace("a", "a" if n % 6 else "#"), "a")
        for n in range(120)
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 6 > 0)) for n in range(60)]
    )
    # The broadcast limit fits one row per source, but not one row per document.
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
        result = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir)
        result.explain()
        assert 0 < result.count() != len(rows)
    assert not re.search(r"\bExchange", capsys.readouterr().out)


def test_row_position_requires_direct_parquet_scan(spark, tmp_path):
    scan = spark.read.parquet(
        f"{write_corpus(spark, tmp_path, make_edge_case_documents(), [])}/documents.parquet"
    )
    assert row_position(scan.select("text").where("text <> ''")) is not None
    unsupported = (
        scan.union(scan),
        scan.selectExpr("explode(array(1, 2))"),
        spark.read.text(__file__),
        spark.range(1),
    )
    assert [row_position(df) is None for df in unsupported] == [True] * 4
