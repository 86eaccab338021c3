"""Tests for readers and writers: round trips, error reporting and recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dwellmark import staging
from dwellmark.errors import InputError
from dwellmark.plans.ingest.landing import deal_csv_import
from dwellmark.plans.ingest.statistics import population_feed_ingest, rate_feed_ingest
from dwellmark.sources.csv import read_csv, read_typed_csv, write_csv
from dwellmark.sources.outputs import VersionedTable, build_once, write_routed
from dwellmark.sources.tables import read_table, create_small_table
from dwellmark.staging import get_checkpoint_dir
from tests.support import assert_rows_equal, read_csv_rows, settings, write_input


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " ",
        "\t",
        '"',
        '""',
        ',"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "007",
        "null",
        "\ufeff가",
    ]
    rows = [(text, 0.1 + 0.2 * i, text) for i, text in enumerate(texts)]
    schema = {"first": "string", "number": "double", "last": "string"}
    assert write_csv(
        create_small_table(spark, rows, schema), str(tmp_path / "out")
    ) == len(rows)
    assert set(
        map(tuple, read_typed_csv(spark, str(tmp_path / "out"), schema).collect())
    ) == set(rows)
    assert [row["last"] for row in read_csv_rows(tmp_path)] == [
        text or "" for text in texts
    ]


def test_inferred_types_can_be_overridden_by_position_or_name(spark, tmp_path):
    path = tmp_path / "made_up.csv"
    path.write_text(
        '\ufeffphone,"area (a.b, c)",floor,day\n007,1.5,3,20200101\n', encoding="utf-8"
    )
    assert read_csv(spark, str(path)).first() == (7, 1.5, 3, 20200101)
    selected_df = read_csv(
        spark,
        str(path),
        {0: "string", "day": "string"},
        ["day", "phone", "area (a.b, c)"],
    )
    assert selected_df.first() == ("20200101", "007", 1.5)
    with pytest.raises(InputError, match="no columns"):
        read_csv(spark, str(path), {9: "string"})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(monkeypatch, master):
    monkeypatch.setenv(staging.LOCAL_CHECKPOINT_ENV_VAR, "on-this-machine")
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_stage_recomputes_metrics_when_metrics_event_times_out(spark, monkeypatch):
    monkeypatch.setattr(staging, "METER_PATIENCE_SECONDS", 0)
    staged = staging.stage(spark.range(7), highest=F.max("id"))
    assert (staged.rows, staged.metrics) == (7, {"highest": 6})


def test_feed_ingest_reuses_completed_output(spark, small_data, tmp_path):
    ingested_rows = rate_feed_ingest(spark, small_data, str(tmp_path)).collect()
    assert len(read_csv_rows(tmp_path)) == len(ingested_rows) > 0
    assert_rows_equal(
        rate_feed_ingest(spark, str(tmp_path / "no inputs here"), str(tmp_path)),
        ingested_rows,
    )


def test_feed_ingest_rejects_trailing_text_but_accepts_duplicate_json_keys(
    spark, tmp_path
):
    # Synthetic payloads; the last two are intentionally malformed.
    templates = [
        "[{%s}]",
        '[7,{"note":1,"note":2,%s}]',
        '[{%s}],"err":1',
        "[{%s}]}]] junk",
    ]
    fields = '"C1_NM":"주택담보대출","ITM_NM":"총인구수","PRD_DE":"%d","DT":"3"'
    payloads = [
        {
            "payload_id": start_period + i,
            "feed": feed,
            "payload": template % (fields % (start_period + i)),
        }
        for feed, start_period in (("rates", 202301), ("population", 2020))
        for i, template in enumerate(templates)
    ]
    data_dir = write_input(tmp_path, "stat_payloads", payloads)
    assert_rows_equal(rate_feed_ingest(spark, data_dir), [(202301, 3.0), (202302, 3.0)])
    assert_rows_equal(
        population_feed_ingest(spark, data_dir).select("stat_year", "population"),
        [(2020, 3), (2021, 3)],
    )


def test_build_once_retries_interrupted_write_without_deleting_partial_output(
    spark, tmp_path
):
    def interrupted_write(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        build_once(spark, str(tmp_path), interrupted_write)
    assert (
        spark.read.parquet(
            build_once(spark, str(tmp_path), spark.range(5).write.parquet)
        ).count()
        == 5
    )
    assert (
        spark.read.parquet(build_once(spark, str(tmp_path), interrupted_write)).count()
        == 5
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_write_routed_supports_overlapping_and_empty_routes(spark, tmp_path):
    routes = {"low": "id < 2", "even": "id % 2 = 0", "none": "false"}
    dfs_by_route = write_routed(spark.range(4), str(tmp_path / "out"), routes)
    ids = {
        name: sorted(row.id for row in df.collect())
        for name, df in dfs_by_route.items()
    }
    assert ids == {"low": [0, 1], "even": [0, 2], "none": []}


def test_versioned_table_upserts_by_key_and_commits_idempotently(spark, tmp_path):
    schema = {"key": "string", "value": "int"}
    table = VersionedTable(spark, str(tmp_path), schema, key=["key"], snapshot_every=2)
    assert_rows_equal(table.read(), [])
    for rows in (
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3)],
        [("c", 1)],
        [(None, 2)],
    ):
        assert table.commit(create_small_table(spark, rows, schema))
    assert not table.commit(create_small_table(spark, [("b", 9)], schema), version=3)
    # Simulate a partial file left by an interrupted write.
    Path(tmp_path, "changes-00000004/try-0").mkdir(parents=True)
    Path(tmp_path, "changes-00000004/try-0/part-0.parquet").write_bytes(b"PAR1")
    assert_rows_equal(
        table.read(), [("a", 3, 1), ("b", 1, 0), ("c", 1, 2), (None, 2, 3)]
    )


def test_appended_versions_are_compacted_without_duplicates(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"}, snapshot_every=2)
    for version in range(6):
        assert table.commit(spark.range(version, version + 1, 1, 1), version)
    assert_rows_equal(table.read(), [(version, version) for version in range(6)])
    scanned_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert scanned_dirs == {
        "snapshot-00000002",
        "snapshot-00000004",
        "changes-00000005",
    }
