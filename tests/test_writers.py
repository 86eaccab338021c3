"""Tests that partitioned writes avoid sorting even with Spark's default settings, using synthetic rows."""

import pytest

from dwellmark.sources.csv import write_csv
from dwellmark.sources.outputs import write_routed
from dwellmark.sources.writers import MAX_CONCURRENT_WRITERS_SETTING, open_writers
from tests.support import assert_rows_equal, settings


@pytest.fixture
def limits_at_writes(spark, monkeypatch):
    """Unset the concurrent writer limit and record its value at the start of each partitioned write."""
    writer_cls = type(spark.range(0).write)
    limits = []
    original_partition_by = writer_cls.partitionBy

    def partition_by_spy(self, *columns):
        limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING)))
        return original_partition_by(self, *columns)

    monkeypatch.setattr(writer_cls, "partitionBy", partition_by_spy)
    with settings(spark, {MAX_CONCURRENT_WRITERS_SETTING: "0"}):
        spark.conf.unset(MAX_CONCURRENT_WRITERS_SETTING)
        yield limits


def test_write_routed_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, limits_at_writes
):
    routes = {"even": "id % 2 = 0", "all": "true"}
    dfs_by_route = write_routed(
        spark.range(4, numPartitions=1), str(tmp_path / "rows"), routes
    )
    assert_rows_equal(dfs_by_route["even"], [(0,), (2,)])
    assert limits_at_writes == [8]
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING, None) is None


def test_writer_limit_stays_set_until_all_overlapping_writes_finish(
    spark, limits_at_writes
):
    with open_writers(spark):
        with open_writers(spark):
            pass
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING) == "8"


def test_configured_writer_limit_is_not_overridden(spark):
    with settings(spark, {MAX_CONCURRENT_WRITERS_SETTING: "3"}):
        with open_writers(spark):
            assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING) == "3"
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING) == "3"


def test_partitioned_csv_write_uses_concurrent_writers(
    spark, tmp_path, limits_at_writes
):
    df = spark.range(4, numPartitions=1).selectExpr("id", "id % 2 AS reason")
    assert write_csv(df, str(tmp_path / "rows"), partition_by=["reason"]) == 4
    assert limits_at_writes == [8]
