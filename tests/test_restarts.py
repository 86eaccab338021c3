"""Test that restarted and incremental jobs produce the same result as a single uninterrupted run."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from dwellmark.catalogue import JOB_GROUPS, JOBS
from dwellmark.definitions import get_sql_definition
from dwellmark.plans.features.revisions import rate_revision_merge
from dwellmark.sources.schemas import TABLES
from dwellmark.sources.tables import read_table
from dwellmark.streaming.io import BATCH_BYTES_SETTING
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_input_rows,
    run_sql,
    get_selected_names,
    settings,
    run_concurrently,
    write_input,
)

STREAMED_TABLES = {
    "stream_geocode_cache": "geocoder_replies",
    "stream_price_scoring": "deals_test",
}


@pytest.fixture(scope="module")
def fed_in_pieces(spark, small_data, tmp_path_factory, request):
    """Run each stream on randomly ordered rows: one file first, then two more micro-batches after a restart."""

    def run_incrementally(name):
        job_dir = root / name
        streamed_table = STREAMED_TABLES.get(name, "deals_train")
        for table in TABLES.keys() - {streamed_table}:
            write_input(job_dir / "in", table, read_input_rows(small_data, table))
        rows = read_input_rows(small_data, streamed_table)
        random.Random(1).shuffle(rows)
        data_dir = write_input(job_dir / "in", streamed_table, rows[0::3])
        JOBS[name](spark, data_dir, str(job_dir / "out"))
        for part in (1, 2):
            write_input(job_dir / "in", streamed_table, rows[part::3], part)
        return JOBS[name](spark, data_dir, str(job_dir / "out"))

    root = tmp_path_factory.mktemp("streams")
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        return run_concurrently(run_incrementally, get_selected_names(request))


@pytest.mark.parametrize("name", [job.__name__ for job in JOB_GROUPS["Streaming"]])
def test_stream_result_is_independent_of_arrival_order_batching_and_restarts(
    fed_in_pieces, small_data, name
):
    assert_matches_sql(
        fed_in_pieces[name].result(), small_data, get_sql_definition(name)
    )


@pytest.mark.parametrize("after_marking", [False, True])
def test_replayed_micro_batch_is_applied_exactly_once(
    spark, small_data, tmp_path, stop_once, after_marking
):
    name = "stream_district_monthly_prices"
    rows = read_input_rows(small_data, "deals_train")
    for part in range(3):
        data_dir = write_input(tmp_path / "in", "deals_train", rows[part::3], part)
    stop_once("changes-00000001", after_marking)
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        with pytest.raises(StreamingQueryException):
            JOBS[name](spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(
            JOBS[name](spark, data_dir, str(tmp_path / "out")),
            small_data,
            get_sql_definition(name),
        )


@pytest.fixture(scope="module")
def run_twice(spark, small_data, tmp_path_factory, request):
    def assert_idempotent(name):
        first_result = JOBS[name](spark, small_data, f"{root}/{name}").collect()
        assert_rows_equal(JOBS[name](spark, small_data, f"{root}/{name}"), first_result)

    root = tmp_path_factory.mktemp("reruns")
    return run_concurrently(assert_idempotent, get_selected_names(request))


def test_rate_merge_recovers_from_interruption_and_is_idempotent(
    spark, small_data, tmp_path, stop_once
):
    stop_once("loan_rates/changes-00000001")
    with pytest.raises(InterruptedError):
        rate_revision_merge(spark, small_data, str(tmp_path))
    expected = run_sql(small_data, get_sql_definition("rate_revision_merge")).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(rate_revision_merge(spark, small_data, str(tmp_path)), expected)
    unchanged = [(*row[:-1], False) for row in expected]
    paths_before = set(tmp_path.rglob("*"))
    assert_rows_equal(rate_revision_merge(spark, small_data, str(tmp_path)), unchanged)
    assert set(tmp_path.rglob("*")) == paths_before
