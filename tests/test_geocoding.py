"""Tests for geocoding: live services, fallbacks and resuming. All addresses and responses are synthetic."""

from collections import Counter

import pytest

from dwellmark.definitions import get_sql_definition
from dwellmark.operators.geocoding import EMPTY_ONLY, ReplayAddressService
from dwellmark.plans.location.geocoding import (
    continue_lookup,
    coordinate_backfill,
    geocode_addresses,
    geocode_reply_parse,
    geocode_spelling_cascade,
)
from dwellmark.sources.geocoder import LiveService
from dwellmark.sources.schemas import TABLES
from dwellmark.sources.tables import read_table
from dwellmark.streaming.aggregates import stream_geocode_cache
from tests.awkward import (
    EMPTY,
    NETWORK,
    QUOTA,
    SERVER_ERROR,
    make_success_reply,
    make_reply_rows,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_rows,
    read_json_record,
    make_sale,
    write_input,
)

REPLIES = {
    "시 구 가동 길 1": [NETWORK] * 4 + [make_success_reply("1", "2")],
    "시 구 가동 길 2": [EMPTY],
    "시 구 길 2": [make_success_reply("3", "4")],
    "시 구 가동 길 3": [SERVER_ERROR],
    "시 구 길 3": [make_success_reply("5", "6")],
    "시 구 가동 길 4": [NETWORK] * 5 + [make_success_reply()],
    "시 구 길 4": [EMPTY],
}
EXPECTED_OUTCOMES = [
    ("시 구 가동 길 1", "direct", 1.0, 2.0, 5),
    ("시 구 가동 길 2", "relaxed", 3.0, 4.0, 2),
    ("시 구 가동 길 3", "relaxed", 5.0, 6.0, 2),
    ("시 구 가동 길 4", "failed", None, None, 6),
]


@pytest.fixture
def data(tmp_path):
    sales = [
        make_sale(row_id, region="시 구 가동", road=f"길 {row_id % 4 + 1}")
        for row_id in range(12)
    ]
    write_input(
        tmp_path / "in", "deals_train", [*sales, {**sales[3], "row_id": 20, "lon": 9.0}]
    )
    write_input(tmp_path / "in", "deals_test", [])
    return write_input(tmp_path / "in", "geocoder_replies", make_reply_rows(REPLIES))


def make_mock_service(replies, calls_file, connections=2):
    """Return a LiveService that replays the given replies in order and logs each call to a file."""
    remaining = {address: list(responses) for address, responses in replies.items()}
    calls_path = str(calls_file)

    def fetch(address):
        with open(calls_path, "a", encoding="utf-8") as call_log:
            call_log.write(address + "\n")
        status, body = remaining[address].pop(0)
        if status is None:
            raise ConnectionError
        if status == "unreadable":
            raise ValueError(body)
        return status, body

    return LiveService(fetch, connections, retry_seconds=0, saves=3)


def test_live_service_receives_no_redundant_requests(spark, data, tmp_path):
    outcomes = geocode_addresses(
        spark, data, make_mock_service(REPLIES, tmp_path / "calls")
    )
    for _ in range(2):
        assert_rows_equal(outcomes, EXPECTED_OUTCOMES)
    call_counts = Counter((tmp_path / "calls").read_text(encoding="utf-8").splitlines())
    assert call_counts == {
        address: min(len(responses), 5) for address, responses in REPLIES.items()
    }


def test_exhausted_quota_stops_requests_and_defers_remaining_addresses(
    spark, data, tmp_path
):
    service = make_mock_service(
        dict.fromkeys(REPLIES, [QUOTA]), tmp_path / "calls", connections=1
    )
    assert [
        row.outcome for row in geocode_addresses(spark, data, service).collect()
    ] == ["deferred"] * 4
    assert len((tmp_path / "calls").read_text(encoding="utf-8").splitlines()) == 1


def test_empty_only_policy_skips_relaxed_fallback_after_errors(spark, data):
    not_relaxed = [
        ("시 구 가동 길 3", "failed", None, None, 1),
        ("시 구 가동 길 4", "failed", None, None, 5),
    ]
    assert_rows_equal(
        geocode_addresses(spark, data, relax_after=EMPTY_ONLY),
        EXPECTED_OUTCOMES[:2] + not_relaxed,
    )


def write_roads(data_dir, addresses):
    sales = [
        make_sale(row_id, region=region, road=road)
        for row_id, (region, road) in enumerate(addresses)
    ]
    write_input(data_dir, "deals_test", [])
    return write_input(data_dir, "deals_train", sales)


def test_requests_are_deduplicated_and_exceptions_count_as_misses(spark, tmp_path):
    regions = ["시 구", *[f"시 구 {number}동" for number in range(8)]]
    replies = {f"{region} 길 1": [("unreadable", "oops")] for region in regions} | {
        "시 구 길 1": [make_success_reply("1", "2")]
    }
    data_dir = write_roads(tmp_path / "in", [(region, "길 1") for region in regions])
    outcomes = continue_lookup(
        spark,
        data_dir,
        str(tmp_path / "out"),
        make_mock_service(replies, tmp_path / "calls"),
    )
    assert Counter(row[1:4] for row in outcomes.collect()) == {
        ("direct", 1.0, 2.0): 1,
        ("relaxed", 1.0, 2.0): 8,
    }
    assert sorted(
        (tmp_path / "calls").read_text(encoding="utf-8").splitlines()
    ) == sorted(replies)
    assert len(list(tmp_path.glob("out/*/outcomes/changes-*"))) == 3


def test_no_bucket_starts_after_quota_error(spark, tmp_path):
    data_dir = write_roads(
        tmp_path / "in", [("시 구", f"길 {number}") for number in range(20)]
    )
    service = make_mock_service(
        {f"시 구 길 {number}": [QUOTA] for number in range(20)},
        tmp_path / "calls",
        connections=1,
    )
    outcomes = continue_lookup(spark, data_dir, str(tmp_path / "out"), service)
    assert [row[1:] for row in outcomes.collect()] == [
        ("deferred", None, None, None)
    ] * 20
    assert len((tmp_path / "calls").read_text(encoding="utf-8").splitlines()) == 1
    assert len(list(tmp_path.glob("out/*/outcomes/changes-*"))) == 2


def test_interrupted_backfill_resumes_without_refetching_saved_buckets(
    spark, small_data, tmp_path, stop_once
):
    stop_once("outcomes/changes-00000002")
    with pytest.raises(InterruptedError):
        coordinate_backfill(spark, small_data, str(tmp_path))
    saved = (
        spark.read.parquet(f"{tmp_path}/*/outcomes/changes-0000000[01]/*")
        .where("outcome <> 'deferred'")
        .collect()
    )

    backfilled = coordinate_backfill(spark, small_data, str(tmp_path))
    assert_matches_sql(
        backfilled, small_data, get_sql_definition("coordinate_backfill")
    )
    outcomes = continue_lookup(spark, small_data, str(tmp_path)).collect()
    assert {row.full_address for row in outcomes if row.settled_in_run == 1} == {
        row.full_address for row in saved
    }
    assert {row.settled_in_run for row in outcomes} - {None} == {1, 2}
    pending_counts = [
        read_json_record(tmp_path / f"address_lookup/run-00000{run}", "started.json")[
            "addresses"
        ]
        for run in (2, 3)
    ]
    assert pending_counts == [
        len(outcomes) - len(saved),
        sum(row.outcome == "deferred" for row in outcomes),
    ]


def test_reply_parsing_rejects_malformed_json_and_allows_duplicate_keys(
    spark, tmp_path
):
    documents = '"documents":[{"x":"127.0","y":"37.5"}]'
    # All but the first two bodies are intentionally malformed.
    bodies = [
        "{%s}",
        '{"meta":{"a":1,"a":2},%s}',
        '{%s},"meta":{"n":1}',
        "{%s}}]] junk",
        '{%s},"x"]',
        "{%s,}",
        "{%s",
    ]
    replies = {
        str(number): [(200, body % documents)] for number, body in enumerate(bodies)
    }
    data_dir = write_input(tmp_path, "geocoder_replies", make_reply_rows(replies))
    expected = [
        (address, "hit", 127.0) if address in "01" else (address, "error", None)
        for address in replies
    ]
    assert_rows_equal(
        geocode_reply_parse(spark, data_dir).select("address", "kind", "lon"), expected
    )
    assert_rows_equal(
        stream_geocode_cache(spark, data_dir).select("address", "lon"),
        [row[::2] for row in expected],
    )


def test_backfill_keeps_deferred_sales_and_fills_them_on_the_next_run(
    spark, data, tmp_path
):
    out_dir = tmp_path / "out"
    empty_service = ReplayAddressService(
        read_table(spark, data, "geocoder_replies").limit(0)
    )
    first_run = coordinate_backfill(spark, data, str(out_dir), empty_service)
    assert Counter(row.source for row in first_run.collect()) == {
        "deferred": 12,
        "original": 1,
    }

    second_run = coordinate_backfill(spark, data, str(out_dir))
    assert Counter(row.source for row in second_run.collect()) == {
        "direct": 3,
        "relaxed": 6,
        "original": 1,
    }
    run_dir = out_dir / "coordinate_backfill/run-000002"
    failed = read_csv_rows(run_dir / "failed")
    assert sorted(int(row["row_id"]) for row in failed) == [3, 7, 11]
    assert set(failed[0]) >= {*TABLES["deals_train"], "full_address"}
    assert read_csv_rows(run_dir / "no_address") == []
    counts = read_json_record(run_dir, "missing_coordinates.json")["counts"]
    assert {
        row["stage"]: row["lon_nulls"] for row in counts if row["is_test"] == 0
    } == {"before": 12, "after": 0}


def test_cascade_requests_each_spelling_once_in_order_until_first_hit(spark, tmp_path):
    empty_reply = (200, '{"documents": []}')
    replies = dict.fromkeys(
        ["시 구 가동 2", "시 구 가동 3", "시 구 가동 길 3", "시 구 길 3", "시 구 4"],
        [empty_reply],
    )
    replies |= {
        "시 구 가동 1": [make_success_reply("1", "1")],
        "시 구 가동 길 2": [make_success_reply("2", "2")],
        "시 구 3": [make_success_reply("3", "3")],
    }
    expected = {
        ("시 구 가동", "1", "길 1"): ("lot", 1.0, 1),
        ("시 구 가동", "2", "길 2"): ("road", 2.0, 2),
        ("시 구 가동", "3", "길 3"): ("relaxed_lot", 3.0, 4),
        ("시 구", "4", "길 3"): ("failed", None, 2),
        ("시 구", " ", None): ("no_address", None, 0),
    }
    sales = [
        make_sale(n, region=region, lot=lot, road=road)
        for n, (region, lot, road) in enumerate(expected)
    ]
    write_input(tmp_path, "deals_test", [make_sale(0, lon=127.0)])
    service = make_mock_service(replies, tmp_path / "calls")
    outcomes = geocode_spelling_cascade(
        spark, write_input(tmp_path, "deals_train", sales), service=service
    )
    assert_rows_equal(
        outcomes.select("outcome", "lon", "spellings_tried"), list(expected.values())
    )
    assert sorted(
        (tmp_path / "calls").read_text(encoding="utf-8").splitlines()
    ) == sorted(replies)


def test_resume_repeats_only_requests_since_last_checkpoint(spark, tmp_path, stop_once):
    data_dir = write_roads(
        tmp_path / "in", [("시 구", f"길 {number}") for number in range(18)]
    )
    service = make_mock_service(
        {f"시 구 길 {number}": [make_success_reply("1", "2")] for number in range(18)},
        tmp_path / "calls",
    )
    stop_once("answers/changes-00000002")
    with pytest.raises(InterruptedError):
        geocode_spelling_cascade(spark, data_dir, str(tmp_path), service, save_every=5)
    outcomes = geocode_spelling_cascade(
        spark, data_dir, str(tmp_path), service, save_every=5
    )
    assert [row.outcome for row in outcomes.collect()] == ["road"] * 18
    call_counts = Counter((tmp_path / "calls").read_text(encoding="utf-8").splitlines())
    assert Counter(call_counts.values()) == {1: 13, 2: 5}
