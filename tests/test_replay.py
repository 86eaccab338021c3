"""Test replaying a long geocoder reply log, using synthetic addresses and replies."""

import shutil

import pyarrow.parquet as pq

from dwellmark.plans.location.geocoding import geocode_spelling_cascade
from dwellmark.sources import files
from dwellmark.sources.pieces import AtomicPartTable
from tests.awkward import make_success_reply, make_reply_rows
from tests.support import assert_rows_equal, make_sale, settings, write_input


def write_log(data_dir, lon, num_replies):
    write_input(data_dir, "deals_test", [])
    write_input(
        data_dir,
        "geocoder_replies",
        make_reply_rows(
            {
                f"시 구 길 {n}": [make_success_reply(lon, "2")]
                for n in range(num_replies)
            }
        ),
    )
    return write_input(
        data_dir,
        "deals_train",
        [make_sale(n, region="시 구", road=f"길 {n}") for n in range(20)],
    )


def test_replay_writes_small_part_files_without_per_file_jobs_and_reuses_them_on_restart(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    geocode_spelling_cascade(
        spark, write_log(tmp_path / "first", "1", 18), str(out_dir), save_every=5
    )
    part_files = list(out_dir.glob("*/answers/**/*.parquet"))
    row_counts = [pq.read_metadata(path).num_rows for path in part_files]
    assert sum(row_counts) == 18 and max(row_counts) <= 5
    assert not list(out_dir.glob("*/answers/changes-*"))

    shutil.copy(part_files[0], part_files[0].with_name("from_a_repeated_task.parquet"))
    geocoded_df = geocode_spelling_cascade(
        spark, write_log(tmp_path / "second", "7", 20), str(out_dir), save_every=5
    )
    assert_rows_equal(
        geocoded_df.select("row_id", "lon"),
        [(n, 1.0 if n < 18 else 7.0) for n in range(20)],
    )


def test_incomplete_part_file_is_ignored_and_unknown_filesystem_is_not_writable(
    spark, tmp_path, monkeypatch
):
    table = AtomicPartTable(spark, str(tmp_path / "some pieces"), {"id": "bigint"})
    table.append(spark.range(7, numPartitions=1), 3)
    # Simulate an interrupted write with a truncated Parquet file.
    (tmp_path / "some pieces/_unfinished.parquet").write_bytes(b"PAR1")
    assert_rows_equal(table.read(), [(n,) for n in range(7)])
    monkeypatch.setattr(files, "qualified", lambda *_: "unknown://store/pieces")
    assert not table.is_writable()
