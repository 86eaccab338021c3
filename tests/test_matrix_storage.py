"""Tests for on-disk compression of the baseline feature matrix."""

import pyarrow.parquet as pq

from dwellmark.plans.modelling.baseline import load_or_train_baseline


def test_matrix_and_validation_tables_use_zstd_compression(spark, small_data, tmp_path):
    load_or_train_baseline(
        spark, small_data, str(tmp_path), {"tree_count": 1, "max_depth": 1}
    )
    for table in ("matrix/*", "validation"):
        footers = [
            pq.read_metadata(path) for path in tmp_path.rglob(f"{table}/*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
