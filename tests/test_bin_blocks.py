"""Tests for binned histograms and the target encoding joins used in boosting, on synthetic data."""

import numpy as np
import pytest

from dwellmark.models.bin_blocks import BinnedDataset, BinSplit
from dwellmark.models.target_statistics import TargetStatistics
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import stage
from tests.support import CLUSTER_SCALE_SETTINGS, assert_rows_equal, settings


@pytest.mark.parametrize(
    "right", [[0, 0, 0, 1, 0], [0, 1, 1, 1, 1], [0, 0, 0, 0, 0], [1, 1, 1, 1, 1]]
)
def test_histogram_subtraction_matches_direct_computation(spark, right):
    columns = (
        "int(id % 3 = 0) AS watched",
        "id / 8 AS label",
        "double(nullif(id % 5, 4)) AS a",
        "double(id % 7) AS b",
    )
    binned = BinnedDataset.pack(
        stage(spark.range(200, numPartitions=2).selectExpr(*columns)),
        [[0, 1, 2]] * 2,
        bins=4,
    )
    splits = [
        BinSplit(1, np.array([0, 0, 1, 1, 0], np.uint8)),
        BinSplit(0, np.array(right, np.uint8)),
    ]
    binned = binned.minus(splits[:1], [0.5, 2.0])
    assert np.array_equal(
        binned.refined(binned.histogram(splits[:1]), splits), binned.histogram(splits)
    )


def test_target_encoding_avoids_sort_merge_join_and_null_month_has_no_history(
    spark, capsys
):
    rows = [(0, "a", 1, 2.0), (1, "a", 2, 4.0), (2, "b", 2, 1.0), (3, "a", None, 8.0)]
    sales = create_small_table(
        spark,
        rows,
        {"row_id": "bigint", "name": "string", "month": "int", "label": "double"},
    )
    with settings(spark, CLUSTER_SCALE_SETTINGS):
        encoded = TargetStatistics.fit(sales, ["name"], "month").transform(sales)
        encoded.explain()
        expected = [(0, 0, None), (1, 1, 2.0), (2, 0, 2.0), (3, 0, None)]
        assert_rows_equal(encoded.select("row_id", "name_count", "name_mean"), expected)
    assert "SortMergeJoin [_category" not in capsys.readouterr().out
