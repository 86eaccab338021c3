"""Tests for the task count and cached data size of each pass over tree blocks, using synthetic rows."""

import numpy as np
import pytest

from dwellmark.models.tree_blocks import TREES_PER_REFRESH, Level, Probe, TreeBlocks
from dwellmark.sizing import TASK_ROWS_SETTING
from tests.support import settings

STEP = 2**-20


def make_tree_blocks(spark, num_rows, label):
    train_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id", f"{label!r}D AS label", "double(id % 2) AS value"
    )
    return TreeBlocks(train_df, num_rows, [np.array([0.5])], {0: []}, {0: [0]})


def test_cached_blocks_have_one_partition_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        blocks = make_tree_blocks(spark, 20 * num_cores + 1, 1.0)
    assert blocks._cached[-1].getNumPartitions() == num_cores
    blocks.release()


@pytest.mark.parametrize(("label", "size"), [(12 + STEP, 4), (50_000 + STEP, 8)])
def test_cached_residuals_are_downcast_only_when_lossless(spark, label, size):
    blocks = make_tree_blocks(spark, 10, label)
    for _ in range(TREES_PER_REFRESH):
        blocks.subtract(0, [Level(np.array([0]), np.array([0]))], np.array([1.0, 2.0]))
    (histogram,) = blocks.histograms([Probe(0, None, [], np.array([True]))])
    assert histogram[1].ravel().tolist() == [
        5 * (label - leaf * TREES_PER_REFRESH) for leaf in (1, 2)
    ]
    assert [
        residuals[0].itemsize for _, _, residuals in blocks._cached[-1].collect()
    ] == [size]
    blocks.release()
