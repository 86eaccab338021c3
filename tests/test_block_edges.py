"""Tests for computing the first and last values of a block, on synthetic data."""

import pytest

from dwellmark.operators.interpolation import _block_edges, _run_boundary_values
from dwellmark.operators.ordering import RangeBlocks
from dwellmark.sources.tables import create_small_table
from tests.support import assert_rows_equal

KEY_COLUMNS = ["part", "place"]


@pytest.fixture
def table(spark):
    rows = [
        (0, None, 7.0, None),
        (0, 5, 1.0, 9.0),
        (0, 8, 2.0, 3.0),
        (1, None, None, 4.0),
        (1, 2, 0.5, None),
    ]
    return create_small_table(
        spark,
        rows[::-1],
        {"part": "int", "place": "bigint", "a": "double", "b": "double"},
    )


def test_run_boundaries_are_aggregated_without_sort(table, capsys):
    runs = _run_boundary_values(
        RangeBlocks.single(KEY_COLUMNS).assign(table), KEY_COLUMNS, ["a", "b"]
    )
    runs.explain()
    assert "Sort" not in capsys.readouterr().out
    assert runs.count() == 4


def test_block_edges_use_composite_key_order_with_nulls_first(table):
    edge_columns = [
        f"{prefix}_{i}"
        for i in range(2)
        for prefix in ("before", "before_at", "after", "after_at")
    ]
    edges = _block_edges(table, RangeBlocks.single(KEY_COLUMNS), ["a", "b"])
    assert_rows_equal(
        edges.select("length", *edge_columns), [(5, 0.5, 5, 7.0, 1, 4.0, 4, 9.0, 2)]
    )
