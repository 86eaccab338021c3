"""Tests for backfilling coordinates from geocoding results too large to broadcast, using synthetic addresses."""

from dwellmark.operators.geocoding import fill_coordinates
from dwellmark.sources.tables import create_small_table
from tests.support import CLUSTER_SCALE_SETTINGS, assert_rows_equal, settings

POINT_COLUMNS = {"lon": "double", "lat": "double"}


def test_fill_coordinates_avoids_sort(spark, capsys):
    sales = [
        (0, "a", None, None),
        (1, "b", None, None),
        (2, None, 3.0, 4.0),
        (3, None, None, None),
    ]
    sales_df = create_small_table(
        spark, sales, {"row_id": "bigint", "full_address": "string"} | POINT_COLUMNS
    )
    outcomes_df = create_small_table(
        spark,
        [("a", "direct", 1.0, 2.0)],
        {"full_address": "string", "outcome": "string"} | POINT_COLUMNS,
    )
    expected = [
        (0, 1.0, "direct"),
        (1, None, "deferred"),
        (2, 3.0, "original"),
        (3, None, "no_address"),
    ]
    with settings(spark, CLUSTER_SCALE_SETTINGS):
        filled_df = fill_coordinates(sales_df, outcomes_df)
        filled_df.explain()
        assert_rows_equal(filled_df.select("row_id", "lon", "source"), expected)
    assert "Sort" not in capsys.readouterr().out
