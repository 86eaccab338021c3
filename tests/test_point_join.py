"""Test joining proximity features to rows when the point lookup is too large to broadcast. Points are synthetic."""

import re

from dwellmark.operators.proximity import PlaceGrid
from dwellmark.sources.tables import create_small_table
from tests.support import CLUSTER_SCALE_SETTINGS, assert_rows_equal, settings

POINT_COLUMNS = {"lon": "double", "lat": "double"}


def test_enrich_shuffles_each_join_side_once_without_sorting(spark, capsys):
    grid = PlaceGrid.build(
        {"stop": create_small_table(spark, [(127.0, 37.5)], POINT_COLUMNS)}
    )
    points = [
        (1, 127.0, 37.5),
        (2, 127.0, 37.5),
        (3, 127.0, 37.6),
        (4, None, 37.5),
        (5, 0.0, 37.5),
        (6, -0.0, 37.5),
    ]
    with settings(spark, CLUSTER_SCALE_SETTINGS):
        enriched = grid.enrich(
            create_small_table(spark, points, {"row_id": "bigint"} | POINT_COLUMNS),
            {"1km": 1.0},
        )
        enriched.explain()
        assert_rows_equal(
            enriched.select("row_id", "stop_1km"),
            [(1, 1), (2, 1), (3, 0), (4, None), (5, 0), (6, 0)],
        )
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert (
        re.findall(r"Exchange hashpartitioning.*\), (\w+)", plan)
        == ["REPARTITION_BY_NUM"] * 2
    )
