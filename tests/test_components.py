"""Tests for connected components on a graph that needs many iterations to converge."""

from dwellmark.operators.components import connected_components
from dwellmark.staging import stage


def test_chain_forms_one_component_with_bounded_plan_size_estimate(spark):
    components = stage(
        connected_components(
            spark.range(40, numPartitions=1).selectExpr("id AS a", "id + 1 AS b")
        )
    )
    assert (
        components.rows,
        components.frame.select("component").distinct().count(),
    ) == (41, 1)
    assert (
        int(
            str(components.frame._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )
        <= 2**128
    )
