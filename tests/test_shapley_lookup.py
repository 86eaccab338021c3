"""Test summing a feature's Shapley contributions across synthetic trees."""

import numpy as np

from dwellmark.models.shapley import _sum_contributions


def test_sum_contributions_skips_trees_with_zero_contribution(spark):
    contributions = np.array([[0.25, -0.5], [0.0, 0.0], [1e-7, 4.0]])
    df = spark.range(1).selectExpr("array(1, NULL, 0) AS leaves")
    assert tuple(
        df.select(
            _sum_contributions(contributions, "leaves"),
            _sum_contributions(0 * contributions, "leaves"),
        ).first()
    ) == (-0.5 + 1e-7, 0.0)
