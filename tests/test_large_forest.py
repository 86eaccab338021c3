"""Tests for the baseline forest on a synthetic matrix too large to cache efficiently as objects."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from dwellmark.plans.modelling.baseline import FOREST_SETTINGS, fit_forest, predict
from tests.support import assert_rows_equal


def test_forest_packs_large_matrix_and_learns_from_nulls(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("The rows were not packed"),
    )
    matrix = spark.range(260_000).selectExpr(
        "id AS row_id", "nullif(id % 3, 0) AS floor", "100 + id % 3 AS target"
    )
    forest = fit_forest(matrix, ["floor"], FOREST_SETTINGS, 260_000)
    scored = predict(forest, ["floor"], matrix.where("row_id < 3"))
    assert_rows_equal(
        scored.select("floor", "prediction"), [(None, 100), (1, 101), (2, 102)]
    )
    assert forest.getNumTrees == 5
