"""Tests path-based permutation importance against rescoring every permuted variant, on synthetic data."""

from pyspark.ml.functions import array_to_vector

from dwellmark.functions.numbers import squared_error
from dwellmark.models.ensemble import random_forest
from dwellmark.models.explain import permutation_error_increases
from dwellmark.models.forest_paths import ForestPaths
from tests.support import assert_rows_equal


def test_path_based_error_increases_match_full_rescoring(spark, tmp_path):
    inputs_expr = "array(sin(id), double(id % 7), cos(3 * id), 1D) AS inputs"
    df = spark.range(300, numPartitions=2).selectExpr(
        "id AS row_id", inputs_expr, "bigint(9 * sin(id) + id % 7) AS label"
    )
    features_df = df.withColumn("features", array_to_vector("inputs"))
    forest = random_forest(3, 5).fit(features_df)
    forest.save(str(tmp_path / "forest"))
    scored = forest.transform(features_df).withColumn(
        "squared_error", squared_error("label", "prediction")
    )
    expected = permutation_error_increases(scored, forest, "label", 2, 42).collect()
    assert len(expected) == 6
    assert_rows_equal(
        permutation_error_increases(
            scored, ForestPaths.load(spark, str(tmp_path / "forest")), "label", 2, 42
        ),
        expected,
    )
