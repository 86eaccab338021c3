"""Test the recipe steps that precede tree training, using synthetic data."""

import numpy as np
from dwellmark.models.linear import LeastSquares
from tests.support import settings


def test_matrix_product_moments_match_aggregate_moments(spark):
    df = spark.range(300, numPartitions=4).where("id >= 100")
    sales = df.selectExpr(
        "0 AS part",
        "202001 + id % 12 AS month",
        "0.1D AS flat",
        "sin(id) AS x",
        "ln(id) AS label",
    )
    estimator = LeastSquares(["month", "flat", "x"])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = estimator.wide_moments(sales)
    for name, expected in vars(estimator.moments_by(sales, "part")[0]).items():
        assert np.allclose(getattr(actual, name), expected, rtol=1e-9)
