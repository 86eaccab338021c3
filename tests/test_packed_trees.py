"""Test trees trained on packed blocks against the Spark ML implementations."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from dwellmark.models import tree_blocks
from dwellmark.models.ensemble import (
    EnsembleModel,
    Voting,
    boosted_trees,
    linear_regression,
    random_forest,
)
from dwellmark.models.inputs import PartitionLayout
from dwellmark.models.packed_trees import can_pack
from dwellmark.sizing import TASK_ROWS_SETTING
from tests.support import settings

FEATURES = {"amounts": ["x", "y", "flat"], "categories": ["band"]}
PACKED_LAYOUT = PartitionLayout(packed_above=0)


def make_nonlinear_sales(spark, num_rows):
    """Generate synthetic sales whose label is a nonlinear function of the features plus noise."""
    random_exprs = [
        f"pmod(xxhash64('{name}', id), 1000) / 1000 AS {name}"
        for name in ("x", "y", "noise")
    ]
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS row_id", "string(id % 5) AS band", "1 AS flat", *random_exprs
    )
    return df.selectExpr(
        "*", "sin(6 * x) + x * y + row_id % 5 / 4 + noise / 5 AS label"
    )


def outputs(model, sales):
    return (
        model.transform(sales)
        .orderBy("row_id")
        .toPandas()
        .filter(like="pred")
        .to_numpy()
    )


@pytest.fixture
def without_row_caches(monkeypatch):
    """Fail the test if it calls the Spark ML tree estimators, which cache every row as objects."""
    for estimator_cls in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            estimator_cls, "_fit", lambda *_: pytest.fail("The rows were not packed")
        )


def test_packed_trees_match_spark_ml_after_save_and_load(spark, tmp_path):
    sales = make_nonlinear_sales(spark, 6000)
    forest = random_forest(2, 8, bins=32, leaf_rows=20).setBootstrap(False)
    boosted = {"deep": boosted_trees(5, 3), "slow": boosted_trees(4, 1, 0.1)}
    members = {"line": linear_regression(), **boosted, "wood": forest}
    baseline, packed = (
        Voting(members, layout=layout, **FEATURES).fit(sales)
        for layout in (PartitionLayout(), PACKED_LAYOUT)
    )
    packed.save(spark, str(tmp_path))
    loaded = EnsembleModel.load(spark, str(tmp_path))
    assert np.allclose(
        outputs(loaded, sales), outputs(baseline, sales), rtol=0, atol=1e-5
    )
    for name in ("deep", "wood"):
        assert np.allclose(
            *[
                model.members[name].featureImportances.toArray()
                for model in (loaded, baseline)
            ],
            atol=1e-5,
        )


def test_packed_forest_bagging_is_independent_of_row_order_and_task_size(
    spark, monkeypatch
):
    sales = make_nonlinear_sales(spark, 3000)
    estimator = Voting(
        {"forest": random_forest(3, 4)}, layout=PACKED_LAYOUT, **FEATURES
    )
    baseline = estimator.fit(sales)
    monkeypatch.setattr(tree_blocks, "MOST_COLLECTED_BYTES", 0)
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        repartitioned = estimator.fit(sales.repartition(5, "noise"))
    assert (outputs(baseline, sales) == outputs(repartitioned, sales)).all()
    assert (
        len(
            {
                tree.toDebugString.partition("\n")[2]
                for tree in baseline.members["forest"].trees
            }
        )
        == 3
    )
    labels = sales.orderBy("row_id").toPandas().label
    assert (outputs(baseline, sales)[:, -1] - labels).std() < 0.5 * labels.std()


def test_large_table_is_packed_by_default(spark, without_row_caches):
    model = Voting({"boosted": boosted_trees(2, 2)}, **FEATURES).fit(
        make_nonlinear_sales(spark, 260_000)
    )
    assert model.members["boosted"].totalNumNodes == 14


def test_can_pack_rejects_unsupported_params(spark):
    assert can_pack(boosted_trees()) and can_pack(random_forest())
    unsupported = (
        boosted_trees().setLossType("absolute"),
        random_forest(max_depth=20),
        RandomForestRegressor(),
    )
    assert not any(map(can_pack, unsupported))
