"""Tests models against brute-force references where the solution is unique, and on holdout accuracy otherwise."""

import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from dwellmark.catalogue import JOBS
from dwellmark.definitions import get_sql_definition
from dwellmark.errors import DataCheckError
from dwellmark.models.ensemble import Stacking, Voting, linear_regression
from dwellmark.models.explain import with_permuted_values
from dwellmark.models.inputs import LINEAR_FEATURES
from dwellmark.models.linear import LeastSquares
from dwellmark.plans.modelling.comparisons import compare_feature_sets
from dwellmark.plans.modelling.linear import usable_sales
from dwellmark.staging import stage
from tests.support import assert_matches_sql, read_json_record, run_sql, settings

FEATURE_COLUMNS = ["x1", "x2", "x3", "x4"]


@pytest.fixture(scope="module")
def sales(awkward_data):
    return run_sql(awkward_data, get_sql_definition("sales")).df()


@pytest.fixture(scope="module")
def usable(awkward_data):
    return (
        run_sql(awkward_data, get_sql_definition("usable_sales"))
        .df()
        .query("is_test == 0")
        .set_index("row_id")
    )


@pytest.fixture(scope="module")
def validation_ids(sales):
    return sorted(
        sales.query(
            "is_test == 0 and target > 0 and area > 0 and contract_ym >= 202207"
        ).row_id
    )


@pytest.fixture(scope="module")
def ids_to_price(sales):
    return sorted(sales.query("is_test == 1").row_id)


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def rmse(label, prediction):
    return float(np.sqrt(np.mean((label - prediction) ** 2)))


def assert_accurate(scored, validation_ids):
    assert sorted(scored.row_id) == validation_ids
    assert np.isfinite(scored.prediction).all()
    assert rmse(scored.label, scored.prediction) <= 0.7 * scored.label.std(ddof=0)


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id AS x", "2 * id AS twice", "0.1D AS constant", "3 + 4D * id AS label"
    )
    model = LeastSquares(["x", "twice", "constant"]).fit(df)
    assert model.coefficients["constant"] == 0
    assert all(
        row.prediction == pytest.approx(row.label)
        for row in model.transform(df).collect()
    )
    with pytest.raises(DataCheckError):
        LeastSquares(["x"]).fit(df.limit(0))


@pytest.mark.parametrize("folds", [5, 10])
def test_kfold_predictions_are_out_of_fold(
    spark, awkward_data, usable, tmp_path, folds
):
    result = (
        JOBS["kfold_validation"](spark, awkward_data, str(tmp_path), folds=folds)
        .toPandas()
        .set_index("row_id")
    )
    assert sorted(result.index) == sorted(usable.index)
    design_matrix = (
        usable.loc[result.index, FEATURE_COLUMNS].assign(one=1).to_numpy(float)
    )
    fold_rmses = []
    for fold in range(1, folds + 1):
        fold_mask = (result.fold == fold).to_numpy()
        assert (
            abs(fold_mask.sum() - len(fold_mask) / folds) <= 2 * len(fold_mask) ** 0.5
        )
        coefs = np.linalg.lstsq(design_matrix[~fold_mask], result.label[~fold_mask])[0]
        assert np.allclose(
            result.prediction[fold_mask], design_matrix[fold_mask] @ coefs, rtol=1e-9
        )
        fold_rmses.append(rmse(result.label[fold_mask], result.prediction[fold_mask]))
        assert np.allclose(result.fold_rmse[fold_mask], fold_rmses[-1])
    assert np.allclose(
        [*result.mean_rmse, read_json_record(tmp_path, "scores.json")["mean_rmse"]],
        np.mean(fold_rmses),
    )


def test_cross_validation_accepts_spark_ml_pipeline(spark, awkward_data):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=LINEAR_FEATURES, outputCol="features"),
            LinearRegression(),
        ]
    )
    result = JOBS["time_series_validation"](spark, awkward_data, learner=pipeline)
    assert_matches_sql(
        result, awkward_data, get_sql_definition("time_series_validation")
    )


def test_lasso_matches_coordinate_descent(spark, awkward_data, usable, sales):
    train = usable.join(
        sales.query("is_test == 0").set_index("row_id")[
            ["floor", "contract_day", "name"]
        ]
    )
    train = train.dropna(subset="floor").rename(
        columns=dict(zip(FEATURE_COLUMNS, LINEAR_FEATURES))
    )
    features = train[["log_area", "months", "age", "floor", "contract_day"]].assign(
        name_length=train.name.str.len()
    )
    features = (
        features.fillna(0)
        .join(pd.get_dummies(train.district, prefix="district"))
        .astype(float)
    )
    z = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    gram = z.T @ z / len(z)
    xty = z.T @ train.y.to_numpy() / len(z)
    coefs = np.zeros(z.shape[1])
    for j in list(range(len(coefs))) * 2000:
        unthresholded = xty[j] - gram[j] @ coefs + coefs[j]
        coefs[j] = np.sign(unthresholded) * max(abs(unthresholded) - 0.01, 0)

    result = JOBS["lasso_select"](spark, awkward_data).toPandas().set_index("feature")
    assert sorted(result.index) == sorted(features)
    assert np.allclose(result.coefficient[features.columns], coefs, atol=1e-5)
    assert result.selected[features.columns].tolist() == (coefs != 0).tolist()


@pytest.fixture(scope="module")
def noisy_line(spark):
    """Return synthetic sales whose label is ``signal`` plus noise of equal variance."""
    random_exprs = [
        f"pmod(xxhash64('{name}', id), 1000) / 1000 AS {name}"
        for name in ("signal", "noise", "area", "age")
    ]
    df = spark.range(600).selectExpr(
        "id AS row_id", "if(id < 450, 202001, 202301) AS contract_ym", *random_exprs
    )
    return df.selectExpr(
        "*",
        "1 AS floor",
        "signal + noise AS label",
        "string(floor(4 * signal)) AS band",
    )


def test_stacking_downweights_overfitted_base_model(noisy_line):
    estimators = {
        "memoriser": DecisionTreeRegressor(maxDepth=12, seed=1),
        "line": linear_regression(),
    }
    meta_model = (
        Stacking(Voting(estimators, amounts=["signal", "area", "age"], categories=[]))
        .fit(noisy_line)
        .blend
    )
    assert (
        meta_model.coefficients["memoriser_pred"]
        < 0.25
        < 0.7
        < meta_model.coefficients["line_pred"]
    )


def test_compared_feature_sets_are_used_in_training(noisy_line):
    result = compare_feature_sets(
        noisy_line, {"none": (), "amount": ("signal",), "category": ("band",)}
    )
    rmse_by_set = dict(result.select("feature_set", "valid_rmse").collect())
    assert (
        max(rmse_by_set["amount"], rmse_by_set["category"]) < 0.85 * rmse_by_set["none"]
    )


def test_location_features_reduce_validation_rmse(spark, medium_data):
    result = (
        JOBS["location_feature_comparison"](spark, medium_data)
        .toPandas()
        .sort_values("set_rank")
    )
    assert result.feature_set.tolist()[-1] == "none"
    assert result.valid_rmse.is_monotonic_increasing
    assert result.fit_rows.nunique() == result.valid_rows.nunique() == 1


def test_permutation_preserves_column_values(spark, either_plan):
    df = spark.range(60).selectExpr(
        "id * 7 AS row_id", "id AS a", "array(id, id % 3) AS inputs"
    )
    permuted = with_permuted_values(df, "inputs", repeats=2, seed=1).toPandas()
    for repeat in (1, 2):
        repeat_rows = permuted[permuted["repeat"] == repeat]
        assert sorted(repeat_rows.row_id) == list(range(0, 420, 7))
        assert sorted(map(list, repeat_rows.donated)) == [[a, a % 3] for a in range(60)]
        assert (repeat_rows.a != repeat_rows.donated.str[0]).sum() > 50


def test_holdout_is_balanced_across_years_and_districts(spark, awkward_data, sales):
    split = (
        JOBS["holdout_split"](spark, awkward_data)
        .toPandas()
        .merge(sales.query("is_test == 0"), validate="1:1")
    )
    holdout_mask = split.split == "validation"
    assert holdout_mask.sum() == -(-len(split) // 5)
    for column in ("contract_year", "district"):
        groups = (
            holdout_mask.groupby(split[column])
            .agg(["size", "sum"])
            .query("size >= 100")
        )
        assert (
            (groups["sum"] - groups["size"] / 5).abs() <= 2 * groups["size"] ** 0.5
        ).all()
