"""Test the baseline random forest jobs, which share one persisted training run."""

import math

import numpy as np
import pandas as pd
import pytest

from dwellmark.catalogue import JOBS
from dwellmark.errors import DataCheckError
from dwellmark.plans.modelling.baseline import (
    FOREST_SETTINGS,
    load_or_train_baseline,
    decoded_cohorts,
    predict,
)
from tests.support import assert_rows_equal, read_csv_rows, read_json_record


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("baseline")


@pytest.fixture(scope="module")
def result_of(spark, medium_data, out_dir):
    return lambda name: JOBS[name](spark, medium_data, str(out_dir)).toPandas()


@pytest.fixture(scope="module")
def train(medium_data):
    return pd.read_parquet(f"{medium_data}/deals_train.parquet").set_index("row_id")


@pytest.fixture(scope="module")
def validation(result_of):
    return result_of("baseline_forest_validation")


def test_forest_outperforms_mean_predictor_on_exact_20_percent_holdout(
    result_of, validation, train
):
    assert len(validation) == math.ceil(
        (result_of("baseline_prepare").is_test == 0).sum() / 5
    )
    assert (
        validation.target.to_numpy() == train.target[validation.row_id].to_numpy()
    ).all()
    assert np.allclose(
        validation.squared_error, (validation.target - validation.prediction) ** 2
    )
    assert np.allclose(validation.rmse, validation.squared_error.mean() ** 0.5)
    assert validation.rmse[0] < 0.5 * validation.target.std()


def test_reloaded_forest_reproduces_predictions(
    spark, medium_data, out_dir, validation
):
    run = load_or_train_baseline(spark, medium_data, str(out_dir))
    predictions = predict(
        run.forest(), run.matrices.features, run.validation().drop("prediction")
    )
    assert_rows_equal(
        predictions.select("row_id", "prediction"),
        zip(validation.row_id, validation.prediction),
    )


def test_submission_predicts_every_test_sale_in_row_order(
    result_of, medium_data, out_dir, train
):
    test = pd.read_parquet(f"{medium_data}/deals_test.parquet").sort_values(
        "row_id", ignore_index=True
    )
    submission = result_of("baseline_forest_submission").sort_values(
        "line_no", ignore_index=True
    )
    assert submission.row_id.tolist() == test.row_id.tolist()
    assert submission.line_no.tolist() == list(range(1, len(test) + 1))
    assert read_csv_rows(out_dir) == [
        {"target": str(int(price))} for price in submission.prediction
    ]
    recent_sales = train.query("contract_ym >= 202207 and area > 0")
    median_price_per_sqm = (submission.prediction / test.area)[test.area > 0].median()
    assert median_price_per_sqm == pytest.approx(
        (recent_sales.target / recent_sales.area).median(), rel=0.3
    )


def test_gain_and_permutation_importance_rank_area_and_year_in_top_five(
    result_of, validation
):
    gain = result_of("forest_importance")
    permutation = result_of("permutation_importance")
    assert gain.importance.sum() == pytest.approx(1)
    assert np.allclose(permutation.base_mse, validation.rmse[0] ** 2)
    assert set(gain.feature) == set(permutation.feature)
    assert not set(gain.feature) & {"target", "row_id", "is_test"}
    assert not permutation[
        permutation.feature.isin(gain.feature[gain.importance == 0])
    ].mean_rise.any()
    for ranking in (gain, permutation):
        assert {"area", "year"} <= set(ranking.feature[ranking.importance_rank <= 5])


def test_cohorts_contain_largest_and_smallest_errors_with_decoded_labels(
    result_of, validation, train
):
    ranked_ids = validation.sort_values(
        ["squared_error", "row_id"], ascending=[False, True]
    ).row_id.tolist()
    cohorts = result_of("forest_error_cohorts").sort_values("error_rank")
    assert cohorts.cohort.tolist() == ["worst"] * 100 + ["best"] * 100
    assert (
        cohorts.row_id.tolist()
        == ranked_ids[:100] + ranked_ids[-100:]
        == [ranked_ids[rank - 1] for rank in cohorts.error_rank]
    )
    sales = train.loc[cohorts.row_id]
    assert cohorts.name.tolist() == sales.name.fillna("NULL").tolist()
    assert (
        cohorts.district.tolist()
        == sales.region.str.split().str[1].fillna("NULL").tolist()
    )
    assert cohorts.year.tolist() == [str(month)[:4] for month in sales.contract_ym]


def test_decoded_cohorts_have_no_encoded_columns(spark, medium_data, out_dir):
    decoded_df = decoded_cohorts(
        load_or_train_baseline(spark, medium_data, str(out_dir))
    )
    assert not [name for name in decoded_df.columns if name.endswith("_code")]


def test_cohort_comparison_statistics_match_cohort_rows(result_of):
    cohorts = result_of("forest_error_cohorts")
    for row in result_of("error_cohort_comparison").itertuples():
        sales = cohorts[cohorts.cohort == row.cohort]
        q1, median, q3 = np.percentile(sales.target, [25, 50, 75])
        inliers = sales.target[
            sales.target.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        ]
        assert row[2:-1] == pytest.approx(
            (100, q1, median, q3, inliers.min(), inliers.max(), 100 - len(inliers))
        )
        assert (
            list(row.area_counts)
            == np.bincount(
                (sales.area // 20).clip(0, 9).astype(int), minlength=10
            ).tolist()
        )


def test_hyperparameters_are_persisted_and_mismatch_raises(
    spark, medium_data, out_dir, validation
):
    assert read_json_record(out_dir, "description.json")["settings"] == FOREST_SETTINGS
    with pytest.raises(DataCheckError, match="Settings of the stored forest"):
        load_or_train_baseline(spark, medium_data, str(out_dir), {"max_depth": 3})
