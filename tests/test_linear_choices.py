"""Tests covariate shift weights and the Lasso regularisation path against row-level NumPy reference results."""

import numpy as np
import pandas as pd
import pytest

from dwellmark.definitions import inline_dependencies
from dwellmark.models.density_ratio import UniformBins, DensityRatio
from dwellmark.models.inputs import LINEAR_FEATURES
from dwellmark.models.linear import LeastSquares
from dwellmark.plans.modelling.linear import LASSO_NUMERIC_FEATURES, lasso_select
from dwellmark.plans.modelling.penalties import PENALTIES, lasso_penalty_path
from dwellmark.plans.modelling.shift import shift_weighted_fit
from tests.support import read_json_record, run_sql, make_sale, write_input

SALES_SQL = """-- uses: sales
    SELECT is_test, row_id, contract_ym, contract_day, floor, district, age, ln(1 + target::DOUBLE) AS label,
           ln(area) AS log_area, 12 * (contract_year - 2007) + contract_ym % 100 AS months,
           coalesce(district IN ('강남구', '서초구', '송파구'), false)::INTEGER AS top3,
           coalesce(length(name), 0) AS name_length
    FROM sales WHERE area > 0 AND built_year IS NOT NULL AND (is_test = 1 OR target > 0)"""
X_DENSITY_RATIO = DensityRatio({"x": UniformBins(-4, 5, 45)})


def reference_auc(pdf, score_column):
    test_scores, train_scores = (
        pdf[score_column][pdf.is_test == is_test].to_numpy(float) for is_test in (1, 0)
    )
    return np.mean(np.sign(test_scores[:, None] - train_scores)) / 2 + 0.5


def make_shifted_normal_samples(shift):
    is_test = np.repeat([0, 1], [20_000, 5000])
    x = np.random.default_rng(1).normal(shift * is_test)
    return pd.DataFrame({"is_test": is_test, "x": x, "fold": np.arange(len(x)) % 5})


def fit_importance_weights(spark, samples):
    df = spark.createDataFrame(samples)
    model = X_DENSITY_RATIO.cross_fit(df)
    return model, model.transform(df).toPandas().sort_values("x")


@pytest.mark.parametrize("planted, auc", [(0.0, 0.5), (1.0, 0.76)])
def test_weights_recover_true_density_ratio_of_known_shift(spark, planted, auc):
    model, weighted = fit_importance_weights(
        spark, make_shifted_normal_samples(planted)
    )
    inliers = weighted[(weighted.is_test == 0) & weighted.x.between(-1, 2)]
    assert inliers.weight.to_numpy() == pytest.approx(
        np.exp(planted * inliers.x - planted**2 / 2), rel=0.25
    )
    assert model.auc == pytest.approx(auc, abs=0.02)
    assert model.effective_rows == pytest.approx(20_000 / np.exp(planted**2), rel=0.15)


def test_probabilities_are_predicted_out_of_fold(spark):
    samples = make_shifted_normal_samples(1.0)
    flipped = samples.assign(
        is_test=np.where(samples.fold == 2, 1 - samples.is_test, samples.is_test)
    )
    before, after = (
        fit_importance_weights(spark, pdf)[1] for pdf in (samples, flipped)
    )
    assert (
        (before.test_probability.to_numpy() == after.test_probability.to_numpy())
        == (before.fold == 2)
    ).all()


def test_auc_is_none_without_test_rows(spark):
    model, weighted = fit_importance_weights(
        spark, make_shifted_normal_samples(0.0)[:100]
    )
    assert model.auc is None
    assert weighted.test_probability.between(0, 1, inclusive="neither").all()


@pytest.mark.parametrize("tables", ["awkward_data", "medium_data"])
def test_weights_reduce_age_shift_and_metrics_match_reference(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    sales = run_sql(data_dir, inline_dependencies(SALES_SQL)).df()
    result = (
        shift_weighted_fit(spark, data_dir, str(tmp_path))
        .toPandas()
        .merge(sales, how="outer")
    )
    train = result[result.is_test == 0]
    test = result[result.is_test == 1]
    odds = train.test_probability / (1 - train.test_probability)
    assert train.weight.to_numpy() == pytest.approx(odds / odds.mean())
    assert (
        test.weight.isna().all()
        and len(result) == len(sales)
        and set(result.fold) == {1, 2, 3, 4, 5}
    )
    age_shift = test.age.mean() - train.age.mean()
    assert (
        abs(test.age.mean() - np.average(train.age, weights=train.weight))
        <= age_shift / 2
    )
    assert result.auc[0] >= reference_auc(result, "age") - 0.05

    def validation_rmse(weights):
        design_matrix = train[list(LINEAR_FEATURES)].assign(one=1).to_numpy(float)
        fit_mask = train.contract_ym < 202207
        sqrt_weights = np.sqrt(weights * fit_mask).to_numpy()
        coefs = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], train.label * sqrt_weights
        )[0]
        return ((train.label - design_matrix @ coefs)[~fit_mask] ** 2).mean() ** 0.5

    expected = {
        "auc": reference_auc(result, "test_probability"),
        "effective_rows": train.weight.sum() ** 2 / (train.weight**2).sum(),
        "plain_rmse": validation_rmse(1.0),
        "weighted_rmse": validation_rmse(train.weight),
    }
    assert result[list(expected)].drop_duplicates().to_dict("records") == [
        pytest.approx(expected)
    ]
    assert {
        name: read_json_record(tmp_path, "scores.json")[name] for name in expected
    } == pytest.approx(expected)


@pytest.fixture(scope="module")
def design(awkward_data):
    sales = (
        run_sql(awkward_data, inline_dependencies(SALES_SQL))
        .df()
        .dropna(subset=["label", "floor"])
    )
    features = pd.concat(
        [
            sales[list(LASSO_NUMERIC_FEATURES)],
            pd.get_dummies(sales.district, prefix="district"),
        ],
        axis=1,
    )
    return features.astype(float), sales.label, sales.contract_ym


@pytest.fixture(scope="module")
def path(spark, awkward_data, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("path")
    return lasso_penalty_path(
        spark, awkward_data, str(out_dir)
    ).toPandas(), read_json_record(out_dir, "scores.json")


def standardised(features, reference):
    return (
        (features - reference.mean()) / reference.std(ddof=0).replace(0, np.inf)
    ).to_numpy()


def test_lasso_path_satisfies_kkt_conditions_at_every_step(design, path):
    features, label, _ = design
    scaled = standardised(features, features)
    for step, penalty in enumerate(PENALTIES):
        step_rows = path[0].query(f"step == {step}").set_index("feature")
        assert (
            sorted(step_rows.index) == sorted(features)
            and (step_rows.selected == (step_rows.coefficient != 0)).all()
        )
        coefs = step_rows.coefficient[features.columns].to_numpy()
        neg_gradient = scaled.T @ (label - label.mean() - scaled @ coefs) / len(label)
        assert np.abs(neg_gradient).max() <= penalty + 1e-7
        assert neg_gradient[coefs != 0] == pytest.approx(
            penalty * np.sign(coefs[coefs != 0]), abs=1e-7
        )


def test_fold_rmse_matches_proximal_gradient_descent_and_best_penalty_is_selected(
    design, path
):
    (features, label, months), (result, metrics) = design, path
    for fold, valid_months in enumerate(np.array_split(sorted(set(months)), 6)[1:]):
        fit_mask, valid_mask = (months < valid_months[0]).to_numpy(), months.isin(
            valid_months
        ).to_numpy()
        scaled, centred_label = (
            standardised(features, features[fit_mask]),
            (label - label[fit_mask].mean()).to_numpy(),
        )
        gram, xty = (
            scaled[fit_mask].T @ operand[fit_mask] / fit_mask.sum()
            for operand in (scaled, centred_label)
        )
        coefs = np.zeros((len(xty), 11))
        step_size = 1 / np.linalg.norm(gram, 2)
        for _ in range(20_000):
            unthresholded = coefs + step_size * (xty[:, None] - gram @ coefs)
            coefs = np.sign(unthresholded) * np.maximum(
                np.abs(unthresholded) - step_size * np.array(PENALTIES[:11]), 0
            )
        expected_rmse = np.sqrt(
            np.mean((centred_label[:, None] - scaled @ coefs)[valid_mask] ** 2, axis=0)
        )
        assert metrics["fold_rmse"][fold][:11] == pytest.approx(expected_rmse, rel=1e-3)

    mean_rmse = np.mean(metrics["fold_rmse"], axis=0)
    assert result.mean_rmse.to_numpy() == pytest.approx(mean_rmse[result.step])
    assert (result.is_best == (result.step == mean_rmse.argmin())).all()
    assert (
        metrics["kept_features"]
        == result.feature[result.is_best & result.selected].tolist()
    )


def test_lasso_path_matches_single_fit_at_same_penalty(spark, awkward_data, path):
    expected = {
        row.feature: row.coefficient
        for row in lasso_select(spark, awkward_data).collect()
    }
    assert path[0].query("step == 8").set_index(
        "feature"
    ).coefficient.to_dict() == pytest.approx(expected, abs=0.002)


def test_lasso_path_scans_once_and_selects_no_penalty_for_single_month(
    spark, tmp_path, monkeypatch
):
    scans = []
    original_moments_by = LeastSquares.moments_by
    monkeypatch.setattr(
        LeastSquares,
        "moments_by",
        lambda *args: scans.append(args) or original_moments_by(*args),
    )
    sales = [make_sale(n, area=50.0 + n, target=900 * (50 + n)) for n in range(20)]
    rows = lasso_penalty_path(
        spark, write_input(tmp_path, "deals_train", sales)
    ).collect()
    assert len(scans) == 1
    assert {(row.mean_rmse, row.is_best) for row in rows} == {(None, False)}
    assert {row.feature for row in rows if row.selected} == {"log_area"}
