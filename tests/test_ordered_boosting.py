"""Test ordered target statistics invariants and compare boosting with an exhaustive split search."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellmark.errors import DataCheckError
from dwellmark.models import bin_blocks
from dwellmark.models.bin_blocks import BinnedDataset, BinSplit
from dwellmark.models.boosting import BoostedModel, Boosting
from dwellmark.models.target_statistics import TargetStatistics
from dwellmark.plans.modelling.ordered import (
    OrderedModel,
    early_stopped_boosting,
    ordered_target_encoding,
)
from dwellmark.sizing import TASK_ROWS_SETTING
from dwellmark.sources.tables import read_table, create_small_table
from dwellmark.staging import stage
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    read_input_rows,
    read_json_record,
    make_sale,
    settings,
    run_concurrently,
    write_input,
)

HISTORY_COLUMNS = {"shop": "string", "week": "int", "label": "double"}
FAST_BOOSTING = Boosting(most_rounds=12, patience=3)


def test_target_statistics_use_only_earlier_periods_per_category(spark, either_plan):
    history = [
        ("a", 1, 2.0),
        ("a", 1, 4.0),
        (None, 1, 9.0),
        ("", 3, 1.0),
        ("a", 3, None),
        ("a", None, 99.0),
    ]
    statistics = TargetStatistics.fit(
        create_small_table(spark, history, HISTORY_COLUMNS),
        ["shop"],
        "week",
        prior_weight=2,
    )
    expected = [
        ("a", None, None, 0, None),
        ("a", 1, None, 0, None),
        *[("a", 2, 5.0, 2, (6 + 10) / 4)] * 50,
        ("A", 3, 5.0, 0, 5.0),
        ("", 3, 5.0, 1, (9 + 10) / 3),
        (None, 9, 4.0, 2, (10 + 8) / 4),
    ]
    assert_rows_equal(
        statistics.transform(
            create_small_table(spark, expected, {"shop": "string", "week": "int"})
        ),
        expected,
    )


def test_target_encoding_propagates_prices_only_to_later_months_and_ignores_test_sales(
    spark, tmp_path
):
    def encode_variant(variant):
        train = [
            make_sale(
                n,
                name=f"단지{n % 3}",
                contract_ym=202001 + n // 6,
                target=1000 + 37 * n,
            )
            for n in range(30)
        ]
        train[14]["target"] *= 5 if variant == "dearer" else 1
        write_input(
            tmp_path / variant,
            "deals_test",
            [make_sale(0, name="단지0")] if variant == "with_test" else [],
        )
        encoded_df = ordered_target_encoding(
            spark, write_input(tmp_path / variant, "deals_train", train)
        )
        return sorted(encoded_df.where("is_test = 0").collect())

    futures = run_concurrently(encode_variant, ["plain", "dearer", "with_test"])
    baseline, higher_price, with_test = (future.result() for future in futures.values())
    assert [before == after for before, after in zip(baseline, higher_price)] == [
        True
    ] * 18 + [False] * 12
    assert with_test == baseline


@pytest.fixture(scope="module")
def noisy():
    """Return noisy data whose label depends on whether ``b`` is missing. Labels are multiples of 1/8, so sums are exact."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 8, 300), "b": rng.integers(0, 6, 300)}, dtype=float
    )
    pdf.loc[rng.random(300) < 0.3, "b"] = np.nan
    return pdf.assign(
        label=pdf.a / 4 + 2 * pdf.b.isna() + (pdf.b > 2) + rng.integers(-9, 10, 300) / 8
    )


def to_spark_df(spark, pdf):
    return spark.createDataFrame(pdf).replace(float("nan"), None)


def reference_boosting(pdf, is_train, boosting):
    """Yield predictions after each boosting round, using an exhaustive split search."""
    split_masks = [
        np.where(pdf[name].isna(), missing_right, pdf[name] > threshold)
        for name in "ab"
        for threshold, missing_right in itertools.product(
            sorted(pdf[name].dropna().unique()), (0, 1)
        )
    ]
    predictions = np.full(len(pdf), pdf.label[is_train].mean())
    while True:
        residuals, leaf_ids = (pdf.label - predictions).to_numpy() * is_train, np.zeros(
            len(pdf), int
        )
        for _ in range(boosting.depth):
            candidates = [2 * leaf_ids + mask for mask in split_masks]
            leaf_values = [
                np.bincount(ids, residuals)
                / (np.bincount(ids, is_train) + boosting.leaf_prior_rows)
                for ids in candidates
            ]
            best = np.argmax(
                [
                    round(values[ids] @ residuals, 9)
                    for values, ids in zip(leaf_values, candidates)
                ]
            )
            leaf_ids = candidates[best]
        predictions = predictions + boosting.learning_rate * leaf_values[best][leaf_ids]
        yield predictions


def test_boosting_matches_exhaustive_search_and_stops_early(spark, noisy, tmp_path):
    boosting = Boosting(patience=3, depth=2, learning_rate=0.9)
    is_train = np.arange(300) < 200
    model = boosting.fit(
        to_spark_df(spark, noisy[is_train]),
        to_spark_df(spark, noisy[~is_train]),
        ["a", "b"],
    )
    round_predictions = list(
        itertools.islice(
            reference_boosting(noisy, is_train, boosting), len(model.watched_rmse)
        )
    )
    expected_rmse = [
        ((noisy.label - predictions)[~is_train] ** 2).mean() ** 0.5
        for predictions in round_predictions
    ]
    assert model.watched_rmse == pytest.approx(expected_rmse, abs=1e-5)
    assert len(model.trees) == np.argmin(expected_rmse) + 1 == len(expected_rmse) - 3

    model.save(spark, str(tmp_path))
    scored = (
        BoostedModel.load(spark, str(tmp_path))
        .transform(to_spark_df(spark, noisy))
        .toPandas()
    )
    assert scored.prediction.to_numpy() == pytest.approx(
        round_predictions[len(model.trees) - 1], abs=1e-5
    )


def test_null_only_split_is_consistent_between_fit_and_transform(spark):
    df = spark.range(200).selectExpr(
        "if(id % 2 = 0, id, NULL) AS amount", "double(id % 2) AS label"
    )
    model = Boosting(most_rounds=1, depth=1, learning_rate=1, bins=4).fit(
        df, df, ["amount"]
    )
    assert model.trees[0].splits == [("amount", None, True)]
    scored = model.transform(df).toPandas()
    assert model.watched_rmse == pytest.approx(
        [((scored.label - scored.prediction) ** 2).mean() ** 0.5]
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, noisy):
    def fit_trees(pdf):
        df = to_spark_df(spark, pdf.assign(label=pdf.label * np.pi)).withColumn(
            "empty", F.lit(None).cast("int")
        )
        return Boosting(most_rounds=2, bins=4).fit(df, df, ["a", "b", "empty"]).trees

    single_task_trees = fit_trees(noisy)
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert fit_trees(noisy[::-1]) == single_task_trees


def test_multilevel_histogram_merge_matches_brute_force_with_over_256_bins(
    spark, monkeypatch
):
    monkeypatch.setattr(bin_blocks, "FAN_IN", 2)
    rows = [(n % 2, n / 8, None if n % 7 == 0 else float(n % 310)) for n in range(900)]
    staged = stage(
        create_small_table(
            spark, rows, {"watched": "int", "label": "double", "value": "double"}
        )
    )
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        binned = BinnedDataset.pack(staged, [list(range(299))], bins=300)
    for _ in range(bin_blocks.TREES_PER_CHECKPOINT + 1):
        binned = binned.minus([], [0.5])

    expected = np.zeros((2, 2, 2, 1, 301))
    for is_eval, label, value in rows:
        bin_index = 300 if value is None else min(int(value), 299)
        expected[is_eval, :, int(bin_index > 100), 0, bin_index] += 1, label - 0.5 * (
            bin_blocks.TREES_PER_CHECKPOINT + 1
        )
    assert np.array_equal(
        binned.histogram([BinSplit(0, np.arange(301) > 100)]), expected
    )


def test_boosting_rejects_empty_eval_set(spark, noisy):
    with pytest.raises(DataCheckError, match="sales to watch"):
        Boosting().fit(
            to_spark_df(spark, noisy), to_spark_df(spark, noisy).limit(0), ["a"]
        )


def test_boosting_job_is_accurate_reloadable_and_free_of_validation_leakage(
    spark, awkward_data, tmp_path
):
    # Replace the validation year's prices with a dummy value to detect target leakage.
    train = read_input_rows(awkward_data, "deals_train")
    corrupted_train = [
        (
            row | {"target": 7}
            if row["contract_ym"] >= 202207 and row["target"] > 0
            else row
        )
        for row in train
    ]
    write_input(tmp_path / "in", "deals_train", corrupted_train)
    write_input(
        tmp_path / "in", "deals_test", read_input_rows(awkward_data, "deals_test")
    )
    data_dirs = {"given": awkward_data, "spoiled": str(tmp_path / "in")}

    def run_job(name):
        result = early_stopped_boosting(
            spark, data_dirs[name], str(tmp_path / name), FAST_BOOSTING
        )
        return result.toPandas().sort_values(["split", "row_id"])

    result, corrupted_result = (
        future.result() for future in run_concurrently(run_job, data_dirs).values()
    )
    assert result.prediction.tolist() == corrupted_result.prediction.tolist()
    valid = result[result.split == "validation"]
    test = result[result.split == "test"]
    run_metadata = read_json_record(tmp_path / "given", "run.json")
    assert run_metadata["valid_rmse"] == pytest.approx(
        ((valid.label - valid.prediction) ** 2).mean() ** 0.5
    )
    assert run_metadata["valid_rmse"] <= 0.7 * valid.label.std(ddof=0)
    assert set(result.best_round) == {np.argmin(run_metadata["watched_rmse"]) + 1}
    assert set(result.rounds_run) == {len(run_metadata["watched_rmse"])}
    assert [
        int(row["row_id"]) for row in read_csv_rows(tmp_path / "given")
    ] == test.row_id.tolist()

    model = OrderedModel.load(
        spark, f"{tmp_path}/given/early_stopped_boosting/run-000001/model"
    )
    rescored_df = (
        model.transform(read_table(spark, awkward_data, "deals_test"))
        .orderBy("row_id")
        .select("prediction")
    )
    assert [row.prediction for row in rescored_df.collect()] == test.prediction.tolist()
    assert "name_mean" in {
        split.feature for tree in model.trees.trees for split in tree.splits
    }
