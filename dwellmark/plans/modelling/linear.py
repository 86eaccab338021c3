"""Least-squares baseline on the four key features, and validation strategies that use it by default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.numbers import correlation, rmse, has_multiple_values
from dwellmark.functions.sales import explode_district_and_total
from dwellmark.functions.text import text_length
from dwellmark.models.inputs import (
    LINEAR_FEATURES,
    TREE_NUMERIC_FEATURES,
    TREE_CATEGORICAL_FEATURES,
    VALIDATION_FROM,
    prediction_to_price,
    split_by_time,
    with_label,
    with_linear_features,
    with_tree_features,
)
from dwellmark.models.linear import LeastSquares, lasso_coefficients
from dwellmark.models.validation import Learner, Trial, mean_of_known, run_trials
from dwellmark.operators.splits import random_fold, span_number
from dwellmark.plans.preparation.splits import SPLIT_SEED, time_series_folds
from dwellmark.sources import files
from dwellmark.sources.outputs import run_folder
from dwellmark.sources.tables import create_ranked_table, read_table, create_small_table

KEY_FEATURE_REGRESSION = LeastSquares(LINEAR_FEATURES)
WINDOW_STARTS = (200701, 201310, 201701, 202001)
LASSO_NUMERIC_FEATURES = (
    "log_area",
    "months",
    "age",
    "floor",
    "contract_day",
    "name_length",
)


def usable_sales(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Return labelled training sales that have a build year, with the linear and tree model features added."""
    sales = with_label(read_table(spark, data_dir, "deals_train", spread)).where(
        "built_year IS NOT NULL"
    )
    features = dict.fromkeys(
        [*LINEAR_FEATURES, *TREE_NUMERIC_FEATURES, *TREE_CATEGORICAL_FEATURES]
    )
    base_columns = ["row_id", "region", "name", "contract_day", "target", "label"]
    return with_tree_features(with_linear_features(sales)).select(
        *base_columns, *features
    )


def linear_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline regression of log price on area, time, age and top district, and validate on the last year."""
    train, valid = split_by_time(usable_sales(spark, data_dir))
    model = KEY_FEATURE_REGRESSION.fit(train)
    (valid_rmse,) = model.transform(valid).agg(rmse("label", "prediction")).first()
    terms = {"intercept": model.intercept, **model.coefficients}
    schema = {
        "term": "string",
        "coefficient": "double",
        "fit_rows": "bigint",
        "valid_rmse": "double",
    }
    return create_small_table(
        spark, [(*term, model.fit_rows, valid_rmse) for term in terms.items()], schema
    )


def validation_error_by_district(
    spark: SparkSession, data_dir: str, learner: Learner = KEY_FEATURE_REGRESSION
) -> DataFrame:
    """Compute validation price errors by district and overall. A positive ``mean_error`` means underprediction."""
    train, valid = split_by_time(usable_sales(spark, data_dir))
    predictions = learner.fit(train).transform(valid)
    prices = predictions.select(
        explode_district_and_total().alias("district"),
        "target",
        prediction_to_price().alias("price"),
    )
    return prices.groupBy("district").agg(
        F.expr("count(*) AS sale_count"),
        rmse("target", "price").alias("rmse"),
        F.expr("avg(target - price) AS mean_error"),
    )


def calibration_line(
    spark: SparkSession, data_dir: str, learner: Learner = KEY_FEATURE_REGRESSION
) -> DataFrame:
    """Regress actual on predicted prices. A slope far from 1 or an intercept far from 0 indicates systematic bias."""
    sales = usable_sales(spark, data_dir)
    split = (
        F.when(F.col("contract_ym") < VALIDATION_FROM, "fit")
        .otherwise("validation")
        .alias("split")
    )
    prices = (
        learner.fit(split_by_time(sales)[0])
        .transform(sales)
        .select(split, "target", prediction_to_price().alias("price"))
    )
    return prices.groupBy("split").agg(
        F.count("*").alias("sale_count"),
        F.when(has_multiple_values("price"), F.regr_slope("target", "price")).alias(
            "slope"
        ),
        F.when(has_multiple_values("price"), F.regr_intercept("target", "price")).alias(
            "intercept"
        ),
        F.pow(correlation("price", "target"), 2).alias("r2"),
    )


def kfold_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = KEY_FEATURE_REGRESSION,
    folds: int = 5,
) -> DataFrame:
    """Run random k-fold cross-validation, save the scores and return the out-of-fold predictions."""
    sales = usable_sales(spark, data_dir).withColumn(
        "fold", random_fold("row_id", folds, SPLIT_SEED)
    )
    results = run_trials(learner, sales, "fold", Trial.leaving_out_each(folds))
    fold_rmse = [log_rmse for log_rmse, _ in results.errors().values()]
    scores = {"fold_rmse": fold_rmse, "mean_rmse": mean_of_known(fold_rmse)}
    files.write_record(
        spark, f"{run_folder(spark, out_dir, 'kfold_validation')}/scores.json", scores
    )
    return results.predictions.select(
        "row_id",
        "fold",
        "label",
        "prediction",
        F.try_element_at(F.lit(fold_rmse), "fold").cast("double").alias("fold_rmse"),
        F.lit(scores["mean_rmse"]).cast("double").alias("mean_rmse"),
    )


def time_series_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = KEY_FEATURE_REGRESSION,
    folds: int = 5,
    features: Sequence[str] = (),
) -> DataFrame:
    """Run expanding-window cross-validation. As in production, each model predicts months after its training period.

    Pass the learner's ``features`` to avoid materialising unused columns and rereading them for every fold.
    """
    fold_bounds = sorted(time_series_folds(spark, data_dir, folds).collect())
    block = span_number("contract_ym", [row.valid_from for row in fold_bounds])
    trials = {
        row.fold: Trial(fit_parts=range(row.fold), valid_parts=[row.fold])
        for row in fold_bounds
    }
    input_columns = dict.fromkeys(
        ["row_id", "target", "label", *features] if features else ["*"]
    )
    results = run_trials(
        learner,
        usable_sales(spark, data_dir).select(*input_columns, block.alias("block")),
        "block",
        trials,
    )
    errors = results.errors()
    mean_price_rmse = mean_of_known([price_rmse for _, price_rmse in errors.values()])
    rows = [
        (
            fold,
            results.fit_rows[fold],
            results.valid_rows[fold],
            *errors[fold],
            mean_price_rmse,
        )
        for fold in trials
    ]
    schema = {"fold": "int", "fit_rows": "bigint", "valid_rows": "bigint"}
    schema |= dict.fromkeys(["log_rmse", "price_rmse", "mean_price_rmse"], "double")
    scores = {
        "folds": [dict(zip(schema, row[:-1])) for row in rows],
        "mean_price_rmse": mean_price_rmse,
    }
    files.write_record(
        spark,
        f"{run_folder(spark, out_dir, 'time_series_validation')}/scores.json",
        scores,
    )
    return create_small_table(spark, rows, schema)


def recent_window_comparison(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = KEY_FEATURE_REGRESSION,
    starts: Sequence[int] = WINDOW_STARTS,
) -> DataFrame:
    """Compare training window start months on the same validation year to test whether excluding old sales helps."""
    boundaries = sorted({*starts, VALIDATION_FROM})
    span_by_start = {boundary: span for span, boundary in enumerate(boundaries, 1)}
    valid_spans = range(span_by_start[VALIDATION_FROM], len(boundaries) + 1)
    trials = {
        start: Trial(range(span_by_start[start], valid_spans.start), valid_spans)
        for start in starts
    }
    sales = usable_sales(spark, data_dir).withColumn(
        "span", span_number("contract_ym", boundaries)
    )
    results = run_trials(learner, sales, "span", trials)
    rows = [
        (start, results.fit_rows[start], *errors)
        for start, errors in results.errors().items()
    ]
    schema = {
        "start_ym": "int",
        "fit_rows": "bigint",
        "log_rmse": "double",
        "price_rmse": "double",
    }
    return create_ranked_table(spark, rows, schema, "window_rank", by="price_rmse")


def lasso_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable sales that have values for all numeric Lasso features."""
    complete_sales = usable_sales(spark, data_dir, spread=True).where(
        "floor IS NOT NULL"
    )
    return complete_sales.withColumn("name_length", text_length("name"))


def lasso_select(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Run Lasso (L1) feature selection over the numeric features and one-hot encoded districts."""
    coefficients = lasso_coefficients(
        lasso_sales(spark, data_dir), LASSO_NUMERIC_FEATURES, "district", penalty
    )
    rows = [
        (feature, coefficient, coefficient != 0)
        for feature, coefficient in coefficients.items()
    ]
    return create_small_table(
        spark,
        rows,
        {"feature": "string", "coefficient": "double", "selected": "boolean"},
    )
