"""Importance weighting to correct for covariate shift between training and test sales."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.errors import DataCheckError
from dwellmark.models.density_ratio import UniformBins, DensityRatio
from dwellmark.models.inputs import (
    LINEAR_FEATURES,
    VALIDATION_FROM,
    with_linear_features,
)
from dwellmark.operators.splits import random_fold
from dwellmark.plans.modelling.linear import KEY_FEATURE_REGRESSION
from dwellmark.plans.preparation.splits import SPLIT_SEED
from dwellmark.sources import files
from dwellmark.sources.outputs import run_folder
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales
from dwellmark.staging import stage

# Contract month is excluded because it separates train from test perfectly, leaving no overlap for reweighting.
SHIFT_CLASSIFIER = DensityRatio(
    {
        "log_area": UniformBins(2.0, 6.0, 20),
        "age": UniformBins(0, 64, 64),
        "top3": UniformBins(0, 2, 2),
    }
)


def shift_weighted_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Weight training sales by the test-to-train density ratio and refit the linear price model with those weights.

    Every row also includes the train/test classifier's ``auc``, the effective sample size, and the validation RMSE of
    the unweighted and weighted models. The weighted model is saved.
    """
    run_dir = run_folder(spark, out_dir, "shift_weighted_fit")
    filtered_sales = read_sales(spark, data_dir).where(
        "area > 0 AND built_year IS NOT NULL AND (is_test = 1 OR target > 0)"
    )
    model_input = with_linear_features(filtered_sales).select(
        *SALE_KEY_COLUMNS,
        *LINEAR_FEATURES,
        F.log1p("target").alias("label"),
        random_fold("row_id", folds, SPLIT_SEED).alias("fold"),
        (F.col("contract_ym") < VALIDATION_FROM).alias("is_fitted"),
    )
    sales = stage(model_input).frame
    compute_moments = partial(
        KEY_FEATURE_REGRESSION.moments_by, sales.where("is_test = 0"), "is_fitted"
    )
    shift_model, moments = run_concurrently(
        spark, partial(SHIFT_CLASSIFIER.cross_fit, sales), compute_moments
    )
    train_moments = moments.get(True)
    valid_moments = moments.get(False)
    if not train_moments:
        raise DataCheckError("There are no sales to fit on")

    weighted_sales = shift_model.transform(sales)
    weighted_moments = KEY_FEATURE_REGRESSION.weighted_moments(
        weighted_sales.where("is_test = 0 AND is_fitted"), "weight", train_moments
    )
    models = {
        "plain": KEY_FEATURE_REGRESSION.solve(train_moments),
        "weighted": KEY_FEATURE_REGRESSION.solve(weighted_moments),
    }
    scores = {"auc": shift_model.auc, "effective_rows": shift_model.effective_rows}
    scores |= {
        f"{name}_rmse": valid_moments and model.rmse(valid_moments)
        for name, model in models.items()
    }
    models["weighted"].save(spark, f"{run_dir}/model")
    files.write_record(
        spark,
        f"{run_dir}/scores.json",
        asdict(SHIFT_CLASSIFIER) | {"folds": folds} | scores,
    )
    sample_weights = weighted_sales.select(
        *SALE_KEY_COLUMNS, "fold", "test_probability", "weight"
    )
    return sample_weights.withColumns(
        {name: F.lit(score).cast("double") for name, score in scores.items()}
    )
