"""Validation, prediction and error analysis for the baseline random forest.

All jobs use one saved model. Given the same ``out_dir``, the first job builds the feature matrices and trains the
model, and the others reuse it. Training is deterministic, so jobs run independently produce the same model.
"""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.numbers import rmse, squared_error
from dwellmark.models.ensemble import random_forest
from dwellmark.models.explain import permutation_error_increases
from dwellmark.models.forest_paths import ForestPaths
from dwellmark.models.inputs import PartitionLayout
from dwellmark.models.packed_trees import can_pack, fit_packed
from dwellmark.operators.encoding import CODE_SUFFIX, decode
from dwellmark.operators.ordering import top_n_rows, with_row_numbers
from dwellmark.operators.quantiles import box_stats, frequencies
from dwellmark.operators.reconcile import require_equal
from dwellmark.operators.splits import is_held_out
from dwellmark.plans.preparation.matrix import (
    MATRIX_COMPRESSION,
    Matrices,
    load_or_build_matrices,
)
from dwellmark.plans.preparation.splits import HOLDOUT_SHARE, SPLIT_SEED
from dwellmark.sources import files
from dwellmark.sources.csv import write_sorted_csv
from dwellmark.sources.outputs import build_once, run_folder
from dwellmark.sources.tables import create_ranked_table
from dwellmark.staging import MetricsObserver, resolve_output_dir, stage

# Default hyperparameters for ``random_forest``. Spark ML does not support unbounded trees.
FOREST_SETTINGS = {"tree_count": 5, "max_depth": 10, "bins": 32, "leaf_rows": 3}
# Replaces nulls left after interpolation; lower than all real values, so a tree split can isolate it.
MISSING_NUMERIC_SENTINEL = -1e9
COHORT_SIZE = 100
AREA_BIN_WIDTH = 20
AREA_BINS = 10


@dataclass(frozen=True)
class SavedForest:
    """Model artifacts stored at ``path`` for predicting sale prices with a trained forest."""

    spark: SparkSession
    path: str

    def forest(self) -> RandomForestRegressionModel:
        """Load the saved model. The result is not cached."""
        return RandomForestRegressionModel.load(f"{self.path}/model/forest")

    def paths(self) -> ForestPaths:
        """Load the model's tree nodes, for scoring many variants of a row."""
        return ForestPaths.load(self.spark, f"{self.path}/model/forest")

    def codes(self) -> DataFrame:
        """Read the category codes saved with the model."""
        return self.spark.read.parquet(f"{self.path}/model/codes")

    def description(self) -> dict[str, Any]:
        """Read the model metadata: ordered ``features``, training ``settings`` and partition ``layout``."""
        return files.read_record(self.spark, f"{self.path}/model/description.json")


@dataclass(frozen=True)
class BaselineRun(SavedForest):
    """A saved forest with its validation results and feature matrices."""

    matrices: Matrices

    def validation(self) -> DataFrame:
        """Read the holdout rows, with ``prediction`` and ``squared_error``."""
        return self.spark.read.parquet(f"{self.path}/validation")

    def scores(self) -> dict[str, float]:
        """Read the validation metrics: the ``valid_rows`` count, ``mse`` and ``rmse``."""
        return files.read_record(self.spark, f"{self.path}/scores.json")


def load_or_train_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Mapping[str, int] | None = None,
) -> BaselineRun:
    """Load the model from ``out_dir``, training it first if it is missing or incomplete.

    Fails if ``settings`` are given and differ from those of the saved model.
    """
    matrices = load_or_build_matrices(spark, data_dir, out_dir)
    train = partial(
        _train_and_validate, matrices, FOREST_SETTINGS | dict(settings or {})
    )
    run = BaselineRun(
        spark,
        build_once(spark, resolve_output_dir(spark, out_dir, "baseline_forest"), train),
        matrices,
    )
    if settings:
        require_equal(
            "Settings of the stored forest",
            FOREST_SETTINGS | dict(settings),
            run.description()["settings"],
        )
    return run


def baseline_forest_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Mapping[str, int] | None = None,
) -> DataFrame:
    """Train the five-tree baseline forest on 80% of the training matrix, and return the error for each holdout sale.

    ``settings`` can override ``tree_count``, ``max_depth``, ``bins`` and ``leaf_rows``. The model is saved with its
    settings and category codes, and the RMSE is written to ``scores.json``.
    """
    run = load_or_train_baseline(spark, data_dir, out_dir, settings)
    overall_rmse = F.lit(run.scores()["rmse"]).cast("double").alias("rmse")
    return run.validation().select(
        "row_id", "target", "prediction", "squared_error", overall_rmse
    )


def baseline_forest_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every test sale with the saved model, and write the integer prices as CSV in test row order."""
    run = load_or_train_baseline(spark, data_dir, out_dir)
    scored = predict(run.forest(), run.matrices.features, run.matrices.test)
    predictions = stage(
        scored.selectExpr("row_id", "prediction", "bigint(prediction) AS target")
    )
    write_sorted_csv(
        predictions.frame,
        run_folder(spark, out_dir, "baseline_forest_submission"),
        "row_id",
        ["target"],
    )
    return with_row_numbers(predictions, "line_no", order_by=["row_id"]).select(
        "row_id", "line_no", "prediction", "target"
    )


def forest_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by impurity-based importance: their share of the squared error reduction across tree splits."""
    run = load_or_train_baseline(spark, data_dir, out_dir)
    rows = list(
        zip(
            map(_strip_code_suffix, run.matrices.features),
            run.forest().featureImportances.toArray().tolist(),
        )
    )
    schema = {"feature": "string", "importance": "double"}
    return create_ranked_table(
        spark, rows, schema, "importance_rank", by="importance", descending=True
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Rank features by the increase in validation MSE when each is permuted.

    Unlike impurity-based importance, this does not reward overfitting to the training data.
    """
    run = load_or_train_baseline(spark, data_dir, out_dir)
    features = run.matrices.features
    scores = run.scores()
    scored = run.validation().withColumn("inputs", _feature_array(features))
    error_increases = permutation_error_increases(
        scored, run.paths(), "target", repeats, seed
    )
    total_increases = {
        (index, repeat): total for index, repeat, total in error_increases.collect()
    }
    rows = []
    for index, name in enumerate(features):
        mse_increases = [
            total_increases.get((index, repeat), 0.0) / scores["valid_rows"]
            for repeat in range(1, repeats + 1)
        ]
        rows.append(
            (
                _strip_code_suffix(name),
                scores["mse"],
                statistics.fmean(mse_increases),
                statistics.pstdev(mse_increases),
            )
        )
    schema = {
        "feature": "string",
        "base_mse": "double",
        "mean_rise": "double",
        "std_rise": "double",
    }
    return create_ranked_table(
        spark, rows, schema, "importance_rank", by="mean_rise", descending=True
    )


def forest_error_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the 100 worst and 100 best validation predictions, with decoded categories, for error analysis."""
    sale_columns = ["name", "district", "year", "area", "target"]
    output_columns = [
        "cohort",
        "row_id",
        "error_rank",
        *sale_columns,
        "prediction",
        "squared_error",
    ]
    return decoded_cohorts(load_or_train_baseline(spark, data_dir, out_dir)).select(
        *output_columns
    )


def decoded_cohorts(run: BaselineRun) -> DataFrame:
    """Return both cohorts with all matrix columns, decoded using the saved codes and stored alongside the model."""

    def write(path: str) -> None:
        decode(
            _select_error_cohorts(run), run.codes(), key=["cohort", "row_id"]
        ).write.parquet(path)

    return run.spark.read.parquet(build_once(run.spark, f"{run.path}/cohorts", write))


def error_cohort_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the worst and best prediction cohorts using price box-plot statistics and an area histogram."""
    cohorts = _select_error_cohorts(load_or_train_baseline(spark, data_dir, out_dir))
    price_stats = box_stats(
        frequencies(cohorts, "target", by=["cohort"]), by=["cohort"]
    )
    area_bin = f"greatest(0, least({AREA_BINS - 1}, floor(area / {AREA_BIN_WIDTH})))"
    bin_counts = ", ".join(
        f"count_if({area_bin} = {bin_index})" for bin_index in range(AREA_BINS)
    )
    area_histogram = cohorts.groupBy("cohort").agg(
        F.expr(f"array({bin_counts}) AS area_counts")
    )
    return price_stats.withColumnRenamed("value_count", "sale_count").join(
        area_histogram, "cohort"
    )


def fit_forest(
    matrix: DataFrame,
    features: Sequence[str],
    settings: Mapping[str, int],
    train_row_count: int,
) -> RandomForestRegressionModel:
    """Fit a random forest on ``matrix`` to predict ``target``. ``train_row_count`` is the size before the holdout."""
    forest = random_forest(**settings)
    layout = PartitionLayout()
    train_df = matrix.select(
        "row_id",
        F.col("target").alias("label"),
        _feature_array(features).alias("features"),
    )
    if train_row_count > layout.packed_above and can_pack(forest):
        return fit_packed(
            [forest],
            train_df,
            len(features),
            round(train_row_count * (1 - HOLDOUT_SHARE)),
        )[0]
    return forest.fit(
        layout.apply(
            train_df.withColumn("features", array_to_vector("features")),
            train_row_count,
        )
    )


def predict(
    forest: RandomForestRegressionModel, features: Sequence[str], matrix: DataFrame
) -> DataFrame:
    """Add the model's ``prediction`` column to the feature matrix."""
    return forest.transform(_with_vector(matrix, features)).drop("features")


def _feature_array(features: Sequence[str]) -> Column:
    values = ", ".join(
        f"coalesce(double({name}), {MISSING_NUMERIC_SENTINEL}D)" for name in features
    )
    return F.expr(f"array({values})")


def _with_vector(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    return matrix.withColumn("features", array_to_vector(_feature_array(features)))


def _train_and_validate(
    matrices: Matrices, settings: Mapping[str, int], path: str
) -> None:
    spark = matrices.train.sparkSession
    train = matrices.train
    is_holdout, row_count = run_concurrently(
        spark,
        partial(is_held_out, train, "row_id", HOLDOUT_SHARE, SPLIT_SEED),
        train.count,
    )
    forest = fit_forest(
        train.where(~is_holdout), matrices.features, settings, row_count
    )

    scored = predict(forest, matrices.features, train.where(is_holdout))
    metrics = {
        "valid_rows": F.count("*"),
        "mse": F.avg("squared_error"),
        "rmse": rmse("target", "prediction"),
    }
    validation = MetricsObserver(
        scored.withColumn("squared_error", squared_error("target", "prediction")),
        **metrics,
    )
    run_concurrently(
        spark,
        partial(forest.save, f"{path}/model/forest"),
        partial(matrices.codes.write.parquet, f"{path}/model/codes"),
        partial(
            validation.frame.write.parquet,
            f"{path}/validation",
            compression=MATRIX_COMPRESSION,
        ),
    )
    description = {
        "features": matrices.features,
        "settings": settings,
        "layout": asdict(PartitionLayout()),
    }
    files.write_record(spark, f"{path}/model/description.json", description)
    files.write_record(spark, f"{path}/scores.json", validation.read())


def _select_error_cohorts(run: BaselineRun) -> DataFrame:
    """Select the validation rows with the highest and lowest errors, using two top-N queries to avoid a full sort."""
    validation = run.validation()
    worst = top_n_rows(
        validation, COHORT_SIZE, "place", [F.desc("squared_error"), F.asc("row_id")]
    )
    best = top_n_rows(
        validation, COHORT_SIZE, "place", [F.asc("squared_error"), F.desc("row_id")]
    )
    cohorts = worst.selectExpr(
        "'worst' AS cohort", "bigint(place) AS error_rank", "*"
    ).union(
        best.selectExpr(
            "'best' AS cohort",
            f"{run.scores()['valid_rows']}L + 1 - place AS error_rank",
            "*",
        )
    )
    return stage(cohorts.drop("place")).frame


def _strip_code_suffix(feature: str) -> str:
    return feature.removesuffix(CODE_SUFFIX)
