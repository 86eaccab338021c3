"""Spark ML regressors trained on encoded sales, used individually or in voting and stacking ensembles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
    RegressionModel,
    Regressor,
)
from pyspark.sql import DataFrame, SparkSession

from dwellmark.concurrency import run_concurrently
from dwellmark.models.encoder import Clamp, FeatureEncoder
from dwellmark.models.inputs import (
    TREE_NUMERIC_FEATURES,
    TREE_CATEGORICAL_FEATURES,
    PartitionLayout,
)
from dwellmark.models.linear import LeastSquares, LinearModel
from dwellmark.models.packed_trees import can_pack, fit_packed
from dwellmark.models.validation import Trial, run_trials
from dwellmark.operators.splits import random_fold
from dwellmark.staging import stage

MODEL_SEED = 1
# Models score months after the training period, so a linear member must be able to extrapolate the trend.
TREND_CLAMPS = {"contract_ym": Clamp(to_extremes=False)}


def boosted_trees(
    tree_count: int = 12, max_depth: int = 5, learning_rate: float = 0.3
) -> GBTRegressor:
    """Create a gradient-boosted tree regressor with squared-error loss.

    The defaults use few trees and a high learning rate because each level of each tree needs a pass over the data.
    """
    return GBTRegressor(
        maxIter=tree_count,
        maxDepth=max_depth,
        stepSize=learning_rate,
        maxBins=64,
        seed=MODEL_SEED,
    )


def random_forest(
    tree_count: int = 10, max_depth: int = 9, bins: int = 64, leaf_rows: int = 3
) -> RandomForestRegressor:
    """Create a random forest that considers all features at each split, since a few explain most of the price."""
    return RandomForestRegressor(
        numTrees=tree_count,
        maxDepth=max_depth,
        minInstancesPerNode=leaf_rows,
        featureSubsetStrategy="all",
        maxBins=bins,
        seed=MODEL_SEED,
    )


def linear_regression() -> LinearRegression:
    """Create a linear regressor. A small ridge penalty keeps it solvable with constant or collinear features."""
    return LinearRegression(solver="normal", regParam=1e-6)


@dataclass(frozen=True)
class EnsembleModel:
    """Fitted regressors and the linear model that blends their predictions."""

    encoder: FeatureEncoder
    members: Mapping[str, RegressionModel]
    blend: LinearModel

    def transform(self, sales: DataFrame) -> DataFrame:
        """Add each member's ``<name>_pred`` and the blended ``prediction``."""
        scored_df = PipelineModel(list(self.members.values())).transform(
            self.encoder.transform(sales)
        )
        return self.blend.transform(scored_df).drop("features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder, members and blending model to a directory."""
        pipeline = PipelineModel(list(self.members.values()))
        run_concurrently(
            spark,
            partial(self.encoder.save, path),
            partial(pipeline.save, f"{path}/members"),
        )
        self.blend.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EnsembleModel:
        """Load a saved model."""
        stages = PipelineModel.load(f"{path}/members").stages
        members = {
            member.getPredictionCol().removesuffix("_pred"): member for member in stages
        }
        return cls(
            FeatureEncoder.load(spark, path), members, LinearModel.load(spark, path)
        )


@dataclass(frozen=True)
class Voting:
    """Fits each member on ``label`` and predicts their weighted mean, with equal weights by default."""

    members: Mapping[str, Regressor]
    weights: Mapping[str, float] | None = None
    amounts: Sequence[str] = TREE_NUMERIC_FEATURES
    categories: Sequence[str] = TREE_CATEGORICAL_FEATURES
    clamps: Mapping[str, Clamp] = field(default_factory=TREND_CLAMPS.copy)
    layout: PartitionLayout = PartitionLayout()

    @property
    def features(self) -> list[str]:
        """The names of the numeric and categorical feature columns."""
        return [*self.amounts, *self.categories]

    def fit(self, sales: DataFrame) -> EnsembleModel:
        """Encode the sales once and fit the members concurrently."""
        return self.fit_subsets(sales, [self.features])[0]

    def fit_subsets(
        self, sales: DataFrame, subsets: Sequence[Sequence[str]]
    ) -> list[EnsembleModel]:
        """Fit one model per feature subset, sharing the encoding and, for packed rows, each pass over the data."""
        encoder = FeatureEncoder.fit(sales, self.amounts, self.categories, self.clamps)
        subset_encoders = [encoder.only(features) for features in subsets]
        is_large = encoder.fit_rows > self.layout.packed_above
        packed_members = {
            name: member
            for name, member in self.members.items()
            if is_large and can_pack(member)
        }
        spark_members = {
            name: member
            for name, member in self.members.items()
            if name not in packed_members
        }
        packed_models = self._fit_packed(
            packed_members, encoder, subset_encoders, sales
        )
        spark_models = run_concurrently(
            sales.sparkSession,
            *[
                partial(self._fit_laid_out, spark_members, enc, sales)
                for enc in subset_encoders
            ],
        )
        return [
            self._blended(enc, trees | models)
            for enc, trees, models in zip(subset_encoders, packed_models, spark_models)
        ]

    def settings(self) -> dict[str, Any]:
        """Return the features and hyperparameters for the run metadata."""
        member_params = {
            name: {
                param.name: member.getOrDefault(param)
                for param in member.params
                if member.isSet(param)
            }
            for name, member in self.members.items()
        }
        return {
            "features": self.features,
            "clamps": {
                name: asdict(self.clamps.get(name, Clamp())) for name in self.amounts
            },
            "layout": asdict(self.layout),
            "members": member_params,
            "weights": self.weights,
        }

    def _blended(
        self, encoder: FeatureEncoder, models: Mapping[str, RegressionModel]
    ) -> EnsembleModel:
        fitted_members = {
            name: models[name].setPredictionCol(f"{name}_pred") for name in self.members
        }
        weights = self.weights or dict.fromkeys(self.members, 1.0)
        normalized_weights = {
            f"{name}_pred": weights[name] / sum(weights.values())
            for name in self.members
        }
        return EnsembleModel(
            encoder,
            fitted_members,
            LinearModel(0.0, normalized_weights, encoder.fit_rows),
        )

    def _fit_packed(
        self,
        members: Mapping[str, Regressor],
        encoder: FeatureEncoder,
        subset_encoders: Sequence[FeatureEncoder],
        sales: DataFrame,
    ) -> list[dict[str, RegressionModel]]:
        if not members:
            return [{} for _ in subset_encoders]
        subsets = [
            list(map(encoder.features.index, enc.features))
            for enc in subset_encoders
            for _ in members
        ]
        estimators = list(members.values()) * len(subset_encoders)
        models = iter(
            fit_packed(
                estimators,
                encoder.as_arrays(sales),
                len(encoder.features),
                encoder.fit_rows,
                subsets,
            )
        )
        return [{name: next(models) for name in members} for _ in subset_encoders]

    def _fit_laid_out(
        self,
        members: Mapping[str, Regressor],
        encoder: FeatureEncoder,
        sales: DataFrame,
    ) -> dict[str, RegressionModel]:
        if not members:
            return {}
        train_df = self.layout.apply(
            encoder.transform(sales).select("row_id", "label", "features"),
            encoder.fit_rows,
        )
        fit_tasks = [
            partial(member.fit, train_df, {member.predictionCol: f"{name}_pred"})
            for name, member in members.items()
        ]
        return dict(zip(members, run_concurrently(sales.sparkSession, *fit_tasks)))


@dataclass(frozen=True)
class Stacking:
    """Fits the blend weights by least squares on the members' out-of-fold predictions.

    With in-sample predictions, the member that overfits most would score best and receive all the weight.
    """

    base: Voting
    folds: int = 3

    def fit(self, sales: DataFrame) -> EnsembleModel:
        """Fit the members on all sales while concurrently fitting the blend on out-of-fold predictions."""
        model, blend = run_concurrently(
            sales.sparkSession,
            partial(self.base.fit, sales),
            partial(self._fit_blend, sales),
        )
        return replace(model, blend=blend)

    def settings(self) -> dict[str, Any]:
        """Return the features and hyperparameters for the run metadata."""
        return self.base.settings() | {"folds": self.folds}

    def _fit_blend(self, sales: DataFrame) -> LinearModel:
        fold = random_fold("row_id", self.folds, MODEL_SEED).alias("fold")
        folds_df = sales.select("row_id", "label", *self.base.features, fold)
        out_of_fold_df = run_trials(
            self.base, folds_df, "fold", Trial.leaving_out_each(self.folds)
        ).predictions
        prediction_cols = [f"{name}_pred" for name in self.base.members]
        # Materialize the predictions first, or the filter would evaluate the members a second time.
        scored_df = stage(
            out_of_fold_df.select("label", *prediction_cols, "prediction")
        ).frame
        return LeastSquares(prediction_cols).fit(scored_df.dropna(subset="prediction"))
