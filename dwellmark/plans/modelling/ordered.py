"""Price models using ordered target encoding of complex, builder and location to avoid target leakage."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.numbers import rmse
from dwellmark.functions.sales import neighbourhood
from dwellmark.models.boosting import BoostedModel, Boosting
from dwellmark.models.inputs import (
    VALIDATION_FROM,
    split_by_time,
    with_label,
    with_tree_features,
)
from dwellmark.models.nested_statistics import HierarchicalSmoothing
from dwellmark.models.shapley import ShapleyContributions
from dwellmark.models.target_statistics import TargetStatistics
from dwellmark.plans.location.names import with_canonical_names
from dwellmark.plans.modelling.final import whole_price
from dwellmark.sources import files
from dwellmark.sources.csv import write_sorted_csv
from dwellmark.sources.outputs import latest_complete, mark_complete, run_folder
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales, split_train_test
from dwellmark.staging import resolve_output_dir, stage

CATEGORICAL_FEATURES = ("name", "builder", "district", "neighbourhood")
LOCATION_HIERARCHY = ("district", "neighbourhood", "name")
NUMERIC_FEATURES = ("area", "contract_ym", "floor", "households", "parking", "age")
FEATURES = (*NUMERIC_FEATURES, *[f"{name}_mean" for name in CATEGORICAL_FEATURES])
# First month of the early stopping evaluation set, which ends where the validation year begins.
EARLY_STOPPING_FROM = 202201


@dataclass(frozen=True)
class OrderedModel:
    """Boosted trees and the target encoding statistics they were trained with."""

    statistics: TargetStatistics
    trees: BoostedModel

    def encode(self, sales: DataFrame) -> DataFrame:
        """Add the model features to raw sales."""
        return self.statistics.transform(_with_model_features(sales))

    def transform(self, sales: DataFrame) -> DataFrame:
        """Add the model features and the log-scale ``prediction`` to raw sales."""
        return self.trees.transform(self.encode(sales))

    def revised(self, sales: DataFrame, start_month: int) -> OrderedModel:
        """Return a model with the same trees and statistics recomputed from raw sales for ``start_month`` onwards."""
        return OrderedModel(
            self.statistics.revised(
                with_label(_with_model_features(sales)), start_month
            ),
            self.trees,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save all artifacts needed for scoring to ``model_dir``."""
        self.statistics.save(model_dir)
        self.trees.save(spark, model_dir)
        mark_complete(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> OrderedModel:
        """Load a saved model."""
        return cls(
            TargetStatistics.load(spark, model_dir), BoostedModel.load(spark, model_dir)
        )


def ordered_target_encoding(
    spark: SparkSession, data_dir: str, prior_weight: float = 1.0
) -> DataFrame:
    """Target-encode complex name, builder, district and neighbourhood with their mean log price in earlier months.

    Means are smoothed towards ``prior``, the mean of all earlier training sales; ``prior_weight`` is the pseudocount.
    """
    sales = _with_model_features(read_sales(spark, data_dir)).select(
        *SALE_KEY_COLUMNS, "contract_ym", "area", "target", *CATEGORICAL_FEATURES
    )
    statistics = TargetStatistics.fit(
        with_label(sales), CATEGORICAL_FEATURES, "contract_ym", prior_weight
    )
    return statistics.transform(sales).drop(
        "contract_ym", "area", "target", *CATEGORICAL_FEATURES
    )


def nested_target_encoding(
    spark: SparkSession,
    data_dir: str,
    nesting: HierarchicalSmoothing = HierarchicalSmoothing(),
    merge_names: bool = False,
) -> DataFrame:
    """Target-encode district, neighbourhood and complex with their premium over the market in earlier months.

    Encodings use log price per square metre. A complex is identified by its name within a neighbourhood, and is shrunk
    towards that neighbourhood when it has few past sales. ``estimate`` is the log price implied by the encoding and
    the sale's area, without a model. With ``merge_names``, spelling variants of a complex name share one sales history.
    """
    source_sales = (
        with_canonical_names(read_sales(spark, data_dir))
        if merge_names
        else read_sales(spark, data_dir)
    )
    sales = _with_model_features(source_sales).select(
        *SALE_KEY_COLUMNS, "contract_ym", "area", "target", *LOCATION_HIERARCHY
    )
    unit_prices = with_label(sales).withColumn("label", F.col("label") - F.log("area"))
    encoded = nesting.fit(unit_prices, LOCATION_HIERARCHY, "contract_ym").transform(
        sales
    )
    estimate = F.expr("market + name_premium + ln(area)")
    return encoded.withColumn("estimate", estimate).drop(
        "contract_ym", "area", "target", *LOCATION_HIERARCHY
    )


def early_stopped_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train boosted trees with early stopping on leakage-free target encodings and unimputed numeric features.

    Trees are trained on sales before 2022, with the first half of 2022 used for early stopping. The following year is
    held out for validation and affects neither the model nor the encodings. The best round's model is saved, and its
    test price predictions are written as CSV in row order.
    """
    run_dir = run_folder(spark, out_dir, "early_stopped_boosting")
    sales = _with_model_features(read_sales(spark, data_dir)).select(
        *SALE_KEY_COLUMNS, "target", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )
    statistics = TargetStatistics.fit(
        split_by_time(with_label(sales))[0], CATEGORICAL_FEATURES, "contract_ym"
    )
    encoded = stage(
        statistics.transform(sales).select(*SALE_KEY_COLUMNS, "target", *FEATURES)
    )
    train, test = split_train_test(encoded.frame).values()
    train_and_eval, valid = split_by_time(with_label(train))
    trees = boosting.fit(*split_by_time(train_and_eval, EARLY_STOPPING_FROM), FEATURES)

    rounds = {"best_round": len(trees.trees), "rounds_run": len(trees.watched_rmse)}
    predictions = trees.transform(
        valid.unionByName(test, allowMissingColumns=True)
    ).selectExpr(
        "if(is_test = 1, 'test', 'validation') AS split",
        "row_id",
        "label",
        "name_mean",
        "prediction",
    )
    staged_predictions = stage(predictions, valid_rmse=rmse("label", "prediction"))
    prices = staged_predictions.frame.where("split = 'test'").select(
        "row_id", whole_price().alias("target")
    )
    write_prices = partial(
        write_sorted_csv, prices, f"{run_dir}/predictions", "row_id", prices.columns
    )
    run_concurrently(
        spark,
        write_prices,
        partial(OrderedModel(statistics, trees).save, spark, f"{run_dir}/model"),
    )
    run_config = {
        "features": FEATURES,
        "watched_from": EARLY_STOPPING_FROM,
        "validation_from": VALIDATION_FROM,
    }
    scores = {"watched_rmse": trees.watched_rmse, **staged_predictions.metrics}
    files.write_record(
        spark, f"{run_dir}/run.json", run_config | asdict(boosting) | rounds | scores
    )
    return staged_predictions.frame.withColumns(
        {name: F.lit(count) for name, count in rounds.items()}
    )


def boosting_explanations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    compared_from: int = VALIDATION_FROM,
) -> DataFrame:
    """Explain the early-stopped model's test predictions with exact Shapley values, using recent sales as background.

    ``base`` is the mean prediction for all usable sales from month ``compared_from`` onwards; adding the feature
    effects gives the sale's prediction. ``importance.json`` records each feature's mean absolute effect. Without
    ``model_dir``, the latest model in ``out_dir`` is used, and one is trained first if none exists.
    """
    run_dir = run_folder(spark, out_dir, "boosting_explanations")
    model = OrderedModel.load(
        spark, model_dir or latest_ordered_model(spark, data_dir, out_dir or run_dir)
    )
    sales = read_sales(spark, data_dir).where(
        F.expr("is_test = 1") | (F.col("contract_ym") >= compared_from)
    )
    train, test = split_train_test(
        stage(model.encode(sales).select(*SALE_KEY_COLUMNS, "target", *FEATURES)).frame
    ).values()
    explainer = ShapleyContributions.fit(model.trees, with_label(train), FEATURES)
    explanations = explainer.transform(model.trees.transform(test)).drop(
        "is_test", "target", *FEATURES
    )
    staged_explanations = stage(
        explanations, **{name: F.avg(F.abs(f"{name}_effect")) for name in FEATURES}
    )
    files.write_record(spark, f"{run_dir}/importance.json", staged_explanations.metrics)
    return staged_explanations.frame


def latest_ordered_model(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Return the directory of the latest complete :func:`early_stopped_boosting` model, training one if needed."""
    model_glob = (
        f"{resolve_output_dir(spark, out_dir, 'early_stopped_boosting')}/run-*/model"
    )
    if not latest_complete(spark, model_glob):
        early_stopped_boosting(spark, data_dir, out_dir)
    return latest_complete(spark, model_glob)


def _with_model_features(sales: DataFrame) -> DataFrame:
    return with_tree_features(sales).withColumn("neighbourhood", neighbourhood())
