"""Feature ablations that train the same gradient-boosted trees on different feature sets."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.columns import text_columns
from dwellmark.functions.numbers import rmse, weighted_sum
from dwellmark.models.ensemble import EnsembleModel, Voting, boosted_trees
from dwellmark.models.inputs import (
    TREE_NUMERIC_FEATURES,
    split_by_time,
    with_label,
    with_tree_features,
)
from dwellmark.plans.features.market import RATE_FEATURES
from dwellmark.plans.features.table import assemble_features
from dwellmark.plans.location.geocoding import located_training_sales
from dwellmark.plans.location.transport import MEASURES, SCORE_WEIGHTS
from dwellmark.sources.tables import create_ranked_table
from dwellmark.staging import stage

LOCATION_SETS = {"none": (), "district": ("district",), "coordinates": ("lon", "lat")}
ENRICHMENT_SETS = {
    "none": ("district",),
    "transport_measures": ("district", *MEASURES),
    "transit_score": ("district", "transit_score"),
    "market": ("district", "population", "sex_ratio", *RATE_FEATURES),
    "brand": ("district", "brand_tier", "has_homepage", "name_length"),
}


def location_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coordinates and district as location features, using only sales with coordinates."""
    input_columns = "row_id", "target", "area", "contract_ym", "floor", "built_year"
    geocoded_sales = located_training_sales(spark, data_dir, input_columns).dropna(
        subset=["lon", "lat"]
    )
    return compare_feature_sets(
        with_tree_features(with_label(geocoded_sales)), LOCATION_SETS
    )


def enrichment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each enrichment's effect on validation RMSE to decide which data feeds are worth maintaining.

    Also shows whether the single transit score can replace the eight transport measures.
    """
    features = assemble_features(spark, data_dir).withColumn(
        "transit_score", weighted_sum(SCORE_WEIGHTS)
    )
    return compare_feature_sets(with_label(features), ENRICHMENT_SETS)


def compare_feature_sets(
    sales: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank feature sets by validation RMSE when added to the base features (area, month, floor and age)."""
    subsets = [(*TREE_NUMERIC_FEATURES, *columns) for columns in feature_sets.values()]
    features = list(dict.fromkeys(itertools.chain(TREE_NUMERIC_FEATURES, *subsets)))
    train, valid = split_by_time(
        stage(sales.select("row_id", "label", *features)).frame
    )
    categorical_features = text_columns(train.select(*features))
    numeric_features = [
        column for column in features if column not in categorical_features
    ]
    models = Voting(
        {"boosted": boosted_trees()},
        amounts=numeric_features,
        categories=categorical_features,
    ).fit_subsets(train, subsets)
    staged_valid = stage(valid).frame

    def evaluate_model(name: str, model: EnsembleModel) -> tuple[str, int, int, float]:
        valid_rows, valid_rmse = (
            model.transform(staged_valid)
            .agg(F.count("*"), rmse("label", "prediction"))
            .first()
        )
        return name, model.encoder.fit_rows, valid_rows, valid_rmse

    rows = run_concurrently(
        sales.sparkSession,
        *[
            partial(evaluate_model, *named_model)
            for named_model in zip(feature_sets, models)
        ],
    )
    schema = {
        "feature_set": "string",
        "fit_rows": "bigint",
        "valid_rows": "bigint",
        "valid_rmse": "double",
    }
    return create_ranked_table(
        sales.sparkSession, rows, schema, "set_rank", by="valid_rmse"
    )
