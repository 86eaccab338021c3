"""Streaming jobs that append one output row per incoming sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.columns import sql_literal
from dwellmark.functions.sales import brand_tier, row_features
from dwellmark.models.inputs import prediction_to_price, with_linear_features
from dwellmark.models.linear import LinearModel
from dwellmark.operators.validation import (
    DEFAULT_AS_OF_MONTH,
    rule_violations,
    with_rule_violations,
)
from dwellmark.plans.features.market import RATE_FEATURES, with_market_features
from dwellmark.plans.location.transport import MEASURES, RADII_KM, stop_grid
from dwellmark.plans.modelling.linear import KEY_FEATURE_REGRESSION, usable_sales
from dwellmark.sources.outputs import build_once
from dwellmark.sources.tables import read_table
from dwellmark.staging import resolve_output_dir
from dwellmark.streaming.io import append_batches, append_stream, read_stream


def stream_deal_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming sales with date, brand, population and mortgage-rate features, exactly as the batch jobs do."""
    sales_df = read_stream(spark, data_dir, "deals_train").withColumns(
        row_features() | {"brand_tier": brand_tier()}
    )
    enriched_df = with_market_features(sales_df, data_dir).select(
        "row_id",
        "contract_date",
        "district",
        "age",
        "brand_tier",
        "population",
        "sex_ratio",
        *RATE_FEATURES,
    )
    return append_stream(
        enriched_df, resolve_output_dir(spark, out_dir, "stream_deal_features")
    )


def stream_transport_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute subway and bus access features for incoming sales. The stop grid is built once for all micro-batches."""
    grid = stop_grid(spark, data_dir)
    points_df = read_stream(spark, data_dir, "deals_train").select(
        "row_id", "lon", "lat"
    )
    job_dir = resolve_output_dir(spark, out_dir, "stream_transport_features")
    return append_batches(
        points_df,
        lambda batch_df: grid.enrich(batch_df, RADII_KM),
        {"row_id": "bigint"} | MEASURES,
        job_dir,
    )


def stream_validation_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_month: int = DEFAULT_AS_OF_MONTH,
) -> DataFrame:
    """Validate incoming sales and write them as ``clean`` or, with their rule violations, as ``quarantined``.

    Both outcomes are partitions of one sink, so a micro-batch commits to them atomically. Returns the number of stored
    sales per violated rule and per outcome.
    """
    population_df = read_table(spark, data_dir, "district_population")
    validated_df = with_rule_violations(
        read_stream(spark, data_dir, "deals_train", spread=True),
        population_df,
        as_of_month,
    )
    routed_df = validated_df.withColumn(
        "outcome", F.expr("if(size(broken_rules) = 0, 'clean', 'quarantined')")
    )
    output_df = append_stream(
        routed_df,
        resolve_output_dir(spark, out_dir, "stream_validation_counts"),
        partition_by=["outcome"],
    )
    predicates = {
        rule: f"array_contains(broken_rules, {sql_literal(rule)})"
        for rule in rule_violations(as_of_month)
    }
    predicates |= {
        outcome: f"outcome = {sql_literal(outcome)}"
        for outcome in ("quarantined", "clean")
    }
    counts_df = output_df.selectExpr(
        *[f"count_if({predicate}) AS {name}" for name, predicate in predicates.items()]
    )
    return counts_df.unpivot([], list(predicates), "outcome", "sale_count")


def stream_price_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming test sales with a saved linear model. The price is null if area or build year is unusable.

    The model is fitted on first use only, so predictions stay consistent across restarts.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream_price_scoring")

    def train_model(path: str) -> None:
        KEY_FEATURE_REGRESSION.fit(usable_sales(spark, data_dir)).save(spark, path)

    model = LinearModel.load(spark, build_once(spark, f"{job_dir}/model", train_model))
    sales_df = with_linear_features(read_stream(spark, data_dir, "deals_test"))
    return append_stream(
        sales_df.select(
            "row_id", prediction_to_price(model.output()).alias("predicted_price")
        ),
        job_dir,
    )
