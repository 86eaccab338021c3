"""Subway and bus access features: distance to the nearest stop and stop counts within walking distance."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.numbers import weighted_sum
from dwellmark.operators.geocoding import locate_sites, with_site_key
from dwellmark.operators.groups import group_modes, inconsistent_groups
from dwellmark.operators.joins import attach
from dwellmark.operators.proximity import PlaceGrid
from dwellmark.operators.reconcile import require_equal
from dwellmark.plans.location.geocoding import (
    measure_sites,
    recorded_service,
    join_sales_to_sites,
)
from dwellmark.sources.csv import write_train_and_test_csv
from dwellmark.sources.outputs import run_folder, write_table
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales, read_table, split_train_test
from dwellmark.staging import stage

STOP_TABLES = {"subway": "subway_stations", "bus": "bus_stops"}
# Walking radii for stop counts, keyed by column suffix.
RADII_KM = {"1km": 1.0, "500m": 0.5, "300m": 0.3}
MEASURES = {
    f"{mode}_{measure}": "double" if measure == "km" else "bigint"
    for mode in STOP_TABLES
    for measure in ("km", *RADII_KM)
}
SCORE_WEIGHTS = {
    "subway_km": -1.0,
    "subway_1km": 0.25,
    "subway_500m": 0.5,
    "subway_300m": 1.0,
    "bus_km": -1.0,
    "bus_1km": 0.01,
    "bus_500m": 0.02,
    "bus_300m": 0.04,
}


def stop_grid(spark: SparkSession, data_dir: str) -> PlaceGrid:
    """Build a spatial grid index of subway stations and bus stops."""
    return PlaceGrid.build(
        {
            mode: read_table(spark, data_dir, table)
            for mode, table in STOP_TABLES.items()
        }
    )


def measure_transport(sales: DataFrame, stops: PlaceGrid) -> DataFrame:
    """Return each sale's key and name with the eight transport features, computed from its ``lon`` and ``lat``."""
    return stops.enrich(
        sales.select(*SALE_KEY_COLUMNS, "name", "lon", "lat"), RADII_KM
    ).drop("lon", "lat")


def profile_by_name(features: DataFrame) -> DataFrame:
    """Return the mode of each transport feature per non-empty name, weighting rows by ``sale_count``."""
    return group_modes(
        features.where("name <> ''"), ["name"], list(MEASURES), weight="sale_count"
    )


def transport_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute transport features from each sale's reported coordinates, and write train and test as CSV.

    Sales without valid coordinates are kept with null features. The job fails if input and output row counts differ.
    """
    sales = read_sales(spark, data_dir)
    inputs = split_train_test(sales)
    folder = run_folder(spark, out_dir, "transport_features")
    features = write_table(
        measure_transport(sales, stop_grid(spark, data_dir)), f"{folder}/table"
    )
    write = partial(write_train_and_test_csv, features, folder)
    output_counts, *input_counts = run_concurrently(
        spark, write, *[table.count for table in inputs.values()]
    )
    require_equal(
        "Rows of transport features", dict(zip(inputs, input_counts)), output_counts
    )
    return features


def geocoded_transport_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transport features after backfilling coordinates, so that nearly all sales are covered."""
    return join_sales_to_sites(spark, data_dir, transport_by_site(spark, data_dir))


def transport_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight transport features for each ``site`` kept by the backfill."""
    return measure_sites(spark, data_dir, partial(stop_grid, spark, data_dir), RADII_KM)


def transport_profile_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transport features to one row per complex name, to impute them for sales without coordinates.

    Sales are scanned once and counted by name and site; geocoding and feature computation use that much smaller table.
    """
    geocode_sites = partial(
        locate_sites,
        with_site_key(read_sales(spark, data_dir)),
        recorded_service(spark, data_dir),
        ["name"],
    )
    sites, stops = run_concurrently(
        spark, geocode_sites, partial(stop_grid, spark, data_dir)
    )
    return profile_by_name(stops.enrich(sites, RADII_KM))


def transport_name_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List names that are unreliable join keys because their transport features conflict or are missing.

    The transport rows for those names are written for review.
    """
    features = stage(
        geocoded_transport_features(spark, data_dir).where("name <> ''")
    ).frame
    unit_weighted = features.withColumn("sale_count", F.lit(1))
    conflicts = stage(
        inconsistent_groups(
            unit_weighted, ["name"], list(MEASURES), weight="sale_count"
        )
    )
    for_review = attach(features, conflicts.select("name"), ["name"], how="left_semi")
    for_review.write.parquet(run_folder(spark, out_dir, "transport_name_conflicts"))
    return conflicts.frame


def transit_score(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Combine the eight highly correlated transport features into one weighted access score per sale."""
    return geocoded_transport_features(spark, data_dir).select(
        *SALE_KEY_COLUMNS, weighted_sum(weights).alias("score")
    )
