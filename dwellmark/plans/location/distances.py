"""Distance features for key price drivers: business districts, the river and each district's top-priced complex."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.geo import haversine_km, is_valid_point
from dwellmark.functions.sales import district
from dwellmark.operators.courses import PolylineGrid
from dwellmark.operators.joins import attach
from dwellmark.operators.proximity import PlaceGrid
from dwellmark.plans.location.geocoding import (
    located_sales,
    measure_sites,
    join_sales_to_sites,
)
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_table
from dwellmark.staging import stage

LANDMARKS = ("business_east", "business_west", "river")


def landmark_distances(
    spark: SparkSession, data_dir: str, names: Sequence[str] = LANDMARKS
) -> DataFrame:
    """Compute each backfilled sale's distance to the nearest point of each landmark, with no radius limit."""
    points = read_table(spark, data_dir, "landmarks")
    build_grid = partial(
        PlaceGrid.build,
        {name: points.where(F.col("landmark") == name) for name in names},
    )
    return join_sales_to_sites(
        spark, data_dir, measure_sites(spark, data_dir, build_grid, radii_km={})
    ).drop("name")


def river_course_distance(
    spark: SparkSession, data_dir: str, name: str = "river"
) -> DataFrame:
    """Compute each backfilled sale's distance to the river polyline, including the segments between vertices."""
    points = read_table(spark, data_dir, "landmarks").where(F.col("landmark") == name)
    build_grid = partial(PolylineGrid.through, {name: points}, "point_id")
    return join_sales_to_sites(
        spark, data_dir, measure_sites(spark, data_dir, build_grid, radii_km={})
    ).drop("name")


def leader_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each backfilled sale's distance to its district's top-priced complex, the local price benchmark."""
    geocoded = located_sales(spark, data_dir).withColumn("district", district())
    sales = stage(
        geocoded.select(*SALE_KEY_COLUMNS, "district", "name", "target", "lon", "lat")
    ).frame
    distance = F.when(
        is_valid_point(), haversine_km("lon", "lat", "leader_lon", "leader_lat")
    )
    with_leader = attach(
        sales.drop("name", "target"), top_complex_by_district(sales), ["district"]
    )
    return with_leader.select(
        *SALE_KEY_COLUMNS, "district", "leader_name", distance.alias("leader_km")
    )


def top_complex_by_district(sales: DataFrame) -> DataFrame:
    """Return the complex with the highest mean training price in each district.

    Ties are broken by name, ascending. Coordinates come from the complex's qualifying sale with the lowest ``row_id``.
    """
    candidates = sales.where("is_test = 0 AND name <> '' AND target > 0").where(
        is_valid_point()
    )
    complexes = candidates.groupBy("district", "name").agg(
        F.expr("sum(target) / count(*) AS mean_price"),
        F.expr("min_by(lon, row_id) AS leader_lon"),
        F.expr("min_by(lat, row_id) AS leader_lat"),
    )
    leader_expr = "min_by(struct(name AS leader_name, leader_lon, leader_lat), struct(-mean_price, name)) AS leader"
    return (
        complexes.groupBy("district")
        .agg(F.expr(leader_expr))
        .select("district", "leader.*")
    )
