"""Backfill and validate sale coordinates against the gazetteer, without calling the address service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.addresses import (
    ADDRESS_PARTS,
    compose_address,
    remove_neighbourhood,
)
from dwellmark.functions.geo import haversine_km, is_valid_point
from dwellmark.operators.joins import attach, first_match
from dwellmark.sources.outputs import run_folder, write_table
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales, read_table


def with_gazetteer_coordinates(sales: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``listed_lon`` and ``listed_lat`` from the first of four address variants found in the gazetteer.

    Full addresses are tried before relaxed ones, and within each, lot before road; ``matched_by`` records the matching
    variant. Only entries with valid coordinates are used, deduplicated by address on the lowest ``entry_id``.
    """
    lot_address = compose_address("region", "lot")
    road_address = compose_address("region", "road")
    variants = {
        "lot": lot_address,
        "road": road_address,
        "relaxed_lot": remove_neighbourhood(lot_address),
        "relaxed_road": remove_neighbourhood(road_address),
    }
    first_coordinates = [
        F.min_by(axis, "entry_id").alias(f"listed_{axis}") for axis in ("lon", "lat")
    ]
    lookup = (
        gazetteer.where(is_valid_point()).groupBy("address").agg(*first_coordinates)
    )
    matches = first_match(
        sales.select(*ADDRESS_PARTS).distinct(), variants, lookup, "address"
    )
    return attach(sales, matches, ADDRESS_PARTS, null_safe=True)


def gazetteer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill coordinates from the gazetteer for sales with null ``lon``, by full or relaxed lot or road address.

    Unmatched sales are kept with null coordinates.
    """
    missing_coordinates = read_sales(spark, data_dir).where(F.isnull("lon"))
    enriched = with_gazetteer_coordinates(
        missing_coordinates, read_table(spark, data_dir, "gazetteer")
    )
    return enriched.selectExpr(
        *SALE_KEY_COLUMNS, "matched_by", "listed_lon AS lon", "listed_lat AS lat"
    )


def location_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit_km: float = 1.0,
) -> DataFrame:
    """Flag addresses missing from the gazetteer, and coordinates that are invalid or inconsistent with it.

    Returns one row per sale and ``finding``: ``unknown_address``, ``invalid_point``, or ``misplaced_point`` (more than
    ``limit_km`` from the gazetteer coordinates). Flagged sales are written with all columns for review.
    """
    enriched = with_gazetteer_coordinates(
        read_sales(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )
    distance = F.when(
        is_valid_point(), haversine_km("listed_lon", "listed_lat", "lon", "lat")
    )
    checks = {
        "unknown_address": F.isnotnull(compose_address("region", "lot", "road"))
        & F.isnull("matched_by"),
        "invalid_point": F.isnotnull(F.coalesce("lon", "lat"))
        & ~is_valid_point().eqNullSafe(True),
        "misplaced_point": F.col("distance_km") > limit_km,
    }
    findings = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    audited = enriched.withColumn("distance_km", distance).withColumn(
        "findings", findings
    )
    for_review = write_table(
        audited.where("size(findings) > 0"),
        run_folder(spark, out_dir, "location_audit"),
    )
    return for_review.selectExpr(
        *SALE_KEY_COLUMNS,
        "explode(findings) AS finding",
        "listed_lon",
        "listed_lat",
        "distance_km",
    )
