"""Fuzzy matching of sale addresses to the gazetteer, tolerating typos and whitespace or Unicode differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.addresses import (
    ADDRESS_PARTS,
    extract_address_numbers,
    compose_address,
)
from dwellmark.functions.geo import haversine_km, is_valid_point
from dwellmark.functions.text import normalize_text
from dwellmark.operators.joins import attach
from dwellmark.operators.similarity import edit_distance_join
from dwellmark.plans.location.gazetteer import with_gazetteer_coordinates
from dwellmark.sources import files
from dwellmark.sources.outputs import run_folder
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales, read_table
from dwellmark.staging import stage

LOCATING_KINDS = ("exact", "tidied", "similar")
MATCH_KINDS = (*LOCATING_KINDS, "unmatched")


def match_addresses(
    addresses: DataFrame, gazetteer: DataFrame, limit: int = 1
) -> DataFrame:
    """Return the best gazetteer match for each distinct ``address``.

    An entry with valid coordinates matches if the normalized addresses have the same numbers and are within ``limit``
    edits. Candidates are ranked by edit distance, then exact equality, then lowest ID.

    Each row has the best entry's ``entry_id``, ``edits``, ``lon`` and ``lat``, plus ``match_count`` and ``kind``:
    ``exact`` (identical), ``tidied`` (identical after normalization), ``similar`` or ``unmatched``.
    """
    grouped_entries = gazetteer.where(is_valid_point()).groupBy("address")
    per_address = grouped_entries.agg(
        F.expr("min(struct(entry_id, lon, lat)) AS entry"),
        F.expr("count(*) AS entries"),
    )
    queries, lookup = run_concurrently(
        addresses.sparkSession,
        lambda: stage(
            addresses.select("address")
            .distinct()
            .withColumn("form", normalize_text("address"))
        ),
        lambda: stage(per_address.withColumn("form", normalize_text("address"))),
    )
    join_inputs = [
        table.frame.select("form", extract_address_numbers("form").alias("numbers"))
        for table in (queries, lookup)
    ]
    pairs = edit_distance_join(*join_inputs, "form", limit, by=["numbers"])

    entry_aggs = F.min("entry").alias("entry"), F.sum("entries").alias("entries")
    per_form = lookup.frame.groupBy(F.expr("form AS match")).agg(*entry_aggs)
    match_aggs = F.expr("min(struct(edits, entry)) AS best"), F.expr(
        "sum(entries) AS match_count"
    )
    best_matches = attach(pairs, per_form, ["match"]).groupBy("form").agg(*match_aggs)
    with_exact_match = attach(
        queries.frame,
        lookup.select("address", F.expr("entry AS same")),
        ["address"],
        weight=F.lit(1),
    )
    kind_expr = """
        CASE WHEN same IS NOT NULL THEN 'exact'
             WHEN best.edits = 0 THEN 'tidied'
             WHEN best.edits > 0 THEN 'similar'
             ELSE 'unmatched' END AS kind"""
    matched = attach(with_exact_match, best_matches, ["form"]).selectExpr(
        "*", "coalesce(same, best.entry) AS entry"
    )
    match_columns = (
        "entry.entry_id",
        "best.edits",
        "entry.lon",
        "entry.lat",
        "coalesce(match_count, 0) AS match_count",
    )
    return matched.selectExpr("address", kind_expr, *match_columns)


def with_matched_coordinates(
    sales: DataFrame, gazetteer: DataFrame, limit: int = 1, agree_km: float = 1.0
) -> DataFrame:
    """Add ``kind``, ``matched_by``, ``listed_lon`` and ``listed_lat`` by exact matching, with a fuzzy fallback.

    Where :func:`with_gazetteer_coordinates` finds nothing, the lot or road match with fewer edits is used, preferring
    the lot on ties. A single edit can also produce a neighbouring address, so a ``similar`` match must be within
    ``agree_km`` of the other variant's match or, if there is none, be the only candidate. Otherwise it is marked
    ``ambiguous`` and gets null coordinates.
    """
    addresses = stage(
        sales.groupBy(*ADDRESS_PARTS).agg(F.count("*").alias("_sales"))
    ).frame
    enriched = stage(with_gazetteer_coordinates(addresses, gazetteer)).frame
    unmatched = enriched.where("matched_by IS NULL").select(*addresses.columns)
    fuzzy_matches = _closest_entries(unmatched, gazetteer, limit, agree_km)
    fuzzy_results = attach(
        unmatched, fuzzy_matches, ADDRESS_PARTS, null_safe=True, weight=F.lit(1)
    ).fillna({"kind": "unmatched"})
    results = fuzzy_results.unionByName(
        enriched.where("matched_by IS NOT NULL").withColumn("kind", F.lit("exact"))
    )
    return attach(sales, results, ADDRESS_PARTS, null_safe=True, weight="_sales").drop(
        "_sales"
    )


def address_similarity_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int = 1
) -> DataFrame:
    """Match lot and road addresses to the gazetteer, tolerating typos and whitespace or Unicode differences.

    Lot and street numbers must match exactly, since one wrong digit identifies a different building. ``recovered.json``
    records the number of exact, normalized and fuzzy matches, and of unmatched addresses.
    """
    variants = F.explode(
        F.array(compose_address("region", "lot"), compose_address("region", "road"))
    )
    addresses = (
        read_sales(spark, data_dir)
        .select(*ADDRESS_PARTS)
        .distinct()
        .select(variants.alias("address"))
    )
    matches = match_addresses(
        addresses.dropna(), read_table(spark, data_dir, "gazetteer"), limit
    )
    staged = stage(
        matches, **{kind: F.count_if(F.col("kind") == kind) for kind in MATCH_KINDS}
    )
    folder = run_folder(spark, out_dir, "address_similarity_match")
    files.write_record(spark, f"{folder}/recovered.json", staged.metrics)
    return staged.frame


def similar_address_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = 1,
    agree_km: float = 1.0,
) -> DataFrame:
    """Backfill coordinates from the gazetteer for sales with null ``lon``, using exact and fuzzy address matching.

    Unresolved sales keep null coordinates. Sales with valid reported coordinates serve as ground truth: for each match
    kind, ``accuracy.json`` counts the sales filled, those checked, and those matched to within ``agree_km``.
    """
    sales = read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, *ADDRESS_PARTS, "lon", "lat"
    )
    matched = with_matched_coordinates(
        sales, read_table(spark, data_dir, "gazetteer"), limit, agree_km
    ).drop(*ADDRESS_PARTS)
    is_accurate = is_valid_point() & (
        haversine_km("listed_lon", "listed_lat", "lon", "lat") <= agree_km
    )
    conditions = {
        "filled": F.isnull("lon"),
        "checked": is_valid_point(),
        "right": is_accurate,
    }
    counts = {
        f"{kind}_{name}": F.count_if((F.col("kind") == kind) & condition)
        for kind in LOCATING_KINDS
        for name, condition in conditions.items()
    }
    staged = stage(matched, **counts)
    folder = run_folder(spark, out_dir, "similar_address_backfill")
    files.write_record(spark, f"{folder}/accuracy.json", staged.metrics)
    missing_coordinates = staged.frame.where(F.isnull("lon"))
    return missing_coordinates.selectExpr(
        *SALE_KEY_COLUMNS,
        "kind",
        "matched_by",
        "listed_lon AS lon",
        "listed_lat AS lat",
    )


def _closest_entries(
    addresses: DataFrame, gazetteer: DataFrame, limit: int, agree_km: float
) -> DataFrame:
    """Return the :func:`with_matched_coordinates` columns for each distinct address with a lot or road match."""
    variants = [
        F.struct(
            F.lit(part).alias("by"), compose_address("region", part).alias("address")
        )
        for part in ("lot", "road")
    ]
    queries = addresses.select(*ADDRESS_PARTS, F.inline(F.array(*variants))).where(
        "address IS NOT NULL"
    )
    matches = match_addresses(queries, gazetteer, limit).where("kind <> 'unmatched'")
    candidate = F.struct("edits", "by", "kind", "lon", "lat", "match_count")
    candidates = attach(queries, matches, ["address"], "inner")
    candidate_pairs = candidates.groupBy(*ADDRESS_PARTS).agg(
        F.min(candidate).alias("best"), F.max(candidate).alias("other")
    )
    within_tolerance = (
        haversine_km("best.lon", "best.lat", "other.lon", "other.lat") <= agree_km
    )
    is_unambiguous = F.when(
        F.expr("best.by = other.by"), F.expr("best.match_count = 1")
    ).otherwise(within_tolerance)
    validated = candidate_pairs.withColumn(
        "sure", F.when(F.expr("best.edits = 0") | is_unambiguous, F.col("best"))
    )
    coordinates = "sure.lon AS listed_lon", "sure.lat AS listed_lat"
    return validated.selectExpr(
        *ADDRESS_PARTS,
        "nvl(sure.kind, 'ambiguous') AS kind",
        "sure.by AS matched_by",
        *coordinates,
    )
