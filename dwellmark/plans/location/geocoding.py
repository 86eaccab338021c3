"""Jobs that geocode sale addresses to backfill coordinates, which are missing for three quarters of sales."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.addresses import (
    ADDRESS_PARTS,
    compose_address,
    remove_neighbourhood,
)
from dwellmark.operators.geocoding import (
    ANY_MISS,
    AddressService,
    ReplayAddressService,
    geocode_with_fallbacks,
    backfill,
    classify_replies,
    fill_coordinates,
    locate_sites,
    pending_addresses,
    resolve_addresses,
    with_full_address,
    with_site_key,
    drop_failed_lookups,
)
from dwellmark.operators.joins import attach
from dwellmark.operators.profiling import joint_null_counts
from dwellmark.operators.proximity import PlaceGrid
from dwellmark.sources import files
from dwellmark.sources.csv import read_typed_csv, write_csv
from dwellmark.sources.geocoder import (
    SAVE_EVERY,
    CheckpointedLookupSession,
    resolve_resumably,
)
from dwellmark.sources.outputs import run_folder, write_routed
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales, read_table, create_small_table
from dwellmark.staging import MetricsObserver, resolve_output_dir

UNFILLED_SOURCES = ("failed", "no_address", "deferred")
BACKFILL_ROUTES = {
    "train": "source <> 'failed' AND is_test = 0",
    "test": "source <> 'failed' AND is_test = 1",
    "failed": "source = 'failed'",
    "no_address": "source = 'no_address'",
}


def recorded_service(
    spark: SparkSession, data_dir: str, count_replies: bool = False
) -> ReplayAddressService:
    """Return an address service that replays ``geocoder_replies``, the default when jobs get no live service."""
    return ReplayAddressService(
        read_table(spark, data_dir, "geocoder_replies"), count_replies
    )


def located_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backfilled train and test sales for downstream jobs, excluding failed lookups and writing no output."""
    return drop_failed_lookups(
        backfill(read_sales(spark, data_dir), recorded_service(spark, data_dir))
    )


def located_training_sales(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`located_sales`, but for training sales only.

    The join is partitioned according to row width, so pass ``columns`` if only a few are needed besides the location.
    """
    sales = read_table(spark, data_dir, "deals_train")
    if columns:
        sales = sales.select(*dict.fromkeys([*columns, *ADDRESS_PARTS, "lon", "lat"]))
    return drop_failed_lookups(backfill(sales, recorded_service(spark, data_dir)))


def measure_sites(
    spark: SparkSession,
    data_dir: str,
    lay_out: Callable[[], PlaceGrid],
    radii_km: Mapping[str, float],
) -> DataFrame:
    """Compute proximity features for each ``site`` kept by the backfill, building the grid while geocoding runs."""
    geocode_sites = partial(
        locate_sites,
        with_site_key(read_sales(spark, data_dir)),
        recorded_service(spark, data_dir),
    )
    sites, grid = run_concurrently(spark, geocode_sites, lay_out)
    return grid.enrich(sites.select("site", "lon", "lat"), radii_km).drop("lon", "lat")


def join_sales_to_sites(
    spark: SparkSession, data_dir: str, sites: DataFrame
) -> DataFrame:
    """Inner join each sale's key and name to ``sites`` on ``site``, then drop the join key."""
    sales = with_site_key(read_sales(spark, data_dir)).select(
        *SALE_KEY_COLUMNS, "name", "site"
    )
    return attach(sales, sites, ["site"], how="inner").drop("site")


def lookup_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct addresses that need geocoding, with their relaxed forms and sale counts."""
    relaxed = remove_neighbourhood("full_address").alias("relaxed_address")
    return _pending_addresses(spark, data_dir).select(
        "full_address", relaxed, "sale_count"
    )


def geocode_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw address service response and extract the first candidate's coordinates for hits."""
    return classify_replies(read_table(spark, data_dir, "geocoder_replies")).drop(
        "replied_at"
    )


def geocode_addresses(
    spark: SparkSession,
    data_dir: str,
    service: AddressService | None = None,
    relax_after: Sequence[str] = ANY_MISS,
) -> DataFrame:
    """Geocode each distinct address once, retrying network failures and falling back to the relaxed address.

    With ``relax_after=["empty"]``, the fallback is used only when the service returns an empty result.
    """
    service = service or recorded_service(spark, data_dir, count_replies=True)
    return resolve_addresses(
        _pending_addresses(spark, data_dir), service.begin(spark, None), relax_after
    )


def continue_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: AddressService | None = None,
) -> DataFrame:
    """Run the address lookup, resuming from ``out_dir`` if the last run was interrupted or exhausted its quota.

    Addresses with a final outcome are never requested again. Returns the stored outcomes, each with the run that
    finalized it.
    """
    folder = resolve_output_dir(spark, out_dir, "address_lookup")
    service = service or recorded_service(spark, data_dir)
    return resolve_resumably(_pending_addresses(spark, data_dir), service, folder)


def geocode_spelling_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: AddressService | None = None,
    save_every: int = SAVE_EVERY,
) -> DataFrame:
    """Geocode sales with null ``lon``, trying the lot, road and relaxed addresses until one matches.

    Each variant is requested at most once, and only if an unresolved sale needs it. Responses are checkpointed to
    ``out_dir`` every ``save_every`` requests, and reruns skip checkpointed addresses. A live service checkpoints
    sequentially; a recorded log is replayed by parallel tasks, each checkpointing at the same interval.
    """
    lot_address = compose_address("region", "lot")
    road_address = compose_address("region", "road")
    variants = {"lot": lot_address, "road": road_address}
    variants |= {
        "relaxed_road": remove_neighbourhood(road_address),
        "relaxed_lot": remove_neighbourhood(lot_address),
    }
    folder = resolve_output_dir(spark, out_dir, "geocode_spelling_cascade")
    lookup_session = CheckpointedLookupSession(
        spark, service or recorded_service(spark, data_dir), folder, save_every
    )
    missing_coordinates = (
        read_sales(spark, data_dir)
        .where(F.isnull("lon"))
        .select(*SALE_KEY_COLUMNS, *ADDRESS_PARTS)
    )
    geocoded = geocode_with_fallbacks(
        missing_coordinates.groupBy(*ADDRESS_PARTS).count(), variants, lookup_session
    )
    return attach(
        missing_coordinates, geocoded, ADDRESS_PARTS, null_safe=True, weight="count"
    ).drop("count", *ADDRESS_PARTS)


def coordinate_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: AddressService | None = None,
) -> DataFrame:
    """Backfill missing coordinates by address lookup, and drop sales whose address the service cannot find.

    The job is resumable: the lookup continues from the outcomes stored in ``out_dir``, and each run writes the output
    of :func:`write_backfill` to a numbered folder. Returns each remaining sale's coordinates and their source.
    """
    outcomes = continue_lookup(spark, data_dir, out_dir, service)
    tables = write_backfill(
        spark, data_dir, outcomes, run_folder(spark, out_dir, "coordinate_backfill")
    )
    return (
        tables["train"]
        .union(tables["test"])
        .select(*SALE_KEY_COLUMNS, "lon", "lat", "source")
    )


def write_backfill(
    spark: SparkSession, data_dir: str, outcomes: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Backfill sales from the lookup outcomes, write them, and return the output tables.

    A single pass over the full rows writes the ``train`` and ``test`` tables along with the ``failed`` and
    ``no_address`` sales, which are also exported as CSV for manual correction. ``missing_coordinates.json`` records the
    null counts before and after, collected in the same pass, and the number of sales that are still ``deferred``.
    """
    sales = with_full_address(read_sales(spark, data_dir, spread=True)).withColumn(
        "reported", F.struct("lon", "lat")
    )
    groups = [
        (is_test, stage_name)
        for is_test in (0, 1)
        for stage_name in ("before", "after")
    ]
    null_counts = F.to_json(F.array(*[_missing_counts(*group) for group in groups]))
    observer = MetricsObserver(
        fill_coordinates(sales, outcomes),
        counts=null_counts,
        deferred=F.expr("count_if(source = 'deferred')"),
    )
    tables = write_routed(
        observer.frame.drop("reported"), f"{folder}/sales", BACKFILL_ROUTES
    )
    run_concurrently(
        spark,
        *[
            partial(write_csv, tables[name], f"{folder}/{name}")
            for name in ("failed", "no_address")
        ],
    )
    metrics = observer.read()
    files.write_record(
        spark,
        f"{folder}/missing_coordinates.json",
        metrics | {"counts": json.loads(metrics["counts"])},
    )
    return tables


def geocode_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List sales that could not be backfilled and why, and write the full rows as CSV partitioned by reason.

    Only ``failed`` sales are removed from the dataset; ``deferred`` sales remain pending for the next lookup.
    """
    filled = backfill(read_sales(spark, data_dir), recorded_service(spark, data_dir))
    rejects = filled.where(F.col("source").isin(*UNFILLED_SOURCES)).withColumnRenamed(
        "source", "reason"
    )
    folder = run_folder(spark, out_dir, "geocode_rejects")
    write_csv(rejects, folder, partition_by=["reason"])
    saved_rejects = read_typed_csv(spark, folder, dict(rejects.dtypes))
    return saved_rejects.selectExpr(
        *SALE_KEY_COLUMNS, "full_address", "reason", "reason = 'failed' AS removed"
    )


def coordinate_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with null longitude, latitude or both, before and after the backfill."""
    sales = read_sales(spark, data_dir)
    return _compare_missing_counts(
        sales, backfill(sales, recorded_service(spark, data_dir))
    )


def _pending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_addresses(with_full_address(read_sales(spark, data_dir)))


def _missing_counts(is_test: int, stage_name: str) -> Column:
    """Build an aggregate over backfilled sales that counts one split's null coordinates, as ``reported`` or filled."""
    prefix, row_filter = (
        ("reported.", "true") if stage_name == "before" else ("", "source <> 'failed'")
    )
    lon_null = f"{prefix}lon IS NULL"
    lat_null = f"{prefix}lat IS NULL"
    conditions = {
        "row_count": "true",
        "lon_nulls": lon_null,
        "lat_nulls": lat_null,
        "both_nulls": f"{lon_null} AND {lat_null}",
    }
    counts = [
        f"count_if(is_test = {is_test} AND {row_filter} AND {condition}) AS {name}"
        for name, condition in conditions.items()
    ]
    return F.expr(
        f"struct({is_test} AS is_test, '{stage_name}' AS stage, {', '.join(counts)})"
    )


def _compare_missing_counts(sales: DataFrame, filled: DataFrame) -> DataFrame:
    before = sales.selectExpr("is_test", "'before' AS stage", "lon", "lat")
    after = drop_failed_lookups(filled).selectExpr(
        "is_test", "'after' AS stage", "lon", "lat"
    )
    groups = [
        (is_test, stage_name)
        for is_test in (0, 1)
        for stage_name in ("before", "after")
    ]
    all_groups = create_small_table(
        sales.sparkSession, groups, {"is_test": "int", "stage": "string"}
    )
    counts = joint_null_counts(
        before.union(after), "lon", "lat", by=["is_test", "stage"]
    )
    return all_groups.join(counts, ["is_test", "stage"], "left").fillna(0)
