"""Backfill missing sale coordinates by querying a geocoding service once per distinct address."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.functions.addresses import compose_address, remove_neighbourhood
from dwellmark.functions.formats import parse_json_array
from dwellmark.functions.numbers import parse_number
from dwellmark.operators.joins import attach
from dwellmark.staging import StagedTable, as_staged, stage

HTTP_OK = 200
# HTTP statuses the service returns when the quota is exhausted.
QUOTA_STATUSES = (403, 429)
# Stop retrying a request after this many network failures.
NETWORK_ATTEMPTS = 5

# Terminal reply kinds that trigger a fallback to the relaxed address.
ANY_MISS = ("empty", "error", "network")
EMPTY_ONLY = ("empty",)


class AddressService(Protocol):
    """Interface for a geocoding service. A resumable lookup checkpoints its progress ``saves`` times."""

    saves: int

    def begin(self, spark: SparkSession, folder: str | None) -> LookupSession:
        """Start a lookup session, storing its state in ``folder``, or in a new directory if none is given."""

    def settle(self, requests: DataFrame) -> tuple[DataFrame, bool]:
        """Look up each distinct ``address`` once; return the :func:`resolve_requests` rows and a quota-exceeded flag."""


class LookupSession(Protocol):
    """A session of geocoding requests. ``refused`` is set once the quota is exhausted."""

    refused: bool

    def answers(self, requests: DataFrame) -> StagedTable:
        """Return the :func:`resolve_requests` rows for at least the requested ``address`` values."""


class ReplayAddressService:
    """Geocoding service that replays logged replies. Repeated requests are free and not subject to a quota."""

    saves = 4
    refused = False

    def __init__(self, replies: DataFrame, count_replies: bool = True) -> None:
        self._replies = replies
        self._count_replies = count_replies

    def begin(self, spark: SparkSession, folder: str | None) -> LookupSession:
        """Return this service as the session, since the reply log is the only state needed."""
        return self

    @cached_property
    def _settled(self) -> StagedTable:
        return resolve_requests(self._replies, self._count_replies)

    def answers(self, requests: DataFrame) -> StagedTable:
        """Return the cached resolved log, filtered to the requests if it is too large to broadcast.

        Filtering by a small set of requests does not shuffle the log.
        """
        return (
            self._settled
            if self._settled.fits_broadcast
            else stage(self.settle(requests)[0])
        )

    def settle(self, requests: DataFrame) -> tuple[DataFrame, bool]:
        """Filter the resolved log to the requested addresses. The quota-exceeded flag is always false."""
        return (
            attach(
                self._settled.frame, requests, ["address"], "left_semi", weight=F.lit(1)
            ),
            False,
        )


def with_full_address(sales: DataFrame) -> DataFrame:
    """Add ``full_address`` for sales with a null ``lon``, using the road address and falling back to the lot."""
    return sales.withColumn(
        "full_address",
        F.when(F.isnull("lon"), compose_address("region", "road", "lot")),
    )


def pending_addresses(sales: DataFrame) -> DataFrame:
    """Return each distinct non-null ``full_address`` with its ``sale_count``."""
    return (
        sales.groupBy("full_address")
        .agg(F.count("full_address").alias("sale_count"))
        .where("sale_count > 0")
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    """Classify replies by ``kind`` (network, quota, empty, hit or error); hits get the first candidate's coordinates."""
    candidates = parse_json_array(
        "body", "array<struct<x: string, y: string>>", ".documents"
    )
    parsed = replies.withColumn(
        "candidates", F.when(F.col("http_status") == HTTP_OK, candidates)
    )
    with_coords = parsed.withColumns(
        {
            axis: parse_number(F.expr(f"get(candidates, 0).{axis}"), "double")
            for axis in "xy"
        }
    )
    kind = f"""
        CASE WHEN http_status IS NULL THEN 'network'
             WHEN http_status IN {QUOTA_STATUSES} THEN 'quota'
             WHEN size(candidates) = 0 THEN 'empty'
             WHEN x IS NOT NULL AND y IS NOT NULL THEN 'hit'
             ELSE 'error' END AS kind"""
    coord_exprs = "if(y IS NULL, NULL, x) AS lon", "if(x IS NULL, NULL, y) AS lat"
    return with_coords.selectExpr(
        "reply_id", "address", "replied_at", kind, *coord_exprs
    )


def address_cache(replies: DataFrame) -> DataFrame:
    """Aggregate batch or streaming replies into the earliest hit, reply count and hit count per address."""
    per_address = (
        classify_replies(replies)
        .groupBy("address")
        .agg(
            F.expr(
                "min(if(kind = 'hit', struct(replied_at, reply_id, lon, lat), NULL)) AS hit"
            ),
            F.expr("count(*) AS reply_count"),
            F.expr("count_if(kind = 'hit') AS hit_count"),
        )
    )
    hit_columns = "hit.lon", "hit.lat", "hit.reply_id AS hit_reply_id"
    return per_address.selectExpr("address", *hit_columns, "reply_count", "hit_count")


def resolve_requests(replies: DataFrame, count_replies: bool = True) -> StagedTable:
    """Return the ``kind``, ``lon`` and ``lat`` of each address's terminal reply, along with ``replies_used``.

    The terminal reply is the earliest hit, empty reply or error, unless the fifth network failure comes first. Quota
    errors are never terminal. Pending requests have a null kind. Counting replies up to the terminal one requires a
    second pass over the log, so ``replies_used`` is 0 unless ``count_replies`` is set.
    """
    attempts = classify_replies(
        replies.where(f"http_status IS NULL OR http_status NOT IN {QUOTA_STATUSES}")
    )
    # Spark also applies the row_number limit before the shuffle, so each task emits at most five rows per address.
    attempt_window = Window.partitionBy("address").orderBy("replied_at", "reply_id")
    terminal_replies = (
        attempts.withColumn("attempt", F.row_number().over(attempt_window))
        .where(
            f"attempt <= {NETWORK_ATTEMPTS} AND (kind <> 'network' OR attempt = {NETWORK_ATTEMPTS})"
        )
        .groupBy("address")
        .agg(
            F.expr(
                "min_by(struct(kind, lon, lat, struct(replied_at, reply_id) AS decided_at), attempt) AS reply"
            )
        )
    )
    resolved = stage(terminal_replies.select("address", "reply.*"))
    result_columns = ["address", "kind", "lon", "lat"]
    if not count_replies:
        return resolved.select(*result_columns, F.expr("0L AS replies_used"))
    reply_log = attach(
        replies.select("address", "replied_at", "reply_id"), resolved, ["address"]
    )
    replies_used = "count_if(decided_at IS NULL OR struct(replied_at, reply_id) <= decided_at) AS replies_used"
    return stage(reply_log.groupBy(*result_columns).agg(F.expr(replies_used)))


def resolve_addresses(
    addresses: DataFrame | StagedTable,
    enquiry: LookupSession,
    relax_after: Sequence[str] = ANY_MISS,
) -> DataFrame:
    """Geocode each ``full_address`` and return its ``outcome``, ``lon``, ``lat`` and ``replies_used``.

    The outcome is ``direct`` for a hit on the full address and ``relaxed`` for a fallback hit on the relaxed address.
    It is ``failed`` when no fallback remains, and ``deferred`` while a request is pending: an address left unresolved
    because the quota was exhausted does not count as failed.
    """
    requests = addresses.frame if isinstance(addresses, StagedTable) else addresses
    staged, direct_results = run_concurrently(
        requests.sparkSession,
        partial(as_staged, addresses),
        partial(_ask, enquiry, requests, "full_address", "first"),
    )
    first_pass = attach(staged.frame, direct_results, ["full_address"], weight=F.lit(1))
    relaxed = first_pass.withColumn(
        "relaxed",
        F.when(
            F.col("first_kind").isin(*relax_after), remove_neighbourhood("full_address")
        ),
    )
    with_fallback = relaxed.withColumn(
        "second_address", F.nullif("relaxed", "full_address")
    )
    outcome = """
        CASE WHEN first_kind = 'hit' THEN 'direct'
             WHEN second_kind = 'hit' THEN 'relaxed'
             WHEN first_kind IS NULL OR (second_address IS NOT NULL AND second_kind IS NULL) THEN 'deferred'
             ELSE 'failed' END AS outcome"""
    return attach(
        with_fallback,
        _ask(enquiry, with_fallback, "second_address", "second"),
        ["second_address"],
    ).selectExpr(
        "full_address",
        outcome,
        "coalesce(first_lon, second_lon) AS lon",
        "coalesce(first_lat, second_lat) AS lat",
        "coalesce(first_replies_used, 0) + coalesce(second_replies_used, 0) AS replies_used",
    )


def geocode_with_fallbacks(
    places: DataFrame, address_variants: Mapping[str, Column], enquiry: LookupSession
) -> DataFrame:
    """Try each row's address variants in order until a hit; add ``outcome``, ``lon``, ``lat`` and ``spellings_tried``.

    Null variants and duplicates within a row are skipped. The outcome is the name of the matching variant. Without a
    hit it is ``deferred`` if a request is pending, ``failed`` if all variants missed, and ``no_address`` otherwise.
    """
    initial_state = (
        "'no_address' AS outcome",
        "double(NULL) AS lon",
        "double(NULL) AS lat",
        "0 AS spellings_tried",
    )
    rows = places.withColumn(
        "_spellings", F.array(*address_variants.values())
    ).selectExpr("*", *initial_state)
    for position, name in enumerate(address_variants):
        variant = F.col("_spellings")[position]
        needs_lookup = F.isnull("lon") & (
            F.array_position("_spellings", variant) == position + 1
        )
        requests = stage(rows.withColumn("_asked", F.when(needs_lookup, variant))).frame
        outcome = (
            F.when(F.isnull("_asked"), F.col("outcome"))
            .when(F.col("_reply_kind") == "hit", name)
            .when(
                F.isnull("_reply_kind") | (F.col("outcome") == "deferred"), "deferred"
            )
            .otherwise("failed")
        )
        coords = {axis: F.coalesce(axis, f"_reply_{axis}") for axis in ("lon", "lat")}
        updates = {
            "outcome": outcome,
            "spellings_tried": F.expr("spellings_tried + int(isnotnull(_asked))"),
            **coords,
        }
        with_replies = attach(
            requests,
            _ask(enquiry, requests, "_asked", "_reply"),
            ["_asked"],
            skip_null_keys=True,
        )
        rows = with_replies.withColumns(updates).select(*rows.columns)
    return rows.drop("_spellings")


def fill_coordinates(sales: DataFrame, outcomes: DataFrame | StagedTable) -> DataFrame:
    """Fill coordinates from the geocoding results for each ``full_address`` and add a ``source`` column.

    The source is the lookup outcome, ``original`` if no lookup was needed, or ``no_address``. Sales whose lookup
    ``failed`` are retained; use :func:`drop_failed_lookups` to remove them.
    """
    geocoded = as_staged(outcomes).select(
        "full_address", "outcome", F.expr("lon AS _lon"), F.expr("lat AS _lat")
    )
    source = """
        CASE WHEN lon IS NOT NULL THEN 'original'
             WHEN full_address IS NULL THEN 'no_address'
             ELSE coalesce(outcome, 'deferred') END"""
    filled = {
        "lon": F.coalesce("_lon", "lon"),
        "lat": F.coalesce("_lat", "lat"),
        "source": F.expr(source),
    }
    with_outcome = attach(
        sales, geocoded, ["full_address"], skip_null_keys=True, wide=True
    )
    return with_outcome.withColumns(filled).drop("outcome", "_lon", "_lat")


def backfill(sales: DataFrame, service: AddressService) -> DataFrame:
    """Geocode sales with missing coordinates and apply the results with :func:`fill_coordinates`."""
    with_address = with_full_address(sales)
    enquiry = service.begin(sales.sparkSession, None)
    return fill_coordinates(
        with_address, resolve_addresses(pending_addresses(with_address), enquiry)
    )


def with_site_key(sales: DataFrame) -> DataFrame:
    """Add ``site``, a composite key of all columns that determine a sale's backfilled coordinates."""
    return sales.withColumn("site", F.struct("lon", "lat", "region", "road", "lot"))


def locate_sites(
    sited: DataFrame, service: AddressService, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``sale_count`` and backfilled ``lon`` and ``lat`` per ``site`` and ``by``, excluding failed lookups.

    There are far fewer sites than sales. Compute coordinate-derived features at this grain so that the sales are
    joined only once, to the final result.
    """
    sites = stage(
        sited.groupBy("site", *by).agg(F.count("*").alias("sale_count"))
    ).frame
    return drop_failed_lookups(backfill(sites.select("*", "site.*"), service))


def drop_failed_lookups(filled: DataFrame) -> DataFrame:
    """Drop sales whose address lookup failed during the backfill."""
    return filled.where("source <> 'failed'")


def _ask(
    enquiry: LookupSession, rows: DataFrame, address: str, prefix: str
) -> StagedTable:
    results = enquiry.answers(
        rows.selectExpr(f"{address} AS address").dropna().distinct()
    )
    prefixed_columns = [
        F.expr(f"{name} AS {prefix}_{name}")
        for name in ("kind", "lon", "lat", "replies_used")
    ]
    return results.select(F.expr(f"address AS {address}"), *prefixed_columns)
