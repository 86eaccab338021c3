"""A live geocoding client and checkpointed, resumable address lookups."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.operators.geocoding import (
    ANY_MISS,
    NETWORK_ATTEMPTS,
    QUOTA_STATUSES,
    AddressService,
    LookupSession,
    ReplayAddressService,
    resolve_addresses,
    resolve_requests,
)
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.sources import files
from dwellmark.sources.outputs import VersionedTable, next_run
from dwellmark.sources.pieces import AtomicPartTable
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import StagedTable, resolve_output_dir, stage

OUTCOME_COLUMNS = {
    "full_address": "string",
    "outcome": "string",
    "lon": "double",
    "lat": "double",
    "settled_in_run": "int",
}
RESPONSE_COLUMNS = {
    "address": "string",
    "kind": "string",
    "lon": "double",
    "lat": "double",
    "replies_used": "bigint",
}
# Sentinel HTTP status for a call that raises anything other than a network error.
FETCH_FAILED = 0
# Maximum number of requests between checkpoints, which limits the paid calls lost if a run is interrupted.
SAVE_EVERY = 1000


@dataclass(frozen=True)
class LiveService:
    """A geocoding client that calls ``fetch(address) -> (http_status, body)`` on the executors.

    ``fetch`` manages the endpoint and credentials. It signals a network failure by raising ``OSError`` or returning
    no status, and is then retried after ``retry_seconds``; any other exception counts as a miss for that address.
    After a quota error, the task stops sending requests, no further task is started, and the remaining addresses stay
    deferred. At most ``connections`` calls are in flight. Spark may retry a task, so ``fetch`` must be idempotent.
    """

    fetch: Callable[[str], tuple[int | None, str | None]]
    connections: int = 4
    retry_seconds: float = 5.0
    saves: int = 16
    save_every: int = SAVE_EVERY

    def begin(self, spark: SparkSession, folder: str | None) -> LookupSession:
        """Start a lookup session that persists results by requested address and skips addresses already stored."""
        return CheckpointedLookupSession(spark, self, folder, self.save_every)

    def settle(self, requests: DataFrame) -> tuple[DataFrame, bool]:
        """Execute the requests once, and return the lookup results and whether the quota was exceeded."""
        responses = stage(
            self.replies(requests),
            refusals=F.count_if(F.col("http_status").isin(*QUOTA_STATUSES)),
        )
        return (
            resolve_requests(responses.frame).frame,
            responses.metrics["refusals"] > 0,
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return one row per API call, including retries. Every evaluation of the result repeats the calls."""
        fetch = self.fetch
        retry_seconds = self.retry_seconds

        def try_fetch(address: str) -> tuple[int | None, str | None]:
            try:
                status, body = fetch(address)
            except OSError:
                return None, None
            except Exception as error:
                return FETCH_FAILED, repr(error)
            return status, body

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            quota_exceeded = False
            for batch in batches:
                rows = []
                for address in batch["address"]:
                    for attempt in range(0 if quota_exceeded else NETWORK_ATTEMPTS):
                        time.sleep(retry_seconds if attempt else 0)
                        status, body = try_fetch(address)
                        rows.append((attempt, address, status, body))
                        if status is not None:
                            quota_exceeded = status in QUOTA_STATUSES
                            break
                yield pd.DataFrame(
                    rows,
                    columns=["reply_id", "address", "http_status", "body"],
                    dtype=object,
                )

        schema = "reply_id bigint, address string, http_status int, body string"
        responses = requests.repartition(self.connections, "address").mapInPandas(
            fetch_partition, schema
        )
        return responses.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS replied_at")


class CheckpointedLookupSession:
    """A lookup session that checkpoints results to ``folder`` every ``save_every`` addresses, at any input size.

    Each address is requested at most once per run, and is skipped if an earlier run stored a hit or miss for it. A
    live service is called in sequential batches. A replayed log has no quota, so all tasks replay it in parallel, and
    each checkpoints its own results in batches of ``save_every``.
    """

    def __init__(
        self,
        spark: SparkSession,
        service: AddressService,
        folder: str | None,
        save_every: int,
    ) -> None:
        self.refused = False
        self._service = service
        self._save_every = save_every
        self._stored = VersionedTable(
            spark, resolve_output_dir(spark, folder, "answers"), RESPONSE_COLUMNS
        )
        self._replayed = AtomicPartTable(
            spark, f"{self._stored.folder}/replayed", RESPONSE_COLUMNS
        )
        self._asked: list[DataFrame] = []

    def answers(self, requests: DataFrame) -> StagedTable:
        """Return the stored results for distinct ``address`` values, looking up any new addresses first."""
        requested = stage(requests)

        def filter_requested(df: DataFrame) -> DataFrame:
            return attach(df, requested, ["address"], "left_semi", weight=F.lit(1))

        if requested.rows and not self.refused:
            seen = filter_requested(
                reduce(DataFrame.union, self._asked, self._saved().select("address"))
            )
            self._ask(
                stage(
                    attach(
                        requested.frame, seen, ["address"], "left_anti", weight=F.lit(1)
                    )
                )
            )
        return stage(filter_requested(self._saved()).distinct())

    def _saved(self) -> DataFrame:
        return (
            self._stored.read().select(*RESPONSE_COLUMNS).union(self._replayed.read())
        )

    def _ask(self, requests: StagedTable) -> None:
        self._asked.append(requests.frame)
        is_large_replay = (
            isinstance(self._service, ReplayAddressService)
            and requests.rows > self._save_every
        )
        if is_large_replay and self._replayed.is_writable():
            results, self.refused = self._service.settle(requests.frame)
            self._replayed.append(results.where("kind IS NOT NULL"), self._save_every)
            return
        for version, batch in enumerate(
            self._batches(requests), self._stored.latest_version() + 1
        ):
            results, self.refused = self._service.settle(batch)
            self._stored.commit(results.where("kind IS NOT NULL"), version)
            if self.refused:
                return

    def _batches(self, requests: StagedTable) -> Iterator[DataFrame]:
        """Yield request batches. Multiple batches are first written to one partition each to avoid full scans."""
        num_batches = math.ceil(requests.rows / self._save_every)
        spark = requests.frame.sparkSession
        if num_batches <= 1:
            yield from [requests.frame] * num_batches
            return
        numbered = with_row_numbers(requests, "number", ["address"])
        folder = resolve_output_dir(spark, None, "requests")
        batch = f"(number - 1) DIV {self._save_every} AS batch"
        numbered.selectExpr("address", batch).write.partitionBy("batch").parquet(folder)
        for batch_id in range(num_batches):
            yield spark.read.schema("address string").parquet(
                f"{folder}/batch={batch_id}"
            )


def resolve_resumably(
    addresses: DataFrame,
    service: AddressService,
    folder: str,
    relax_after: Sequence[str] = ANY_MISS,
) -> DataFrame:
    """Geocode addresses that have no final result in the outcome table under ``folder``, and return that table.

    Addresses are hashed into ``service.saves`` buckets regardless of input size, and outcomes are committed after each
    bucket; a live service also checkpoints its results more often. Failed addresses are final; deferred ones are
    retried on the next run. After a quota error, all remaining buckets are marked deferred in a single write.
    """
    spark = addresses.sparkSession
    table = VersionedTable(
        spark, f"{folder}/outcomes", OUTCOME_COLUMNS, key=["full_address"]
    )
    if table.latest_version() >= 0:
        completed = table.read().where("outcome <> 'deferred'").select("full_address")
        addresses = attach(
            addresses, completed, ["full_address"], how="left_anti", weight=F.lit(1)
        )
    bucketed = addresses.withColumn(
        "bucket", F.pmod(F.xxhash64("full_address"), service.saves)
    )
    pending = stage(bucketed, buckets=F.sort_array(F.collect_set("bucket")))

    run_id, run_folder = next_run(spark, folder)
    files.write_record(spark, f"{run_folder}/started.json", {"addresses": pending.rows})
    lookup_session = service.begin(spark, folder)
    for bucket in pending.metrics["buckets"]:
        if lookup_session.refused:
            deferred = pending.frame.where(f"bucket >= {bucket}").selectExpr(
                "full_address", "'deferred' AS outcome"
            )
            table.commit(
                create_small_table(spark, [], OUTCOME_COLUMNS).unionByName(
                    deferred, allowMissingColumns=True
                )
            )
            break
        outcomes = resolve_addresses(
            pending.where(f"bucket = {bucket}"), lookup_session, relax_after
        )
        table.commit(
            outcomes.selectExpr(
                "*", f"if(outcome = 'deferred', NULL, {run_id}) AS settled_in_run"
            )
        )
    return table.read().select(*OUTCOME_COLUMNS)
