"""Crash-safe Parquet outputs.

Nothing is overwritten or deleted. Each attempt writes to its own directory and adds a completion marker when done.
Readers only see directories with a marker, so partial output is ignored.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.columns import sql_literal
from dwellmark.operators.joins import attach
from dwellmark.sources import files
from dwellmark.sources.schemas import Columns, to_ddl
from dwellmark.sources.tables import create_small_table
from dwellmark.sources.writers import open_writers
from dwellmark.staging import resolve_output_dir

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"
VERSION = "version"
TRAIN_TEST_ROUTES = {"train": "is_test = 0", "test": "is_test = 1"}


def build_once(
    spark: SparkSession, directory: str, build: Callable[[str], object]
) -> str:
    """Return the path of the completed output in ``directory``, calling ``build(path)`` to write it if missing."""
    markers = files.find(spark, f"{directory}/try-*/{COMPLETION_MARKER}")
    if markers:
        log.info("Keeping the complete output in %s", directory)
        return markers[0].removesuffix(f"/{COMPLETION_MARKER}")
    path = f"{directory}/try-{uuid.uuid4().hex}"
    build(path)
    mark_complete(spark, path)
    return path


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the completion marker to a directory."""
    files.write_text(spark, f"{path}/{COMPLETION_MARKER}", "")


def latest_complete(spark: SparkSession, pattern: str) -> str | None:
    """Return the last completed directory, by name, that matches a glob pattern, or None if there is none."""
    markers = files.find(spark, f"{pattern}/{COMPLETION_MARKER}")
    return markers[-1].removesuffix(f"/{COMPLETION_MARKER}") if markers else None


def next_run(spark: SparkSession, directory: str) -> tuple[int, str]:
    """Return the 1-based number and the path of the next run in a directory that retains all previous runs."""
    run_number = 1 + max(
        (
            int(path.rsplit("-", 1)[1])
            for path in files.find(spark, f"{directory}/run-[0-9]*")
        ),
        default=0,
    )
    return run_number, f"{directory}/run-{run_number:06d}"


def run_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return a new numbered directory path for a job run, so retries and reruns never collide with earlier output."""
    return next_run(spark, resolve_output_dir(spark, out_dir, job))[1]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_routed(
    df: DataFrame,
    directory: str,
    routes: Mapping[str, str],
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Write several tables in a single pass over ``df`` and read them back.

    ``routes`` maps each table name to a SQL predicate. A row is written to every table whose predicate it matches.
    """
    spark = df.sparkSession
    routes_sql = ", ".join(
        f"if({condition}, {sql_literal(name)}, NULL)"
        for name, condition in routes.items()
    )
    routed_df = df.selectExpr("*", f"explode(array({routes_sql})) AS output").where(
        "output IS NOT NULL"
    )
    with open_writers(spark):
        routed_df.write.partitionBy("output").parquet(
            directory, compression=compression
        )
    for name in routes:
        if not files.exists(spark, routed_path(directory, name)):
            df.limit(0).write.parquet(routed_path(directory, name))
    return {
        name: spark.read.schema(df.schema).parquet(routed_path(directory, name))
        for name in routes
    }


def routed_path(directory: str, name: str) -> str:
    """Return the partition path where :func:`write_routed` writes the named table."""
    return f"{directory}/output={name}"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a sequence of numbered versions, each committed at most once.

    Without a ``key``, versions are appended. With one they are upserts: a version's rows for a key replace all
    earlier rows for that key. Every ``snapshot_every`` versions, a keyed table writes a full snapshot, so reads never
    merge more than that many versions; an unkeyed table instead compacts its new versions into one.
    """

    spark: SparkSession
    folder: str
    columns: Columns
    key: Sequence[str] = ()
    snapshot_every: int = 50

    def latest_version(self) -> int:
        """Return the highest committed version, or -1 if there is none."""
        return max(self._complete("changes"), default=-1)

    def commit(self, df: DataFrame, version: int | None = None) -> bool:
        """Commit ``df`` as the given version (the next one by default). Return False if it was already committed."""
        version = self.latest_version() + 1 if version is None else version
        if self._complete("changes", f"{version:08d}"):
            return False
        self._write(
            "changes",
            version,
            df.select(*self.columns, F.lit(version).cast("bigint").alias(VERSION)),
        )
        if version and version % self.snapshot_every == 0:
            self._write(
                "snapshot",
                version,
                self.read() if self.key else self._merged(self._paths()[1]),
            )
        return True

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``version`` that wrote it."""
        snapshots, changes = self._paths()
        return self._merged([*(snapshots[-1:] if self.key else snapshots), *changes])

    def _paths(self) -> tuple[list[str], list[str]]:
        """Return the snapshot paths in order, and the paths of the changes since the latest snapshot."""
        snapshots = self._complete("snapshot")
        snapshot_version = max(snapshots, default=-1)
        return list(snapshots.values()), [
            path
            for version, path in self._complete("changes").items()
            if version > snapshot_version
        ]

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        columns = {**self.columns, VERSION: "bigint"}
        if not paths:
            return create_small_table(self.spark, [], columns)
        df = self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        if not self.key or len(paths) == 1:
            return df
        latest_versions_df = df.groupBy(*self.key).agg(
            F.max(VERSION).alias("_newest"), F.count("*").alias("_key_rows")
        )
        joined_df = attach(
            df,
            latest_versions_df,
            self.key,
            how="inner",
            null_safe=True,
            weight="_key_rows",
        )
        return joined_df.where(f"{VERSION} = _newest").drop("_newest", "_key_rows")

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        build_once(self.spark, f"{self.folder}/{kind}-{version:08d}", df.write.parquet)

    def _complete(self, kind: str, version_glob: str = "*") -> dict[int, str]:
        markers = files.find(
            self.spark, f"{self.folder}/{kind}-{version_glob}/try-*/{COMPLETION_MARKER}"
        )
        matches = [
            re.fullmatch(rf"(.*-(\d+)/try-\w+)/{COMPLETION_MARKER}", marker)
            for marker in markers
        ]
        return {int(match.group(2)): match.group(1) for match in matches if match}
