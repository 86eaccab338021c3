"""The broadcast threshold and rows-per-task limit that operators use to choose a plan, read from the session config."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.dwellmark.broadcastBytes"
TASK_ROWS_SETTING = "spark.dwellmark.taskRows"

DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_TASK_ROWS = 1_000_000
MIN_TASK_SHARE = 0.04
MAX_TASKS = 50_000
MIN_FINE_TASK_ROWS = 200
# About 128 MB per task, at eight bytes per value.
MOST_TASK_VALUES = 16_000_000
# This many packed rows fit in the space of one regular row.
PACKED_ROWS_PER_ROW = 4


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorts, ordered scans and joins."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def task_count(spark: SparkSession, rows: int, cores: int | None = None) -> int:
    """Return the task count for ``rows``: enough to meet the per-task row limit, or more to use idle ``cores``."""
    full_tasks = rows / task_rows(spark)
    parallelism = min(
        cores or spark.sparkContext.defaultParallelism,
        math.floor(full_tasks / MIN_TASK_SHARE),
    )
    return min(max(1, math.ceil(full_tasks), parallelism), max(1, rows), MAX_TASKS)


def wide_task_count(spark: SparkSession, rows: int, columns: int) -> int:
    """Return the task count for a wide table, where each task can sort fewer rows without spilling."""
    return min(
        max(task_count(spark, rows), math.ceil(rows * columns / MOST_TASK_VALUES)),
        MAX_TASKS,
    )


def repeated_task_count(spark: SparkSession, rows: int) -> int:
    """Return a small task count, balanced across cores, for packed rows that are scanned hundreds of times.

    Every pass incurs launch overhead per task, and takes as long as the core with the most tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(rows / (cores * PACKED_ROWS_PER_ROW * task_rows(spark))))
    return min(task_count(spark, rows), waves * cores)


def fine_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for rows that each represent a lot of data or computation.

    The count is raised to as many as one task per shuffle partition, since that setting scales with the data size.
    """
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        rows // MIN_FINE_TASK_ROWS,
        MAX_TASKS,
    )
    return max(task_count(spark, rows), partitions)
