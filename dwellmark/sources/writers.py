"""Concurrent output writers, for writing to a few partition directories without sorting first."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from dwellmark.session import RECOMMENDED_SETTINGS

MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_lock = threading.Lock()
# Per-session count of the active writes that rely on the setting applied by this module.
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def open_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers within the block, so a task keeps one file open per partition directory.

    By default Spark first sorts a task's rows by partition, which takes gigabytes for wide, highly compressible rows.
    An existing session setting is left unchanged. Otherwise, the setting is unset after the last active write ends.
    """
    with _lock:
        owns_setting = (
            spark in _active_writes
            or spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(
                MAX_CONCURRENT_WRITERS_SETTING,
                RECOMMENDED_SETTINGS[MAX_CONCURRENT_WRITERS_SETTING],
            )
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_CONCURRENT_WRITERS_SETTING)
