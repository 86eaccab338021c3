"""SparkSession builder with recommended tuning settings. None of them is required for correctness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Jobs route rows to a few outputs in one pass; concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The address cache keeps one row of state per address, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Staged table sizes arrive as listener events, which Spark drops when a stage with many tasks fills the queue.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Let Spark clean up a staged table's checkpoint once no plan references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above 8,000 bytes, which whole-stage codegen exceeds on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value from spark-submit is used.

    The recommended settings take precedence over spark-submit's, and ``settings`` overrides both.
    """
    builder = SparkSession.builder.appName("dwellmark").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
