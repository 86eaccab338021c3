"""The file source and exactly-once sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dwellmark.sources.outputs import VERSION, VersionedTable
from dwellmark.sources.schemas import TABLES, Columns, to_ddl
from dwellmark.sources.tables import (
    read_table,
    repartition_for_parallelism,
    resolve_table_path,
)

BATCH_BYTES_SETTING = "spark.dwellmark.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a file stream, with its declared schema and a bounded micro-batch size."""
    path = resolve_table_path(spark, data_dir, name)
    # The file source requires a directory, but a glob pattern can also match a single file.
    pattern = path.removesuffix(".parquet") + "{.parquet}"
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    stream_df = (
        spark.readStream.schema(to_ddl(TABLES[name]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
    return (
        repartition_for_parallelism(stream_df, scan=read_table(spark, data_dir, name))
        if spread
        else stream_df
    )


def append_stream(
    stream_df: DataFrame, job_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a Parquet table and return the table. Spark's file sink commits each batch exactly once."""
    _run_available_now(
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{job_dir}/table"),
        job_dir,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{job_dir}/table"
    )


def append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: Columns,
    job_dir: str,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to a versioned table, and return the table."""
    table = VersionedTable(stream_df.sparkSession, f"{job_dir}/table", columns)
    _run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: table.commit(transform(batch_df), batch_id)
        ),
        job_dir,
    )
    return table.read().drop(VERSION)


def upsert_stream(
    aggregated_df: DataFrame, key_columns: Sequence[str], job_dir: str
) -> DataFrame:
    """Upsert a streaming aggregation into a versioned table, writing only the keys updated in each micro-batch."""
    table = VersionedTable(
        aggregated_df.sparkSession,
        f"{job_dir}/table",
        dict(aggregated_df.dtypes),
        key_columns,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_df, batch_id):
            # The batch was committed before a restart. It must still run so that the aggregation state advances.
            batch_df.write.format("noop").mode("append").save()

    _run_available_now(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        job_dir,
    )
    return table.read().drop(VERSION)


def _run_available_now(writer: DataStreamWriter, job_dir: str) -> None:
    writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
