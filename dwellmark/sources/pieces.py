"""A table whose tasks commit part files incrementally, unlike a Spark write, which is invisible until the job ends."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from dwellmark.sources import files
from dwellmark.sources.schemas import Columns, to_ddl
from dwellmark.sources.tables import create_small_table


@dataclass(frozen=True)
class AtomicPartTable:
    """A directory of Parquet part files, each written atomically."""

    spark: SparkSession
    folder: str
    columns: Columns

    def is_writable(self) -> bool:
        """Return whether Arrow, which the tasks use to write, supports the directory's file system."""
        try:
            fs.FileSystem.from_uri(self._uri())
        except (pa.ArrowException, OSError):
            return False
        return True

    def append(self, df: DataFrame, max_rows_per_file: int) -> None:
        """Append ``df`` as part files of at most ``max_rows_per_file`` rows. Committed files survive a job failure."""
        uri = self._uri()

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = fs.FileSystem.from_uri(uri)
            file_system.create_dir(path)
            for batch in batches:
                for start in range(0, len(batch), max_rows_per_file):
                    file_name = f"{uuid.uuid4().hex}.parquet"
                    part = pa.table(batch.slice(start, max_rows_per_file))
                    # Spark's readers skip file names that start with an underscore.
                    pq.write_table(part, f"{path}/_{file_name}", filesystem=file_system)
                    file_system.move(f"{path}/_{file_name}", f"{path}/{file_name}")
                yield pa.record_batch({"rows": [len(batch)]})

        typed_df = df.select(
            *[df[name].cast(data_type) for name, data_type in self.columns.items()]
        )
        typed_df.mapInArrow(write_batches, "rows bigint").write.format("noop").mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        """Read all committed part files. Task retries may produce duplicate rows."""
        if not files.exists(self.spark, self.folder):
            return create_small_table(self.spark, [], self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(self.folder)

    def _uri(self) -> str:
        return re.sub(r"\As3[an]:", "s3:", files.qualified(self.spark, self.folder))
