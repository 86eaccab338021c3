"""Read WARC records from WACZ (ZIP) packages by byte range, without extracting them.

Each step produces a DataFrame: package members from the ZIP directories, record byte ranges from the indexes, and
finally the records. Filter the index DataFrame to fetch a subset of records. Byte ranges are partitioned by short
spans, so one very large package is read with the same parallelism as many small ones.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dwellmark.errors import DataCheckError
from dwellmark.llm import warc, zip_directory
from dwellmark.operators.joins import attach
from dwellmark.sizing import MAX_TASKS
from dwellmark.staging import StagedTable, as_staged, stage

# Records that start within the same span of a package are fetched in a single read.
SPAN_BYTES = 2**18
TASK_BYTES = 2**25

_MEMBER_SCHEMA = (
    "package string, name string, method bigint, data_start bigint, data_bytes bigint"
)
_INDEX_ENTRY_SCHEMA = "url string, mime string, status string, digest string, filename string, offset string, length string"
# Maps each output column to its WARC header.
_WARC_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "start": pa.int64(),
        **dict.fromkeys(_WARC_HEADERS, pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the URIs of files matching a path or glob pattern in a ``package`` column, without reading their contents."""
    return spark.read.format("binaryFile").load(pattern).selectExpr("path AS package")


def list_members(packages: DataFrame) -> DataFrame:
    """List each distinct ``package``'s members with their ``name``, ZIP ``method``, ``data_start`` and ``data_bytes``.

    An invalid or truncated ZIP file fails the job with an error that names the file.
    """
    repartitioned = (
        packages.select("package")
        .dropna()
        .repartition(_default_parallelism(packages), "package")
    )
    return repartitioned.distinct().mapInArrow(_read_directories, _MEMBER_SCHEMA)


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's ``url``, ``mime``, ``status``, ``digest``, ``package``, ``start`` and ``length``.

    Indexes are CDXJ members under ``indexes/``, either stored or deflated, and optionally gzipped. ``start`` is null if
    an entry does not point to a valid range of a stored (uncompressed) member under ``archive/``. To prevent silent
    data loss, the job fails and names the file if an index cannot be fully read or an archive has no index entries.
    """
    members = stage(list_members(packages))
    indexes = members.frame.where(F.col("name").rlike(r"\Aindexes/.*\.cdxj?(\.gz)?\z"))
    lines = indexes.mapInArrow(_read_lines, "package string, line string")
    entry = F.from_json(
        F.expr("substr(line, instr(line, ' {') + 1)"), _INDEX_ENTRY_SCHEMA
    )
    entries = stage(lines.select("package", F.inline(F.array(entry)))).frame
    filename = F.expr("substr(name, length('archive/') + 1) AS filename")
    archives = members.where("startswith(name, 'archive/') AND data_bytes > 0").select(
        "*", filename
    )
    indexed = entries.select("package", "filename").distinct()
    if unindexed := attach(
        archives.frame, indexed, ["package", "filename"], "left_anti", weight=F.lit(1)
    ).first():
        raise DataCheckError(
            f"No index of {unindexed.package} points at its archive {unindexed.name}"
        )
    stored_archives = archives.where(F.col("method") == zip_directory.STORED)
    archive_ranges = stored_archives.select(
        "package", "filename", "data_start", "data_bytes"
    )
    numeric_columns = {
        name: F.col(name).try_cast("bigint") for name in ("offset", "length")
    }
    joined = attach(
        entries.withColumns(numeric_columns), archive_ranges, ["package", "filename"]
    )
    start = "if(offset >= 0 AND length BETWEEN 1 AND data_bytes - offset, data_start + offset, NULL) AS start"
    return joined.selectExpr(
        "url", "mime", "status", "digest", "package", start, "length"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the main headers, ``payload`` and ``payload_digest`` of the record for each :func:`read_index` row.

    The digest is computed from the bytes read. Revisit records have no payload, so their declared digest is returned.
    Records with an invalid range, corrupt data or a digest mismatch have an ``error`` instead of headers and payload.
    """
    ranges = stage(
        index.select("package", "start", "length"), total_bytes=F.sum("length")
    )
    num_tasks = min(
        max(
            _default_parallelism(ranges.frame),
            math.ceil((ranges.metrics["total_bytes"] or 0) / TASK_BYTES),
        ),
        MAX_TASKS,
    )
    spans = ranges.frame.withColumn(
        "span", F.expr(f"start DIV {SPAN_BYTES}")
    ).repartition(num_tasks, "package", "span")
    return spans.sortWithinPartitions("package", "start").mapInArrow(
        _read_spans, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame | StagedTable, **column_mapping: str
) -> DataFrame:
    """Add columns from the referenced record to each revisit, specified as ``output_name="source_column"``.

    The new columns are null for other record types and when the referenced record is missing from the input.
    """
    staged = as_staged(records).frame
    revisits = staged.where("refers_to_record IS NOT NULL")
    revisit_counts = revisits.groupBy(F.col("refers_to_record").alias("record_id")).agg(
        F.count("*").alias("revisits")
    )
    originals = attach(staged, revisit_counts, ["record_id"], "inner").dropDuplicates(
        ["record_id"]
    )
    aliased_columns = [
        F.col(column).alias(name) for name, column in column_mapping.items()
    ]
    lookup = originals.select(
        F.col("record_id").alias("refers_to_record"), "revisits", *aliased_columns
    )
    return attach(
        staged, lookup, ["refers_to_record"], weight="revisits", skip_null_keys=True
    ).drop("revisits")


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _open_package(package: str) -> pa.NativeFile:
    file_system, path = warc.resolve_uri(package)
    return file_system.open_input_file(path)


def _read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with _open_package(row["package"]) as file:
            try:
                members = [
                    row | member._asdict()
                    for member in zip_directory.read_members(file)
                ]
            except ValueError as error:
                raise ValueError(f"{row['package']}: {error}") from error
        if members:
            yield pa.RecordBatch.from_pylist(members)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for member in _iter_rows(batches):
        partial_line = b""
        try:
            for chunk in itertools.chain(_read_index_chunks(member), [b"\n"]):
                *raw_lines, partial_line = (partial_line + chunk).split(b"\n")
                if lines := [
                    line.decode(errors="replace")
                    for line in raw_lines
                    if line.strip() and line[:1] != b"!"
                ]:
                    yield pa.record_batch(
                        {"package": [member["package"]] * len(lines), "line": lines}
                    )
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{member['package']}, {member['name']}: {error}"
            ) from error


def _read_index_chunks(member: dict) -> Iterator[bytes]:
    """Yield the decompressed contents of an index member in chunks of at most ``SPAN_BYTES``."""
    if member["method"] not in (zip_directory.STORED, zip_directory.DEFLATED):
        raise ValueError(
            f"ZIP method {member['method']} is neither stored nor deflated"
        )
    with _open_package(member["package"]) as file:
        start = member["data_start"]
        end = member["data_start"] + member["data_bytes"]
        chunks = (
            file.read_at(min(SPAN_BYTES, end - offset), offset)
            for offset in range(start, end, SPAN_BYTES)
        )
        if member["method"] == zip_directory.DEFLATED:
            chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
        if member["name"].endswith(".gz"):
            chunks = _decompress_chunks(chunks, zlib.MAX_WBITS | 16)
        yield from chunks


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a stream ``SPAN_BYTES`` at a time. Handles concatenated gzip members, as usual in gzipped indexes."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, SPAN_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("the compressed stream is cut short")


def _read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package, package_rows in itertools.groupby(
        _iter_rows(batches), lambda row: row["package"]
    ):
        with _open_package(package) as file:
            for span, span_rows in itertools.groupby(
                package_rows, lambda row: row["span"]
            ):
                rows = list(span_rows)
                if span is None:
                    records = [
                        row | {"error": "the index points outside the stored archives"}
                        for row in rows
                    ]
                else:
                    offset = rows[0]["start"]
                    data = memoryview(
                        file.read_at(
                            max(row["start"] + row["length"] for row in rows) - offset,
                            offset,
                        )
                    )
                    records = [
                        row
                        | _parse_record(
                            bytes(data[row["start"] - offset :][: row["length"]])
                        )
                        for row in rows
                    ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(data: bytes) -> dict[str, object]:
    try:
        headers, payload = warc.unpack_record(data)
    except ValueError as error:
        return {"error": str(error)}
    record = {column: headers.get(header) for column, header in _WARC_HEADERS.items()}
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").rpartition(
        ":"
    )
    if record["record_type"] == "revisit":
        return record | {"payload_digest": declared_digest}
    digest = warc.payload_digest(payload)
    if (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        return {"error": "the payload does not have its declared digest"}
    return record | {"payload": payload, "payload_digest": digest}
