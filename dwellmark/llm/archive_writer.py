"""Write web pages to WACZ packages (zipped WARC archives), deduplicating payloads."""

from __future__ import annotations

import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.llm import warc
from dwellmark.llm.text import encode_utf8
from dwellmark.operators.joins import attach
from dwellmark.sources import files
from dwellmark.sources.outputs import write_table

ARCHIVE_NAME = "data.warc.gz"
# WARC 1.1 profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive settings. Packages roll over at the byte or record limit; the latter bounds the in-memory index sort."""

    # Minimum payload size for deduplication. Smaller payloads are always stored in full.
    revisit_from_bytes: int = 0
    package_bytes: int = 2**30
    package_records: int = 200_000
    # WARC-Date for all records, since pages have no timestamp.
    captured_at: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame, folder: str, packaging: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row. Return each ``package`` URI and its ``records`` count.

    Among pages with identical payloads, the one with the smallest id is written as a ``response`` and the rest as
    ``revisit`` records. Null ids sort last, and ties are broken by URL. Exact duplicates of that first page are also
    responses. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. Other columns are ignored, and empty input produces no packages. Pages are never split
    or truncated.

    Each task attempt writes to unique file names, and only attempts that Spark commits appear in the folder's
    ``manifest`` table. Read only the packages listed there, since a lost executor may leave orphaned files.
    """
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    payloads = pages.select(
        "page_id", url.alias("url"), encode_utf8("html").alias("payload")
    )
    # Deduplicate on SHA-256. SHA-1 has known collisions, so it is only used for the digests written to the archive.
    hashed = payloads.withColumn("content", F.sha2("payload", 256))
    captures = hashed.withColumn("record_id", _record_id("page_id", "url", "content"))
    first_capture = F.min(
        F.struct(F.isnull("page_id"), "page_id", "url", "record_id")
    ).alias("first")
    eligible = captures.where(F.length("payload") >= packaging.revisit_from_bytes)
    duplicates = (
        eligible.groupBy("content")
        .agg(first_capture, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original_expr = "if(first.record_id <> record_id, struct(first.record_id, first.url), NULL) AS original"
    records = attach(captures, duplicates, ["content"], weight="copies")
    write_partition = partial(
        _write_packages,
        files.qualified(pages.sparkSession, f"{folder}/packages"),
        packaging,
    )
    output_df = records.selectExpr(
        "page_id", "url", "record_id", "payload", original_expr
    )
    return write_table(
        output_df.mapInArrow(write_partition, "package string, records bigint"),
        f"{folder}/manifest",
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference a response that is not yet written."""
    hex_digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_packages(
    folder: str, packaging: ArchiveConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = warc.resolve_uri(folder)
    file_system.create_dir(path)
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch.slice(i, 256).to_pylist()
    )
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.wacz"
        with file_system.open_output_stream(
            f"{path}/{filename}", buffer_size=2**20
        ) as stream:
            with zipfile.ZipFile(stream, "w") as package:
                record_count = _write_package_contents(
                    package, itertools.chain([first_page], pages), packaging
                )
        yield pa.record_batch(
            {"package": [f"{folder}/{filename}"], "records": [record_count]}
        )


def _write_package_contents(
    package: zipfile.ZipFile, pages: Iterator[dict[str, Any]], packaging: ArchiveConfig
) -> int:
    """Write pages up to the package limits, followed by the index and ``datapackage.json``. Return the record count."""
    index_lines: list[bytes] = []
    timestamp = "".join(filter(str.isdigit, packaging.captured_at))

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = _escape_header_url(page["url"])
            digest = f"sha1:{warc.payload_digest(page['payload'])}"
            record = _build_record(page, url, digest, packaging.captured_at)
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": "200",
            }
            entry |= {
                "digest": digest,
                "length": str(len(record)),
                "offset": str(offset),
                "filename": ARCHIVE_NAME,
            }
            index_lines.append(
                f"{warc.index_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)
            yield record
            if (
                offset >= packaging.package_bytes
                or len(index_lines) >= packaging.package_records
            ):
                return

    resources = [_add_member(package, f"archive/{ARCHIVE_NAME}", generate_records())]
    resources.append(_add_member(package, "indexes/index.cdxj", sorted(index_lines)))
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    _add_member(
        package, "datapackage.json", [json.dumps(descriptor, indent=2).encode()]
    )
    return len(index_lines)


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, Any]:
    """Write a ZIP member uncompressed to allow range reads, and return its ``datapackage.json`` resource entry."""
    checksum, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            checksum.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }


def _build_record(
    page: dict[str, Any], url: str, digest: str, captured_at: str
) -> bytes:
    original = page["original"]
    http_headers = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return warc.pack_record(headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": captured_at,
    }
    return warc.pack_record(headers | revisit_headers, http_headers)


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
