"""Helpers for WARC 1.1 records, CDXJ index entries and executor-side access to archive files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Mapping

from pyarrow import fs

_HEADER_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_URL_PARTS_PATTERN = re.compile(r"[^:/]*://(?:www\.)?([^/?#]*)([^#]*)")


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (shared mount, HDFS, S3, GCS or Azure) to a file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the conventional payload identifier in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def index_key(url: str) -> str:
    """Return the URL's SURT-style index sort key, with the host reversed, e.g. ``org,example)/page``."""
    parts = _URL_PARTS_PATTERN.match(url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else url.lower()
    )


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member to allow random access. Null headers are omitted."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + _HEADER_END + block + _HEADER_END, compresslevel=1, mtime=0
    )


def unpack_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers (with lowercase names) and payload (the content block minus any HTTP headers).

    The record may be gzipped or uncompressed. Raises ``ValueError`` if it is corrupt or truncated.
    """
    try:
        record = (
            zlib.decompress(data, zlib.MAX_WBITS | 16)
            if data.startswith(_GZIP_MAGIC)
            else data
        )
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    header_bytes, _, body = record.partition(_HEADER_END)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ValueError("not a whole WARC record")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_HEADER_END)[2] if is_http else block
