"""Tests for archive round trips and interoperability with other readers and writers."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dwellmark.llm import warc
from dwellmark.llm.archive_reader import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from dwellmark.llm.archive_writer import ArchiveConfig, write_archives
from dwellmark.llm.jobs import archive_pages
from dwellmark.llm.zip_directory import read_members
from dwellmark.sources.tables import create_small_table
from tests.llm.samples import prose, sort_rows, with_conflicting_columns

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
# Synthetic pages, some of which mimic WARC record framing.
PAGES = [
    (7, "https://www.example.org/a?b#c", "<p>same</p>"),
    (3, "https://example.org/x y\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, "https://example.org/x y\r\nWARC-Type: revisit", "<p>same</p>"),
    (None, "https://example.org/no-id", "<p>same</p>"),
    (4, None, None),
    (5, "not a url", ""),
    (
        6,
        "https://example.org/ü {",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀\x00",
    ),
    (8, "https://example.org/long", prose(1, 200_000)),
    *[(100 + n, f"https://example.net/{n}", prose(n % 3)) for n in range(30)],
]


def write_pages(directory, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pages = pa.Table.from_pylist([dict(zip(PAGE_COLUMNS, row)) for row in rows], schema)
    pq.write_table(pages, directory / "pages.parquet")
    return str(directory)


def expected_listing(revisit_from_bytes):
    listing = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            other
            for other, _, text in PAGES
            if (text or "") == (html or "") and other is not None
        )
        kind = (
            ("response", None)
            if page_id == first_id or len(payload) < revisit_from_bytes
            else ("revisit", first_id)
        )
        listing.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *kind,
            )
        )
    return sort_rows(listing)


def test_archive_pages_lists_every_page(spark, tmp_path, either_plan):
    listing = archive_pages(
        spark,
        write_pages(tmp_path, PAGES),
        f"{tmp_path}/out put",
        ArchiveConfig(package_records=10),
    )
    assert sort_rows(listing.collect()) == expected_listing(0)
    assert len(list(tmp_path.rglob("*.wacz"))) >= 4


def test_small_payloads_are_always_responses(spark, tmp_path):
    listing = archive_pages(
        spark,
        write_pages(tmp_path, PAGES),
        packaging=ArchiveConfig(revisit_from_bytes=12),
    )
    assert sort_rows(listing.collect()) == expected_listing(12)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert archive_pages(spark, write_pages(tmp_path, [])).collect() == []


def test_payloads_round_trip_and_packages_are_readable_by_stdlib(spark, tmp_path):
    packages = write_archives(
        with_conflicting_columns(create_small_table(spark, PAGES, PAGE_COLUMNS)),
        str(tmp_path),
    )
    records = resolve_revisits(read_records(read_index(packages)), original="payload")
    pages = records.selectExpr("bigint(page_id)", "string(coalesce(payload, original))")
    assert sort_rows(pages.collect()) == sort_rows(
        [(page_id, html or "") for page_id, _, html in PAGES]
    )

    record_count = 0
    for path in tmp_path.rglob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            index_lines = package.read("indexes/index.cdxj").splitlines()
            assert index_lines == sorted(index_lines)
            record_count += gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"\r\nWARC-Record-ID: <urn:"
            )
    assert record_count == len(PAGES)


@pytest.mark.parametrize("zip64", [False, True])
def test_read_members_supports_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        # Force zipfile to write every ZIP64 field, as it would for files over 4 GiB.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {"tiny": b"abc", "größer/file": b"x" * 1000, "empty": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 is the signature of the last record"
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == zip64
    if zip64:
        eocd_offset = data.index(b"PK\x05\x06")
        data = data[: eocd_offset + 12] + b"\xff" * 8 + data[eocd_offset + 20 :]
    members = read_members(pa.BufferReader(data))
    assert {
        member.name: data[member.data_start :][: member.data_bytes]
        for member in members
    } == contents
    with pytest.raises(ValueError, match="no ZIP directory"):
        list(read_members(pa.BufferReader(data[:500])))


def test_reads_external_package_with_plain_warc_compressed_indexes_and_corrupt_entries(
    spark, tmp_path
):
    def make_record(payload, digest_input):
        headers = {
            "WARC-Type": "resource",
            "WARC-Payload-Digest": f"sha1:{warc.payload_digest(digest_input)}",
        }
        return gzip.decompress(warc.pack_record(headers, payload))

    def index_line(offset, length, filename="a.warc"):
        return f"org,example)/ 2020 {json.dumps({'offset': offset, 'length': length, 'filename': filename})}\n".encode()

    # The second record and the last three index lines are intentionally corrupt.
    valid = make_record(b"sound", b"sound")
    corrupt = make_record(b"altered", b"original")
    bad_lines = (
        index_line(3, 40) + index_line(0, 10**6) + index_line(0, 5, "absent.warc")
    )
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as package:
        package.writestr(
            "indexes/a.cdx.gz",
            gzip.compress(b"!meta 0 {}\n") + gzip.compress(index_line(0, len(valid))),
        )
        package.writestr(
            "indexes/b.cdxj",
            index_line(len(valid), len(corrupt)) + bad_lines.strip(),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/a.warc", valid + corrupt)
    records = read_records(read_index(find_packages(spark, f"{tmp_path}/*.wacz")))
    errors = [
        "the payload does not have its declared digest",
        "not a whole WARC record",
    ]
    errors += ["the index points outside the stored archives"] * 2
    expected = [(b"sound", None), *[(None, error) for error in errors]]
    assert sort_rows(records.select("payload", "error").collect()) == sort_rows(
        expected
    )
