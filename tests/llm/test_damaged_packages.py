"""Tests for packages with a corrupt or untrusted ZIP directory or index. All corruption is synthetic."""

import gzip
import io
import zipfile
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from dwellmark.errors import DataCheckError
from dwellmark.llm import archive_reader
from dwellmark.llm.zip_directory import read_members

INDEX = b"".join(
    b'org,example)/%d 1970 {"url": "http://example.org/%d"}\n' % (n, n)
    for n in range(2000)
)


def make_zip_archive(name, data, method=zipfile.ZIP_STORED):
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w", method) as package:
        package.writestr(name, data)
    return stream.getvalue()


def test_corrupt_zip64_byte_raises_or_keeps_members_in_bounds(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 4)
    archive = make_zip_archive("archive/data.warc", b"some records")
    rejected_count = 0
    for offset in range(len(archive)):
        for bad_byte in (b"\x00", b"\x05", b"\xff"):
            try:
                members = list(
                    read_members(
                        pa.BufferReader(
                            archive[:offset] + bad_byte + archive[offset + 1 :]
                        )
                    )
                )
            except ValueError:
                rejected_count += 1
            else:
                assert all(
                    member.data_start + member.data_bytes <= len(archive)
                    for member in members
                )
    assert 0 < rejected_count < 3 * len(archive)


@pytest.mark.parametrize(
    ("data", "method", "complaint"),
    [
        (gzip.compress(INDEX)[:3000], zipfile.ZIP_STORED, "cut short"),
        (b"no gzip at all", zipfile.ZIP_DEFLATED, "header"),
        (gzip.compress(INDEX), zipfile.ZIP_BZIP2, "method 12"),
    ],
    ids=["cut", "not_gzip", "bzip2"],
)
def test_unreadable_index_raises_error_with_file_name(
    spark, tmp_path, data, method, complaint
):
    (tmp_path / "bad.wacz").write_bytes(
        make_zip_archive("indexes/index.cdxj.gz", data, method)
    )
    with pytest.raises(
        PythonException, match=f"bad.wacz, indexes/index.cdxj.gz: .*{complaint}"
    ):
        archive_reader.read_index(
            archive_reader.find_packages(spark, str(tmp_path))
        ).collect()


def test_missing_index_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "bare.wacz").write_bytes(
        make_zip_archive("archive/data.warc", b"some records")
    )
    with pytest.raises(
        DataCheckError, match="bare.wacz points at its archive archive/data.warc"
    ):
        archive_reader.read_index(archive_reader.find_packages(spark, str(tmp_path)))


def test_highly_compressed_index_is_decompressed_in_bounded_chunks():
    blank_lines = b"\n" * 40 * archive_reader.SPAN_BYTES
    chunks = list(
        archive_reader._decompress_chunks(
            [gzip.compress(blank_lines) * 2], zlib.MAX_WBITS | 16
        )
    )
    assert max(map(len, chunks)) <= archive_reader.SPAN_BYTES
    assert b"".join(chunks) == blank_lines * 2


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.tuples(st.binary(max_size=8), st.integers(0, 70_000)), max_size=4),
    st.integers(1, 600),
)
def test_decompression_is_independent_of_member_and_chunk_boundaries(runs, chunk_size):
    members = [pattern * repeats for pattern, repeats in runs]
    compressed = b"".join(map(gzip.compress, members))
    chunks = [
        compressed[offset : offset + chunk_size]
        for offset in range(0, len(compressed), chunk_size)
    ]
    assert b"".join(
        archive_reader._decompress_chunks(chunks, zlib.MAX_WBITS | 16)
    ) == b"".join(members)
