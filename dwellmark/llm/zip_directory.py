"""List the members of a ZIP file using range reads, following the PKWARE APPNOTE specification."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """The signature and ``struct`` format of a ZIP record type. Unused fields are skipped as padding."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(
                f"the ZIP record {self.signature or 'of extra fields'} is missing or cut short"
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(_read_range(file, self.size, offset), 0)


_END = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<10xH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_EXTRA_FIELD = _RecordLayout(b"", "<HH")
_ZIP64_EXTRA_ID = 1
# A 32-bit field with all bits set means the actual value is stored in a ZIP64 field.
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """The name, compression method and byte range of a ZIP member."""

    name: str
    method: int
    data_start: int
    data_bytes: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in directory order. Raise ``ValueError`` if the file is truncated, corrupt or not a ZIP file."""
    directory = _read_range(file, *_find_central_directory(file))
    pos = 0
    while pos < len(directory):
        method, data_size, file_size, name_len, extra_len, comment_len, offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + name_len
        _, data_size, offset = _resolve_zip64_values(
            (file_size, data_size, offset), directory[extra_pos : extra_pos + extra_len]
        )
        # The local header has its own name and extra fields, whose lengths may differ from the central directory's.
        data_start = offset + _LOCAL_HEADER.size + sum(_LOCAL_HEADER.read(file, offset))
        _check_bounds(file, data_size, data_start)
        yield Member(
            directory[name_pos:extra_pos].decode(errors="replace"),
            method,
            data_start,
            data_size,
        )
        pos = extra_pos + extra_len + comment_len


def _check_bounds(file: pa.NativeFile, length: int, offset: int) -> None:
    if offset + length > file.size():
        raise ValueError(
            f"the ZIP directory names {length} bytes at {offset}, beyond the end of the file"
        )


def _read_range(file: pa.NativeFile, length: int, offset: int) -> bytes:
    _check_bounds(file, length, offset)
    return file.read_at(length, offset)


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    tail_len = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_len, file.size() - tail_len)
    search_end = max(0, len(tail) - _END.size + len(_END.signature))
    while (pos := tail.rfind(_END.signature, 0, search_end)) >= 0:
        length, offset, comment_len = _END.unpack(tail, pos)
        # The signature can also appear inside the archive comment; the real record's comment ends at EOF.
        if pos + _END.size + comment_len == len(tail):
            locator_pos = pos - _ZIP64_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                _ZIP64_LOCATOR.signature, locator_pos
            ):
                length, offset = _ZIP64_END.read(
                    file, *_ZIP64_LOCATOR.unpack(tail, locator_pos)
                )
            return length, offset
        search_end = pos
    raise ValueError("no ZIP directory at the end of the file")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace sentinel values, in order, with the 64-bit values from the ZIP64 extra field."""
    pos = 0
    while pos + _EXTRA_FIELD.size <= len(extra):
        field_id, field_len = _EXTRA_FIELD.unpack(extra, pos)
        pos += _EXTRA_FIELD.size
        if field_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                _RecordLayout(b"", f"<{values.count(_ZIP64_SENTINEL)}Q").unpack(
                    extra[: pos + field_len], pos
                )
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += field_len
    return list(values)
