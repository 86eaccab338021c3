"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from typing import Any

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.sources.tables import create_small_table

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string", "source": "string"}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row_hash size kept draw shard slot fingerprint signature terms rows host copy _block _given_0".split()
_SYLLABLES = "ka ro mi tun le sa vor ni pe dal ö ç".split()
_LEXICON = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_FREQUENCIES = [1 / (rank + 5) for rank in range(len(_LEXICON))]


def prose(seed: int, length: int = 120) -> str:
    """Lines of invented words, some far more frequent than others."""
    words = random.Random(seed).choices(_LEXICON, _FREQUENCIES, k=length)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, length, 12)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as a plain Python reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return documents with nulls in each column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (-1, None, "odd"),
        (-2, "", "odd"),
        (-3, " \t\r\n\v\f", None),
        (-4, "Lone", "odd"),
        (-5, "no\u00a0break\u2003em\x1cfile ÄÖ 😀 e\u0301 \x00", "Ünïcode"),
        (-6, prose(-6, 30_000), "odd"),
        (-7, "x" * 100_000, "odd"),
        (None, prose(1001), "odd"),
        (None, prose(1002), None),
        (-8, prose(1003), "odd"),
        (-8, prose(1003), "odd"),
        (-8, prose(1004), "odd"),
    ]


def documents(spark: SparkSession, rows: Sequence[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` rows."""
    return create_small_table(spark, rows, DOCUMENT_COLUMNS).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus a column with a dotted name and a map column."""
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return df.withColumns(extra_columns | {"tags": F.expr("map('k', 1)")})


def sort_rows(rows: Sequence[Sequence[Any]]) -> list[tuple[Any, ...]]:
    """Sort rows in a null-safe way for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def reference_xxhash64(*parts: bytes) -> int:
    """Compute Spark's ``xxhash64`` of the byte-encoded values as an unsigned integer."""
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value


def to_little_endian(value: int, num_bytes: int = 8) -> bytes:
    """Encode an ``int`` or ``bigint`` as little-endian bytes."""
    return (value % 256**num_bytes).to_bytes(num_bytes, "little")


def uniform(hash_value: int, bit_offset: int = 12, num_bits: int = 52) -> float:
    """Map a bit range of a hash to a uniform value in (0, 1)."""
    return ((hash_value >> bit_offset) % 2**num_bits + 0.5) / 2**num_bits
