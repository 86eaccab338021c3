"""Text helpers that tokenize consistently in Spark SQL and Python UDFs.

Words are delimited by ASCII whitespace: space and codes 9 to 13. This matches both ``\\s`` in Spark's regular
expressions and the behaviour of ``bytes.split``. Null text is treated as an empty string.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dwellmark.functions.columns import ColumnLike, as_column

_WORD = r"\S+"
_WORD_END = r"(?<=\S)(?=\s)"


def null_to_empty(text: ColumnLike) -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def encode_utf8(text: ColumnLike) -> Column:
    """Encode the text as UTF-8 bytes."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: ColumnLike) -> Column:
    """Split the text into an ordered array of words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(_WORD), 0)


def has_words(text: ColumnLike) -> Column:
    """Return whether the text contains at least one word."""
    return null_to_empty(text).rlike(_WORD)


def first_words(text: ColumnLike, num_words: Column) -> Column:
    """Truncate the text after its first ``num_words`` words, preserving whitespace."""
    return F.array_join(
        F.slice(F.split(null_to_empty(text), _WORD_END), 1, num_words.cast("int")), ""
    )


def map_texts(
    func: Callable[[bytes], Any], return_type: pa.DataType, text: ColumnLike
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF, converting one value to Python at a time."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    return apply_to_batch(encode_utf8(text))
