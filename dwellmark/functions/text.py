"""Tokenization, blank checks and keyword matching. Uses Unicode whitespace, including tabs and ideographic spaces."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike

_SPACE = r"\p{IsWhite_Space}"
_NON_SPACE = r"\P{IsWhite_Space}"


def words(text: ColumnLike) -> Column:
    """Split text on whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(f"{_NON_SPACE}+"), 0)


def normalize_text(text: ColumnLike) -> Column:
    """Normalize text to Unicode NFC, then trim and collapse whitespace."""
    # Spark has no built-in NFC function, so call its bundled ICU library to avoid a Python UDF.
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.isnotnull(text), F.array_join(words(nfc_text), " "))


def word(text: ColumnLike, index: int) -> Column:
    """Return the word at a 0-based index, or null if the index is out of range."""
    skip_pattern = f"{_NON_SPACE}++{_SPACE}++" * index
    return F.get(
        F.regexp_extract_all(
            text, F.lit(rf"\A{_SPACE}*+{skip_pattern}({_NON_SPACE}++)"), 1
        ),
        0,
    )


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text; false for null."""
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))


def has_text(text: ColumnLike) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return matches(text, _NON_SPACE)


def contains_any(text: ColumnLike, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a literal, case-insensitive substring."""
    # Most keywords are Korean and have no case, so a plain substring search is equivalent to a regex and faster.
    conditions = [
        (
            F.contains(text, F.lit(keyword))
            if keyword.lower() == keyword.upper()
            else F.rlike(text, F.lit(f"(?iu){re.escape(keyword)}"))
        )
        for keyword in keywords
    ]
    return F.isnotnull(text) & reduce(operator.or_, conditions, F.lit(False))


def text_length(text: ColumnLike) -> Column:
    """Return the text length in code points; 0 for null."""
    return F.coalesce(F.length(text), F.lit(0))
