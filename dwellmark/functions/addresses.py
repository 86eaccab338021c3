"""Column expressions for building and parsing addresses used in geocoding requests and responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column
from dwellmark.functions.text import has_text, word, words

ADDRESS_PARTS = ("region", "road", "lot")
# Last syllables of neighbourhood names.
NEIGHBOURHOOD_SUFFIXES = ("동", "가", "로")
NEIGHBOURHOOD_WORD_INDEX = 2


def compose_address(region: ColumnLike, *details: ColumnLike) -> Column:
    """Join the region and first non-blank detail with a space, without trimming; null if all details are blank."""
    detail = F.coalesce(
        *[F.when(has_text(detail), as_column(detail)) for detail in details]
    )
    return F.concat(region, F.lit(" "), detail)


def remove_neighbourhood(address: ColumnLike) -> Column:
    """Remove the neighbourhood from an address, if present, since official road addresses omit it."""
    has_neighbourhood = F.right(word(address, NEIGHBOURHOOD_WORD_INDEX), F.lit(1)).isin(
        *NEIGHBOURHOOD_SUFFIXES
    )
    remaining_words = F.filter(
        words(address), lambda _, index: index != NEIGHBOURHOOD_WORD_INDEX
    )
    return F.when(has_neighbourhood, F.array_join(remaining_words, " ")).otherwise(
        as_column(address)
    )


def extract_address_numbers(address: ColumnLike) -> Column:
    """Extract lot and street numbers, such as ``12-3``, in order of appearance."""
    return F.regexp_extract_all(address, F.lit("[0-9-]+"), 0)
