"""Working through arrays within a row, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so long arrays are scanned in pieces of this many values.
_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once however often, and in whatever loop, the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Per place of an array of non-negative integers: all earlier values combined, such as their sum; 0 for none."""

    def scan(items: Column, start: Column) -> Column:
        def extended(so_far: Column, item: Column) -> Column:
            return F.concat(so_far, F.array(combine(F.element_at(so_far, -1), item)))

        return F.slice(F.aggregate(items, F.array(start), extended), 1, F.size(items))

    def cut(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_CHUNK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, _CHUNK_SIZE))

    def scan_pieces(pieces: Column) -> Column:
        totals = F.transform(
            pieces,
            lambda piece: F.aggregate(piece, F.lit(0), lambda a, b: combine(a, b)),
        )
        return F.flatten(
            F.zip_with(pieces, let(totals, lambda each: scan(each, F.lit(0))), scan)
        )

    return let(let(values, cut), scan_pieces)
