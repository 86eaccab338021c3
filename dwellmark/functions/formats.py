"""Strict JSON and CSV parsing for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike

BYTE_ORDER_MARK = "\ufeff"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'


def parse_json_array(text: ColumnLike, schema: str, path: str = "") -> Column:
    """Parse the JSON array at ``path`` (such as ``.documents``) using the given schema.

    Return null for truncated JSON or trailing content, where ``from_json`` would return a partial result. Elements
    that do not match the schema become null without affecting the others. Duplicate keys are allowed.
    """
    variant = F.try_parse_json(text)
    # The variant parser rejects duplicate keys, so fall back to splitting the array and parsing each element.
    elements = F.from_json(F.get_json_object(text, f"${path}"), "array<string>")
    fallback = F.transform(
        elements,
        lambda element: F.get(F.from_json(F.format_string("[%s]", element), schema), 0),
    )
    array = F.when(F.isnull(variant), fallback).otherwise(
        F.try_variant_get(variant, f"${path}", schema)
    )
    return F.when(_is_single_json_value(text), array)


def _is_single_json_value(text: ColumnLike) -> Column:
    """Check that the text is exactly one JSON value.

    Parsers stop after the first value, so the text is wrapped in an array with a trailing sentinel. The sentinel is
    the text's own MD5 digest, which the input cannot spoof.
    """
    digest = F.md5(text)
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return F.slice(items, 2, 2) == F.array(digest)


def parse_csv_fields(line: ColumnLike) -> Column:
    """Parse a CSV line into unquoted fields. Return null for unbalanced quotes, which ``from_csv`` would accept.

    Only lines containing a quote need the field regex; all others are split on commas.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD}),"), 1
    )
    has_balanced_quotes = F.rlike(line, F.lit(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"))
    unquoted_fields = F.when(has_balanced_quotes, F.transform(raw_fields, _unquote))
    return F.when(F.contains(line, F.lit('"')), unquoted_fields).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
