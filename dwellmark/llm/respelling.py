"""Normalise spelling variants in text to their canonical (root) forms.

The variants table grows with the corpus, so no task loads all of it. Each document's distinct words are joined to the
table to look up only the replacements that document needs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dwellmark.llm.rows import (
    ROW_KEY,
    stashed_column_names,
    select_with_row_key,
    stash_with_row_key,
    restore_columns,
)
from dwellmark.llm.spelling import LETTER_PATTERN
from dwellmark.llm.text import ascii_lower, null_to_empty
from dwellmark.operators.joins import attach
from dwellmark.staging import stage

_RESPELL_RESULT_TYPE = pa.struct({"text": pa.string(), "words": pa.int64()})


def respell(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each whole ``word`` from ``variants`` in ``text`` with its ``root``; add the count as ``n_respelled``.

    Uppercase and capitalised words keep their casing (ASCII only). Everything else is unchanged, including null and
    empty text, and text is never truncated. All rows and columns are preserved, including duplicates; an existing
    ``n_respelled`` is overwritten. Empty ``variants`` leave the text as is, and empty input yields an empty result.
    """
    roots = stage(
        variants.where("root <> word").select("word", "root"),
        shortest=F.min(F.length("word")),
    )
    pattern = f"{LETTER_PATTERN}{{{roots.metrics['shortest'] or 1},}}"
    tokens = select_with_row_key(
        documents,
        runs=F.array_distinct(
            F.regexp_extract_all(null_to_empty("text"), F.lit(pattern), 0)
        ),
    )
    words = tokens.select(*ROW_KEY, F.explode("runs").alias("word")).withColumn(
        "word", ascii_lower("word")
    )
    root_map = F.map_from_entries(F.collect_set(F.struct("word", "root"))).alias(
        "roots"
    )
    replacements = (
        attach(words, roots, ["word"], "inner").groupBy(*ROW_KEY).agg(root_map)
    )

    text_col = next(
        alias
        for alias, name in stashed_column_names(documents).items()
        if name.lower() == "text"
    )
    joined = attach(
        stash_with_row_key(documents),
        replacements,
        ROW_KEY,
        null_safe=True,
        weight=F.lit(1),
    )
    respelled = joined.withColumn(
        "changed",
        _respell_column(
            pattern, F.when(F.isnotnull("roots"), F.col(text_col)), F.col("roots")
        ),
    )
    output_cols = {
        text_col: F.coalesce("changed.text", text_col),
        "n_respelled": F.coalesce("changed.words", F.lit(0)),
    }
    return restore_columns(respelled.withColumns(output_cols), documents, "n_respelled")


def _respell_column(pattern: str, text: Column, roots: Column) -> Column:
    """Return a struct of the rewritten ``text`` and the number of ``words`` replaced, or null for null text."""

    @F.arrow_udf(from_arrow_type(_RESPELL_RESULT_TYPE))
    def rewrite_texts(texts: pa.Array, root_maps: pa.Array) -> pa.Array:
        pairs = (
            (value.as_py(), root_map.as_py())
            for value, root_map in zip(texts, root_maps)
        )
        return pa.array(
            [
                _respell_text(pattern, value, dict(root_map)) if value else None
                for value, root_map in pairs
            ],
            _RESPELL_RESULT_TYPE,
        )

    return rewrite_texts(text, roots)


def _respell_text(pattern: str, text: str, roots: Mapping[str, str]) -> tuple[str, int]:
    segments = re.split(f"({pattern})", text)
    n_replaced = 0
    for index in range(1, len(segments), 2):
        # Case methods on bytes are ASCII-only, which matches how the variants are grouped.
        word = segments[index].encode()
        if root := roots.get(word.lower().decode()):
            apply_case = (
                bytes.upper
                if word.isupper()
                else bytes.capitalize if word[:1].isupper() else bytes
            )
            segments[index], n_replaced = (
                apply_case(root.encode()).decode(),
                n_replaced + 1,
            )
    return "".join(segments), n_replaced
