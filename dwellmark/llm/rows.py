"""Document row keys, and helpers that protect input columns from name collisions.

Most operators reduce each document to a narrow result row and shuffle only those rows. Results are keyed by ``doc_id``
and a hash of the full input row, so they can be joined back even if ids are null or duplicated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, alias_columns, row_hash
from dwellmark.llm.positions import row_position, filter_by_position
from dwellmark.operators.joins import attach
from dwellmark.staging import stage

ROW_KEY = ("doc_id", "row_hash")


def select_with_row_key(documents: DataFrame, **columns: Column) -> DataFrame:
    """Select ``doc_id``, ``row_hash`` and the given columns for each document."""
    return documents.select(
        "doc_id", row_hash(documents).alias("row_hash"), *alias_columns(columns)
    )


def stash_columns(frame: DataFrame, *drop_cols: str, **extra_cols: Column) -> DataFrame:
    """Drop ``drop_cols``, give the other columns numbered aliases to avoid collisions, and append ``extra_cols``."""
    stashed_cols = [
        F.col(ident(name)).alias(alias)
        for alias, name in stashed_column_names(frame.drop(*drop_cols)).items()
    ]
    return frame.select(*stashed_cols, *alias_columns(extra_cols))


def stashed_column_names(frame: DataFrame) -> dict[str, str]:
    """Map each alias assigned by :func:`stash_columns` to the original column name."""
    return {f"_given_{position}": name for position, name in enumerate(frame.columns)}


def restore_columns(
    stashed: DataFrame, original: DataFrame, *extra_cols: str
) -> DataFrame:
    """Undo :func:`stash_columns`, keeping ``extra_cols``, which replace original columns of the same name."""
    restored_cols = [
        F.col(alias).alias(name)
        for alias, name in stashed_column_names(original).items()
        if name.lower() not in extra_cols
    ]
    return stashed.select(*restored_cols, *extra_cols)


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents for which ``kept`` is false in ``decisions``, preserving all columns.

    Documents read directly from Parquet are filtered during the scan; others are anti-joined to the rejected keys.
    """
    rejected = decisions.where("NOT kept").select(*ROW_KEY)
    position = row_position(documents)
    keyed = (
        stash_with_row_key(documents)
        if position is None
        else select_with_row_key(documents, position=position)
    )
    remaining = attach(
        keyed, rejected, ROW_KEY, "left_anti", null_safe=True, weight=F.lit(1)
    )
    return (
        restore_columns(remaining, documents)
        if position is None
        else filter_by_position(documents, remaining)
    )


def select_distinct_documents(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return the documents in ``selected_keys``, deduplicated, using the same strategy as :func:`filter_documents`.

    ``selected_keys`` has one row per key, with the number of matching documents in ``rows``.
    """
    staged = stage(selected_keys, repeats=F.count_if(F.col("rows") > 1))
    semi_join = partial(
        attach, on=ROW_KEY, how="left_semi", null_safe=True, weight="rows"
    )
    if (position := row_position(documents)) is not None:
        positions = semi_join(select_with_row_key(documents, position=position), staged)
        return filter_by_position(
            documents,
            positions.groupBy(*ROW_KEY).agg(F.min("position").alias("position")),
        )
    matched = semi_join(stash_with_row_key(documents), staged.where("rows = 1"))
    if staged.metrics["repeats"]:
        matched = matched.union(
            semi_join(
                stash_with_row_key(documents), staged.where("rows > 1")
            ).dropDuplicates(list(ROW_KEY))
        )
    return restore_columns(matched, documents)


def stash_with_row_key(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Stash the document columns, then add the row key and ``extra_cols``."""
    return stash_columns(
        documents, doc_id=F.col("doc_id"), row_hash=row_hash(documents), **extra_cols
    )
