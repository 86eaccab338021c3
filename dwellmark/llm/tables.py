"""Read the input tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmark.errors import InputError
from dwellmark.sources.tables import (
    read_with_inferred_schema,
    repartition_for_parallelism,
)

# Columns required by the operators. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "source"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns, repartitioning it if it has too few files to use all cores."""
    df = read_with_inferred_schema(spark, data_dir, table_name)
    if missing := [
        column for column in REQUIRED_COLUMNS[table_name] if column not in df.columns
    ]:
        raise InputError(f"Input table {table_name} lacks {', '.join(missing)}")
    return repartition_for_parallelism(df, scan=df)
