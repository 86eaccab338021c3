"""Lossless CSV readers and writers that preserve blanks, quotes, line breaks and leading zeros."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.errors import InputError
from dwellmark.functions.columns import ident
from dwellmark.functions.formats import BYTE_ORDER_MARK
from dwellmark.sizing import task_rows
from dwellmark.sources import files
from dwellmark.sources.schemas import Columns, to_ddl
from dwellmark.sources.tables import split_train_test
from dwellmark.sources.writers import open_writers
from dwellmark.staging import MetricsObserver

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write a folder of CSV files, each with a header, and return the number of rows written.

    Multiline CSV files are not splittable, so each file is capped at the per-task row limit.
    """
    observer = MetricsObserver(frame, rows=F.expr("count(*)"))
    with open_writers(frame.sparkSession):
        _writer(observer.frame).partitionBy(*partition_by).csv(path)
    return observer.read()["rows"]


def write_sorted_csv(
    frame: DataFrame, path: str, order_by: str, columns: Sequence[str]
) -> None:
    """Write ``columns`` as CSV files that are globally sorted by ``order_by`` when read in filename order."""
    _writer(frame.orderBy(order_by).select(*columns)).csv(path)


def write_train_and_test_csv(sales: DataFrame, folder: str) -> dict[str, int]:
    """Write the combined sales to ``train`` and ``test`` under ``folder``, and return the row count of each split."""
    splits = split_train_test(sales)
    writes = [partial(write_csv, df, f"{folder}/{name}") for name, df in splits.items()]
    return dict(zip(splits, run_concurrently(sales.sparkSession, *writes)))


def write_report(report: DataFrame, path: str, order_by: str) -> None:
    """Write a small report as a single CSV file, with the byte-order mark that spreadsheets need to display Korean."""
    column = report.columns[0]
    ordered = (
        report.repartition(1)
        .sortWithinPartitions(order_by)
        .withColumnRenamed(column, BYTE_ORDER_MARK + column)
    )
    ordered.write.options(**_DIALECT).csv(path)


def read_typed_csv(
    spark: SparkSession, path: str, columns: Columns, empty_is_null: bool = False
) -> DataFrame:
    """Read CSV files written by this module, using an explicit schema.

    Null is written as an empty field and an empty string as ``""``. Set ``empty_is_null`` to read both as null, as
    most other tools do.
    """
    # Using a Unicode noncharacter as nullValue stops Spark from parsing "" as null.
    null_value = "" if empty_is_null else "\uffff"
    reader = spark.read.options(
        **_DIALECT, multiLine=True, lineSep="\n", nullValue=null_value, mode="FAILFAST"
    )
    return reader.schema(to_ddl(columns)).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[int | str, str] | None = None,
    columns: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with schema inference.

    ``types`` overrides inferred types by column name or 0-based position. Overrides apply at parse time, because a
    later cast could not restore a phone number's leading zero. If ``columns`` is given, only those are parsed.
    ``multi_line`` allows line breaks inside quoted values, but each file is then read by a single task.
    """
    if not files.find(spark, path):
        raise InputError(f"CSV input is missing: nothing at {path}")
    overrides = types or {}
    dialect = _DIALECT | {"multiLine": multi_line}
    inferred = spark.read.options(**dialect, inferSchema=True).csv(path).dtypes
    unknown_columns = set(overrides) - {
        key for index, (name, _) in enumerate(inferred) for key in (index, name)
    }
    if unknown_columns:
        raise InputError(f"{path} has no columns {sorted(map(str, unknown_columns))}")
    schema = {
        name: overrides.get(name, overrides.get(index, dtype))
        for index, (name, dtype) in enumerate(inferred)
    }
    df = spark.read.options(**dialect).schema(to_ddl(schema)).csv(path)
    return df.select(*map(ident, columns)) if columns else df


def _writer(frame: DataFrame) -> DataFrameWriter:
    return frame.write.options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=task_rows(frame.sparkSession)
    )
