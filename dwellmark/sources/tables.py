"""Input table readers. Each table is ``<name>.parquet`` in a data directory, as a single file or a directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.errors import InputError
from dwellmark.functions.columns import ident
from dwellmark.sources import files
from dwellmark.sources.schemas import TABLES, Columns, to_ddl

ROW_GROUP_BYTES = 128 * 2**20
MIN_REPARTITION_BYTES = 256 * 2**10


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table, raising ``InputError`` if it does not exist."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"Input table {name} is missing: nothing at {path}")
    return path


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Set ``spread`` to repartition it as needed for CPU-heavy jobs."""
    df = spark.read.schema(to_ddl(TABLES[name])).parquet(
        resolve_table_path(spark, data_dir, name)
    )
    return repartition_for_parallelism(df, scan=df) if spread else df


def repartition_for_parallelism(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Repartition ``df`` by its first column if the input files of ``scan`` would leave most cores idle.

    A Parquet row group is read by one task, however many cores there are. Larger tables are never shuffled for this.
    """
    size_bytes = int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_REPARTITION_BYTES,
    )
    leaves_cores_idle = num_tasks >= 2 * max(
        1, size_bytes // ROW_GROUP_BYTES
    ) and num_tasks >= 2 * len(scan.inputFiles())
    return (
        df.repartition(num_tasks, F.col(ident(df.columns[0])))
        if leaves_cores_idle
        else df
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that report on the actual schema."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test sales with an ``is_test`` flag. The price is null for test sales."""
    flagged_test_df = test_df.withColumn("is_test", F.lit(1))
    return train_df.withColumn("is_test", F.lit(0)).unionByName(
        flagged_test_df, allowMissingColumns=True
    )


def split_train_test(sales_df: DataFrame) -> dict[str, DataFrame]:
    """Split the combined sales into ``train`` and ``test`` by the ``is_test`` flag."""
    return {
        "train": sales_df.where("is_test = 0"),
        "test": sales_df.where("is_test = 1"),
    }


def read_sales(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read and union the training and test sales tables."""
    return union_train_test(
        *[
            read_table(spark, data_dir, name, spread)
            for name in ("deals_train", "deals_test")
        ]
    )


def list_existing_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the input tables present in ``data_dir``."""
    return [
        name for name in TABLES if files.exists(spark, f"{data_dir}/{name}.parquet")
    ]


def validate_inputs(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise an ``InputError`` listing every missing table, missing column and type mismatch, if there are any."""
    errors = []
    for name in table_names:
        try:
            actual_types = dict(read_with_inferred_schema(spark, data_dir, name).dtypes)
        except InputError as error:
            errors.append(str(error))
            continue
        errors += [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in TABLES[name].items()
            if actual_types.get(column, "").removesuffix("_ntz")
            != expected_type.removesuffix("_ntz")
        ]
    if errors:
        raise InputError("; ".join(errors))


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients, that can be read without a Python worker."""
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(columns))


def create_ranked_table(
    spark: SparkSession,
    rows: Sequence[Sequence[Any]],
    columns: Columns,
    rank_col: str,
    by: str,
    descending: bool = False,
) -> DataFrame:
    """Like :func:`create_small_table`, adding a 1-based ``rank_col`` ordered by the numeric column ``by``.

    Nulls sort last, and ties are broken by the first column.
    """
    sort_index = list(columns).index(by)
    sign = -1 if descending else 1
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[sort_index] is None,
            sign * (row[sort_index] or 0),
            row[0],
        ),
    )
    return create_small_table(
        spark,
        [(*row, rank) for rank, row in enumerate(sorted_rows, 1)],
        {**columns, rank_col: "int"},
    )
