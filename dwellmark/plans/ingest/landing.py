"""Ingest a landing directory of CSV files into the input tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.errors import InputError
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.plans.ingest.deliveries import delivered_lines, store_deal_lines
from dwellmark.sources.csv import read_csv
from dwellmark.sources.deal_files import parse_deal_lines
from dwellmark.sources.outputs import run_folder
from dwellmark.sources.schemas import TABLES
from dwellmark.sources.tables import read_sales, split_train_test

# Required CSV headers for each reference table, mapped to their target column names.
REFERENCE_HEADERS = {
    "subway_stations": {"위도": "lat", "경도": "lon"},
    "bus_stops": {"X좌표": "lon", "Y좌표": "lat"},
    "loan_rates": {"month": "rate_month", "loanrate": "loanrate"},
    "district_population": {
        "year": "stat_year",
        "area": "area_name",
        "class": "class_name",
        "population": "population",
    },
}


def deal_csv_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    paths: Sequence[str] = (),
    side_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert delivered CSV files into input tables for the other jobs, and return the union of train and test sales.

    Files whose names start with ``test`` load into ``deals_test`` and the rest into ``deals_train``; malformed lines
    are quarantined as in ``deal_csv_load``. CSV rows have no key, so ``row_id`` is assigned by file name and line,
    preserving the order that interpolation and prediction files rely on. ``side_files`` maps reference table names to
    their CSV paths.
    """
    job_dir = run_folder(spark, out_dir, "deal_csv_import")
    tables = {
        name: read_reference_file(spark, name, path)
        for name, path in (side_files or {}).items()
    }
    parsed_df = parse_deal_lines(
        delivered_lines(spark, data_dir, paths, spread=True), test_prefix="test"
    )
    for name, sales_df in split_train_test(
        store_deal_lines(parsed_df, job_dir)
    ).items():
        tables[f"deals_{name}"] = with_row_numbers(
            sales_df, "row_id", order_by=["file_name", "line_id"]
        )
    writers = {name: df.select(*TABLES[name]).write for name, df in tables.items()}
    run_concurrently(
        spark,
        *[
            partial(writer.parquet, f"{job_dir}/{name}.parquet")
            for name, writer in writers.items()
        ],
    )
    return read_sales(spark, job_dir)


def read_reference_file(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a reference CSV and conform it to its table's schema; columns that no job reads are set to null."""
    raw_df = read_csv(spark, path)
    header_mapping = REFERENCE_HEADERS[table_name]
    if missing_headers := [
        header for header in header_mapping if header not in raw_df.columns
    ]:
        raise InputError(f"{path} lacks the columns {', '.join(missing_headers)}")
    source_cols = {name: F.col(header) for header, name in header_mapping.items()}
    columns = [
        source_cols.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in TABLES[table_name].items()
    ]
    return raw_df.select(*columns)
