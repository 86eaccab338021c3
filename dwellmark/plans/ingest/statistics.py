"""Build the mortgage-rate and population tables from raw statistics downloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dwellmark.sources.csv import read_typed_csv, write_csv
from dwellmark.sources.feeds import mortgage_rates, population_panel
from dwellmark.sources.outputs import build_once
from dwellmark.sources.schemas import TABLES
from dwellmark.sources.tables import read_table
from dwellmark.staging import resolve_output_dir


def rate_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly mortgage-rate table from the downloads, unless it already exists in ``out_dir``.

    Each month uses its latest download, even if that download retracts the rate. The table is stored as CSV.
    """
    job_dir = resolve_output_dir(spark, out_dir, "rate_feed_ingest")
    return _ingest_once(spark, data_dir, job_dir, mortgage_rates, "loan_rates")


def population_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the population table by year, district and class from the downloads, unless it exists in ``out_dir``.

    City totals are excluded to avoid double counting. The table is stored as CSV.
    """
    job_dir = resolve_output_dir(spark, out_dir, "population_feed_ingest")
    return _ingest_once(
        spark, data_dir, job_dir, population_panel, "district_population"
    )


def _ingest_once(
    spark: SparkSession,
    data_dir: str,
    job_dir: str,
    extract: Callable[[DataFrame], DataFrame],
    table_name: str,
) -> DataFrame:
    path = build_once(
        spark,
        job_dir,
        lambda out_path: write_csv(
            extract(read_table(spark, data_dir, "stat_payloads")), out_path
        ),
    )
    return read_typed_csv(spark, path, TABLES[table_name])
