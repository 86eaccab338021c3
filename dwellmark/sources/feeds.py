"""Parse raw payloads from the statistics portal into tables. Later payloads supersede earlier values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import alias_columns
from dwellmark.functions.formats import parse_json_array
from dwellmark.functions.numbers import parse_number
from dwellmark.functions.text import matches

# Portal record fields: category (loan type or area), item, unit, period and value.
RECORD_SCHEMA = (
    "struct<C1_NM: string, ITM_NM: string, UNIT_NM: string, PRD_DE: string, DT: string>"
)

# The portal's categories for mortgage loans and for the whole city.
MORTGAGE_LOANS = "주택담보대출"
CITY_TOTAL = "서울특별시"


def parse_feed_records(payloads: DataFrame, feed: str) -> DataFrame:
    """Return one row per feed record, with its payload ID and position. Malformed payloads are skipped."""
    records = F.posexplode(
        parse_json_array("payload", f"array<{RECORD_SCHEMA}>")
    ).alias("position", "record")
    feed_payloads = payloads.where(F.col("feed") == feed)
    return feed_payloads.select("payload_id", records).select(
        "payload_id", "position", "record.*"
    )


def mortgage_rates(payloads: DataFrame) -> DataFrame:
    """Return the latest mortgage rate for each month, in the ``loan_rates`` schema."""
    predicate = (F.col("C1_NM") == MORTGAGE_LOANS) & matches("PRD_DE", r"\A[0-9]{6}\z")
    latest = _latest_values(
        parse_feed_records(payloads, "rates").where(predicate),
        {"rate_month": _period("bigint")},
    )
    return latest.select("rate_month", parse_number("DT", "double").alias("loanrate"))


def population_panel(payloads: DataFrame) -> DataFrame:
    """Return the latest population for each year, district and class, in the ``district_population`` schema."""
    predicate = (
        (F.col("C1_NM") != CITY_TOTAL)
        & F.isnotnull("ITM_NM")
        & matches("PRD_DE", r"\A[0-9]{4}\z")
    )
    group_keys = {
        "stat_year": _period("int"),
        "area_name": F.col("C1_NM"),
        "class_name": F.col("ITM_NM"),
    }
    latest = _latest_values(
        parse_feed_records(payloads, "population").where(predicate), group_keys
    )
    return latest.select(*group_keys, parse_number("DT", "bigint").alias("population"))


def _period(data_type: str) -> Column:
    return F.col("PRD_DE").try_cast(data_type)


def _latest_values(df: DataFrame, group_keys: Mapping[str, Column]) -> DataFrame:
    return df.groupBy(*alias_columns(group_keys)).agg(
        F.max_by("DT", F.struct("payload_id", "position")).alias("DT")
    )
