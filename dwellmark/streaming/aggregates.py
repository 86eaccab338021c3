"""Streaming aggregations that upsert one row per key.

Neither uses a watermark, because a report may arrive years late and must still be counted. State is one small row per
key, and all aggregates are order-independent, so they are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.sales import district_label
from dwellmark.operators.geocoding import address_cache
from dwellmark.staging import resolve_output_dir
from dwellmark.streaming.io import read_stream, upsert_stream


def stream_geocode_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a cache of coordinates by address from geocoder replies.

    Each address uses its earliest match by reply time, regardless of arrival order. No other reply clears coordinates.
    """
    cache_df = address_cache(read_stream(spark, data_dir, "geocoder_replies"))
    return upsert_stream(
        cache_df,
        ["address"],
        resolve_output_dir(spark, out_dir, "stream_geocode_cache"),
    )


def stream_district_monthly_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain sale counts and prices per district and contract month. Price aggregates exclude cancelled sales."""
    price_sql = "if(cancelled_on IS NULL AND target > 0, target, NULL)"
    monthly_df = (
        read_stream(spark, data_dir, "deals_train")
        .withColumn("district", district_label())
        .groupBy("district", "contract_ym")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("count(cancelled_on) AS cancelled_count"),
            F.expr(f"try_divide(sum({price_sql}), count({price_sql})) AS mean_price"),
            F.expr(f"max({price_sql}) AS max_price"),
        )
    )
    job_dir = resolve_output_dir(spark, out_dir, "stream_district_monthly_prices")
    return upsert_stream(monthly_df, ["district", "contract_ym"], job_dir)
