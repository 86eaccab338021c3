"""Quarterly price history for each complex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike
from dwellmark.functions.dates import month_of, year_of
from dwellmark.operators.interpolation import interpolate
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import large_groups
from dwellmark.operators.quantiles import frequencies, percentiles
from dwellmark.operators.timeseries import without_gaps
from dwellmark.sizing import task_count
from dwellmark.sources.tables import read_table
from dwellmark.staging import StagedTable, stage

COMPLEX_KEY = ("region", "name", "road")
COMPLEX_QUARTER_KEY = (*COMPLEX_KEY, "quarter")
# A task holds each row in several sorts or aggregations at once, so partitions are made smaller by this factor.
COPIES_PER_ROW = 4


def complex_price_history(
    spark: SparkSession,
    data_dir: str,
    first_month: int = 200701,
    last_month: int = 202306,
) -> DataFrame:
    """Build a gap-filled quarterly series of each complex's median price per square metre, up to ``last_month``.

    A complex is keyed by exact region, name and road. Quarters without sales are linearly interpolated between that
    complex's nearest quarters with sales; after its last sale, the price is forward-filled.
    """
    if not 1 <= last_month % 100 <= 12:
        raise ValueError(f"The period cannot end in {last_month}, which is no month")
    in_period = F.col("contract_ym").between(first_month, last_month) & month_of(
        "contract_ym"
    ).between(1, 12)
    valid_df = (
        read_table(spark, data_dir, "deals_train")
        .where("target > 0 AND area > 0")
        .where(in_period)
    )
    sales_df = valid_df.fillna("", list(COMPLEX_KEY)).withColumn(
        "quarter", _quarters_elapsed("contract_ym")
    )

    last_quarter = _quarters_elapsed(F.lit(last_month))
    estimated_rows = F.approx_count_distinct(F.xxhash64(*COMPLEX_KEY)) * (
        last_quarter - F.min("quarter") + 1
    )
    prices = stage(
        sales_df.select(*COMPLEX_QUARTER_KEY, F.expr("target / area AS value")),
        series_rows=estimated_rows,
    )
    # Each complex's series is bounded by the date range, so it can be expanded and interpolated within one partition.
    num_partitions = task_count(
        spark, COPIES_PER_ROW * (prices.metrics["series_rows"] or 0)
    )
    series_df = without_gaps(
        _median_prices(prices).repartition(num_partitions, *COMPLEX_KEY),
        "quarter",
        last_quarter,
        COMPLEX_KEY,
    )
    return interpolate(
        series_df, ["unit_price"], ["quarter"], by=COMPLEX_KEY, small_groups=True
    ).selectExpr(
        *COMPLEX_KEY,
        "int(quarter DIV 4) AS contract_year",
        "int(quarter % 4 + 1) AS contract_quarter",
        "coalesce(value_count, 0) AS sale_count",
        "unit_price",
    )


def _median_prices(prices: StagedTable) -> DataFrame:
    """Compute the median price per complex and quarter in one shuffle, splitting only groups too large for a task."""
    num_partitions = task_count(prices.frame.sparkSession, COPIES_PER_ROW * prices.rows)
    skewed_keys = large_groups(prices.frame, COMPLEX_QUARTER_KEY)

    def compute_medians(df: DataFrame, small_groups: bool) -> DataFrame:
        return percentiles(
            frequencies(df, "value", COMPLEX_QUARTER_KEY, small_groups),
            {"unit_price": 0.5},
            COMPLEX_QUARTER_KEY,
            small_groups,
        )

    small_groups_df = attach(
        prices.frame, skewed_keys, COMPLEX_QUARTER_KEY, "left_anti", weight="group_rows"
    )
    medians_df = compute_medians(
        small_groups_df.repartition(num_partitions, *COMPLEX_QUARTER_KEY),
        small_groups=True,
    )
    if not skewed_keys.rows:
        return medians_df
    return medians_df.union(
        compute_medians(
            attach(
                prices.frame,
                skewed_keys,
                COMPLEX_QUARTER_KEY,
                "left_semi",
                weight="group_rows",
            ),
            small_groups=False,
        )
    )


def _quarters_elapsed(year_month: ColumnLike) -> Column:
    return 4 * year_of(year_month) + ((month_of(year_month) - 1) / 3).cast("int")
