"""Distributed running totals and row numbers for data too large to sort in a single task.

A window function processes each group, or the whole table, in one task. Here the rows are range-partitioned into
blocks of similar size, the window runs within each block, and per-block, per-group offsets add the preceding totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from dwellmark.functions.columns import ColumnLike, ident
from dwellmark.operators.joins import attach
from dwellmark.sizing import fine_task_count, task_rows, wide_task_count
from dwellmark.staging import StagedTable, stage

BLOCK = "_block"
SAMPLES_PER_BLOCK = 400
SAMPLES_PER_LARGE_GROUP = 50
MAX_SAMPLES = 2_000_000
MAX_BOUNDARY_CHARS = 256
# Up to this fraction of the target rows per task, a plain window is faster than splitting the table into blocks.
PLAIN_WINDOW_SHARE = 0.25


@dataclass(frozen=True)
class RangeBlocks:
    """A range partitioning of an ascending sort key into contiguous blocks, each sized for one task.

    The boundaries come from a bounded sample and are literals in the query plan. A row's block therefore depends only
    on its key and is deterministic across passes and retries, without sorting and materialising the table first.
    """

    order_by: Sequence[str]
    cuts: Column
    count: int

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        order_by: Sequence[str],
        rows: int,
        fine: bool = False,
        columns: int = 1,
    ) -> RangeBlocks:
        """Compute the boundaries for a table of ``rows`` rows; ``fine`` allows up to one block per shuffle partition.

        The sample is range-partitioned on the cluster, and only each range's minimum key is collected to the driver.
        Blocks are smaller if their rows will be sorted with many ``columns``.
        """
        spark = frame.sparkSession
        target_blocks = (
            fine_task_count(spark, rows)
            if fine
            else wide_task_count(spark, rows, columns)
        )
        if target_blocks == 1:
            return cls.single(order_by)
        fraction = min(SAMPLES_PER_BLOCK * target_blocks, MAX_SAMPLES, rows) / rows
        sample = (
            frame.select(_truncate_sort_key(frame, order_by).alias("key"))
            .sample(fraction, seed=0)
            .distinct()
        )
        ranges = sample.repartitionByRange(target_blocks, "key").withColumn(
            "range", F.spark_partition_id()
        )
        min_keys = ranges.groupBy("range").agg(F.min("key").alias("key"))
        bounds_sql = "filter(sort_array(collect_list(key)), (key, i) -> i > 0)"
        bounds_json, num_bounds = min_keys.selectExpr(
            f"to_json({bounds_sql})", f"size({bounds_sql})"
        ).first()
        return cls(
            order_by,
            F.from_json(F.lit(bounds_json), ArrayType(sample.schema["key"].dataType)),
            num_bounds + 1,
        )

    @classmethod
    def single(cls, order_by: Sequence[str]) -> RangeBlocks:
        """Return a single block covering the whole key range."""
        return cls(order_by, F.array(), 1)

    def assign(self, frame: DataFrame) -> DataFrame:
        """Add the block ID ``_block``: the number of boundaries at or below the row's key, found by binary search."""
        key = F.struct(*map(ident, self.order_by))
        strides = [2**power for power in reversed(range((self.count - 1).bit_length()))]

        def advance_search(block: Column, stride: Column) -> Column:
            return F.when(
                F.get(self.cuts, block + stride - 1) <= key, block + stride
            ).otherwise(block)

        return frame.withColumn(
            BLOCK,
            (
                F.aggregate(F.lit(strides), F.lit(0), advance_search)
                if strides
                else F.lit(0)
            ),
        )

    def gather(self, with_block_ids: DataFrame) -> DataFrame:
        """Repartition to one partition per block; hashing the IDs would leave some empty and overload others."""
        return (
            with_block_ids.repartitionById(self.count, BLOCK)
            if self.count > 1
            else with_block_ids
        )


def fits_plain_window(spark: SparkSession, row_count: int) -> bool:
    """Return whether a table of ``row_count`` rows is too small to benefit from splitting into blocks."""
    return row_count <= PLAIN_WINDOW_SHARE * task_rows(spark)


def large_groups(frame: DataFrame, by: Sequence[str]) -> StagedTable:
    """Sample the table to find groups too large for a plain window, and estimate their ``group_rows``.

    The result only affects partitioning: a missed group is still processed correctly, in a single task.
    """
    max_group_rows = PLAIN_WINDOW_SHARE * task_rows(frame.sparkSession)
    fraction = min(1.0, SAMPLES_PER_LARGE_GROUP / max_group_rows)
    sampled = frame.select(*map(ident, by)).sample(fraction, seed=0)
    estimates = sampled.groupBy(*map(ident, by)).agg(
        (F.count("*") / fraction).alias("group_rows")
    )
    return stage(estimates.where(F.col("group_rows") > max_group_rows))


def with_running_totals(
    table: DataFrame | StagedTable,
    amounts: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    max_running_total: int | None = None,
    fine: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``running_<amount>``, the cumulative sum including the current row, and the group's ``total_<amount>``.

    ``order_by`` is ascending and must be unique within each group; amounts must not be null. The table is read more
    than once, so stage it unless it is a plain scan. If rows whose first running total exceeds a limit will be filtered
    out later, pass the limit as ``max_running_total`` to prune blocks that start beyond it before the shuffle.
    ``fine`` is passed to :meth:`RangeBlocks.of`. Set ``small_groups`` only if every group fits a plain window: the
    table is then read once, and is not shuffled if it is already partitioned by group.
    """
    frame = table.frame if isinstance(table, StagedTable) else table
    input_cols = list(map(ident, frame.columns))
    names = [
        (ident(amount), ident(f"running_{amount}"), ident(f"total_{amount}"))
        for amount in amounts
    ]
    total_exprs = [
        f"sum({amount}) OVER ({_partition_by_sql(by)}) AS {total}"
        for amount, _, total in names
    ]
    running_exprs = [
        f"sum({amount}) OVER ({running_window_sql(by, order_by)}) AS {running}"
        for amount, running, _ in names
    ]
    if small_groups:
        return frame.selectExpr(*input_cols, *running_exprs, *total_exprs)
    row_count = table.rows if isinstance(table, StagedTable) else table.count()
    if not fine and fits_plain_window(frame.sparkSession, row_count):
        return frame.selectExpr(*input_cols, *running_exprs, *total_exprs)

    blocks = RangeBlocks.of(frame, [*by, *order_by], row_count, fine)
    with_block_ids = blocks.assign(frame)
    sums = [F.sum(ident(amount)).alias(amount) for amount in amounts]
    block_totals = with_block_ids.groupBy(BLOCK, *by).agg(
        F.count("*").alias("_block_rows"), *sums
    )
    offset_window = running_window_sql(by, [BLOCK])
    block_window = running_window_sql([BLOCK, *by], order_by)
    offset_exprs = [
        f"sum({amount}) OVER ({offset_window}) - {amount} AS {running}"
        for amount, running, _ in names
    ]
    offsets = block_totals.selectExpr(
        BLOCK, *map(ident, by), "_block_rows", *offset_exprs, *total_exprs
    )
    if max_running_total is not None:
        offsets = offsets.where(
            f"{ident(f'running_{amounts[0]}')} <= {max_running_total}"
        )
    with_offsets = attach(
        with_block_ids,
        offsets,
        [BLOCK, *by],
        how="inner",
        null_safe=True,
        weight="_block_rows",
    )
    return blocks.gather(with_offsets).selectExpr(
        *input_cols,
        *[
            f"{running} + sum({amount}) OVER ({block_window}) AS {running}"
            for amount, running, _ in names
        ],
        *[total for _, _, total in names],
    )


def with_row_numbers(
    table: DataFrame | StagedTable,
    output_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    fine: bool = False,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, in ascending ``order_by`` order."""
    with_counts = with_running_totals(
        table.select("*", F.expr("1L AS ones")), ["ones"], order_by, by, fine=fine
    )
    return with_counts.withColumnRenamed("running_ones", output_col).drop(
        "ones", "total_ones"
    )


def top_n_rows(
    frame: DataFrame, n: int, rank_col: str, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``. Each task emits only its local top ``n``."""
    return (
        frame.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def running_window_sql(
    by: Sequence[str], order_by: Sequence[str], descending: bool = False
) -> str:
    """Build the SQL window specification from a group's first row to the current row."""
    order = ", ".join(
        ident(name) + (" DESC" if descending else "") for name in order_by
    )
    return f"{_partition_by_sql(by)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _truncate_sort_key(frame: DataFrame, order_by: Sequence[str]) -> Column:
    """Truncate the sort key's strings to limit its size. This is safe because a boundary need not match any row."""
    field_exprs = [
        (
            f"left({ident(field.name)}, {MAX_BOUNDARY_CHARS}) AS {ident(field.name)}"
            if isinstance(field.dataType, StringType)
            else ident(field.name)
        )
        for field in frame.select(*map(ident, order_by)).schema
    ]
    return F.expr(f"struct({', '.join(field_exprs)})")


def _partition_by_sql(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(ident, by))}" if by else ""
