"""Linear interpolation over an ordered table, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, sql_literal
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import (
    BLOCK,
    RangeBlocks,
    fits_plain_window,
    running_window_sql,
)
from dwellmark.staging import StagedTable, stage

# Inputs needed to fill a null: the nearest non-null value on each side, and its row position.
_NEIGHBOURS = ("before", "before_at", "after", "after_at")
# A block's last value is the "before" neighbour of later blocks; its first is the "after" neighbour of earlier ones.
_EXTREMES = {"before": "max", "after": "min"}


def interpolate(
    table: DataFrame | StagedTable,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Fill each column's nulls by linear interpolation between the nearest non-null values, based on row position.

    Trailing nulls are forward-filled; leading nulls stay null. The filled columns are cast to double. Each ``by`` group
    is interpolated independently and may be of any size; null is a valid group key. Ties in ``order_by`` make row
    positions ambiguous and fail the job. Set ``small_groups`` only if every group fits a plain window: the table is
    then read once, and is not shuffled if it is already partitioned by group.
    """
    frame = table.frame if isinstance(table, StagedTable) else table
    single_block_plan = Interpolation(
        columns, RangeBlocks.single([*by, *order_by]), None, by
    )
    if small_groups:
        return single_block_plan.apply(frame)
    row_count = table.rows if isinstance(table, StagedTable) else table.count()
    if fits_plain_window(frame.sparkSession, row_count):
        return single_block_plan.apply(frame)
    return Interpolation.plan(frame, columns, order_by, row_count, by).apply(frame)


@dataclass(frozen=True)
class Interpolation:
    """The plan and apply steps of :func:`interpolate`, for callers that transform other columns in between.

    Neighbours within a range block are found with window functions. ``outside`` holds the nearest non-null value on
    either side of each block and its relative position, so a gap may span any number of blocks. Groups are contiguous
    in the sort order, and a value from another block is only used for rows of the same group.
    """

    columns: Sequence[str]
    blocks: RangeBlocks
    outside: StagedTable | None
    by: Sequence[str] = ()

    @classmethod
    def plan(
        cls,
        frame: DataFrame,
        columns: Sequence[str],
        order_by: Sequence[str],
        rows: int,
        by: Sequence[str] = (),
    ) -> Interpolation:
        """Compute the range blocks and their cross-block neighbours from aggregates, without shuffling input rows."""
        blocks = RangeBlocks.of(
            frame,
            [*by, *order_by],
            rows,
            columns=len(frame.columns) + len(_NEIGHBOURS) * len(columns),
        )
        if blocks.count == 1 or not columns:
            return cls(columns, blocks, None, by)
        return cls(
            columns,
            blocks,
            stage(
                _cross_block_neighbours(_block_edges(frame, blocks, columns), columns)
            ),
            by,
        )

    def apply(self, frame: DataFrame) -> DataFrame:
        """Interpolate the nulls in ``frame``, which must have the same rows as the table passed to :meth:`plan`."""
        if not self.columns:
            return frame
        # Pack the pass-through columns into one struct, which is far cheaper to copy through both sorts.
        passthrough_cols = [
            name
            for name in frame.columns
            if name not in (*self.columns, *self.blocks.order_by)
        ]
        packed = frame.withColumn(
            "_others", F.struct(*map(ident, passthrough_cols))
        ).drop(*passthrough_cols)
        enriched = _with_positions(packed, self.blocks, self.by)
        order_cols = self.blocks.order_by[len(self.by) :]
        for side in ("before", "after"):
            window = running_window_sql(
                [BLOCK, *self.by], order_cols, descending=side == "after"
            )
            neighbour_exprs = []
            for i, value in enumerate(_as_doubles(self.columns)):
                neighbour_exprs.append(
                    f"last({value}, true) OVER ({window}) AS _{side}_{i}"
                )
                neighbour_exprs.append(
                    f"last(if({value} IS NULL, NULL, _at), true) OVER ({window}) AS _{side}_at_{i}"
                )
            enriched = enriched.selectExpr("*", *neighbour_exprs)
        if self.outside:
            column_indexes = range(len(self.columns))
            neighbour_cols = {
                f"_{part}_{i}": self._anywhere(part, i)
                for part in _NEIGHBOURS
                for i in column_indexes
            }
            enriched = attach(
                enriched, self.outside, [BLOCK], weight="_length"
            ).withColumns(neighbour_cols)
        outputs = {name: f"_others.{ident(name)}" for name in passthrough_cols}
        outputs |= {
            name: _interpolation_sql(name, i) for i, name in enumerate(self.columns)
        }
        return enriched.selectExpr(
            *[
                f"{outputs.get(name, ident(name))} AS {ident(name)}"
                for name in frame.columns
            ]
        )

    def _anywhere(self, part: str, i: int) -> Column:
        """Return a neighbour's value or position, falling back to the cross-block neighbour if its group matches."""
        key = f"_outside.{part.removesuffix('_at')}_key_{i}"
        same_group = " AND ".join(
            ["true", *[f"{key}.{ident(name)} <=> {ident(name)}" for name in self.by]]
        )
        return F.expr(
            f"coalesce(_{part}_{i}, if({same_group}, _outside.{part}_{i}, NULL))"
        )


def _interpolation_sql(column: str, i: int) -> str:
    prev_value, prev_pos, next_value, next_pos = (
        f"_{part}_{i}" for part in _NEIGHBOURS
    )
    interpolated = f"{prev_value} + ({next_value} - {prev_value}) * (_at - {prev_pos}) / ({next_pos} - {prev_pos})"
    return f"coalesce(double({ident(column)}), {interpolated}, {prev_value})"


def _as_doubles(columns: Sequence[str]) -> list[str]:
    return [f"double({ident(name)})" for name in columns]


def _with_positions(
    frame: DataFrame, blocks: RangeBlocks, by: Sequence[str]
) -> DataFrame:
    """Add ``_at``, the row number per block, or per group if there is only one block. Duplicate keys fail the job."""
    group_by = by if blocks.count == 1 else ()
    partition, order = (
        ", ".join(map(ident, cols))
        for cols in ([BLOCK, *group_by], blocks.order_by[len(group_by) :])
    )
    key = f"struct({', '.join(map(ident, blocks.order_by))})"
    over_clause = f"OVER (PARTITION BY {partition} ORDER BY {order})"
    error_message = sql_literal(
        f"Cannot interpolate: several rows have the same {', '.join(blocks.order_by)}: "
    )
    is_tied = f"lag({key}) {over_clause} <=> {key}"
    error_expr = f"raise_error(concat({error_message}, string({key})))"
    position = f"if({is_tied}, {error_expr}, bigint(row_number() {over_clause})) AS _at"
    return blocks.gather(blocks.assign(frame)).selectExpr("*", position)


def _block_edges(
    frame: DataFrame, blocks: RangeBlocks, columns: Sequence[str]
) -> DataFrame:
    """Return each block's ``length`` and, per column, its first and last non-null values with keys and positions.

    One aggregation finds the values and their sort keys, and a second counts the rows up to each key. The second
    computes only counts: including the keys would make Spark sort every row along with all its block's boundary values.
    """
    key = F.struct(*map(ident, blocks.order_by)).alias("_key")
    with_block_ids = blocks.assign(frame)
    boundary_exprs, position_aggs = [], []
    for side in _EXTREMES:
        for i in range(len(columns)):
            boundary_exprs += [
                f"edge_{side}_{i}.value AS {side}_{i}",
                f"edge_{side}_{i}._key AS {side}_key_{i}",
            ]
            position_aggs.append(
                f"sum(int(_key <= edge_{side}_{i}._key)) AS {side}_at_{i}"
            )
    boundaries = stage(
        _block_boundary_values(
            _run_boundary_values(with_block_ids, blocks.order_by, columns),
            blocks.order_by,
            len(columns),
        )
    )
    joined = attach(
        with_block_ids.select(BLOCK, key), boundaries, [BLOCK], weight="length"
    )
    positions = joined.groupBy(BLOCK).agg(*map(F.expr, position_aggs))
    return boundaries.frame.selectExpr(BLOCK, "length", *boundary_exprs).join(
        positions, BLOCK
    )


def _run_boundary_values(
    with_block_ids: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's first and last non-null values per run (a block's rows sharing all but the last sort key).

    Spark can use hash aggregation for the min or max of a number or date; a struct key would force it to sort all rows.
    """
    *prefix_cols, last_col = map(ident, order_by)
    agg_exprs = ["count(*) AS _rows"]
    for i, value in enumerate(_as_doubles(columns)):
        sort_value = f"if({value} IS NULL, NULL, {last_col})"
        for side, agg_func in _EXTREMES.items():
            # min_by and max_by skip a row whose last sort key is null, so it forms its own run and falls back to max.
            agg_exprs.append(
                f"coalesce({agg_func}_by({value}, {sort_value}), max({value})) AS _{side}_{i}"
            )
            agg_exprs.append(f"{agg_func}({sort_value}) AS _{side}_place_{i}")
    return with_block_ids.groupBy(
        BLOCK, *prefix_cols, F.isnull(last_col).alias("_unplaced")
    ).agg(*map(F.expr, agg_exprs))


def _block_boundary_values(
    runs: DataFrame, order_by: Sequence[str], columns: int
) -> DataFrame:
    """Return each block's ``length`` and, per side and column, an ``edge`` struct of the full sort key and value."""
    *prefix_cols, last_col = map(ident, order_by)
    agg_exprs = ["sum(_rows) AS length"]
    for side, agg_func in _EXTREMES.items():
        for i in range(columns):
            key = ", ".join([*prefix_cols, f"_{side}_place_{i} AS {last_col}"])
            boundary = f"struct(struct({key}) AS _key, _{side}_{i} AS value)"
            agg_exprs.append(
                f"{agg_func}(if(_{side}_{i} IS NULL, NULL, {boundary})) AS edge_{side}_{i}"
            )
    return runs.groupBy(BLOCK).agg(*map(F.expr, agg_exprs))


def _cross_block_neighbours(boundaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each column's nearest non-null values outside each block, with positions relative to the block's start."""
    neighbour_exprs = []
    for side, direction in (("before", "ASC"), ("after", "DESC")):
        window = f"ORDER BY {BLOCK} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        for i in range(len(columns)):
            neighbour_exprs.append(
                f"last({side}_{i}, true) OVER ({window}) AS {side}_{i}"
            )
            neighbour_exprs.append(
                f"last({side}_key_{i}, true) OVER ({window}) AS {side}_key_{i}"
            )
            neighbour_exprs.append(
                f"last(start + {side}_at_{i}, true) OVER ({window}) - start AS {side}_at_{i}"
            )
    # Unpartitioned windows are safe here: there is one row per block, and the number of blocks is capped.
    with_offsets = boundaries.selectExpr(
        "*", f"sum(length) OVER ({running_window_sql([], [BLOCK])}) - length AS start"
    )
    return with_offsets.selectExpr(
        BLOCK, "length AS _length", f"struct({', '.join(neighbour_exprs)}) AS _outside"
    )
