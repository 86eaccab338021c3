"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from dwellmark.errors import InputError
from dwellmark.functions.columns import ColumnLike, ident, alias_columns
from dwellmark.sizing import broadcast_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_ENV_VAR = "DWELLMARK_LOCAL_CHECKPOINT_DIR"
METER_PATIENCE_SECONDS = 120
MAX_SIZE_ESTIMATE = 2**128


@dataclass(frozen=True)
class StagedTable:
    """A materialized table with its measured size, which operators use to choose a plan.

    :meth:`where` and :meth:`select` preserve the statistics, which then serve as upper bounds.
    """

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= broadcast_bytes(self.frame.sparkSession)

    def where(self, condition: ColumnLike) -> StagedTable:
        """Filter the rows by ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: ColumnLike) -> StagedTable:
        """Project columns or row-level expressions. The result must not be much wider than the measured rows."""
        return replace(self, frame=self.frame.select(*columns))


class MetricsObserver:
    """Collects aggregate metrics while an action runs on :attr:`frame`."""

    def __init__(self, frame: DataFrame, **metrics: Column) -> None:
        self._unmetered = frame
        self._metrics = alias_columns(metrics)
        self._observation = Observation()
        self.frame = frame.observe(self._observation, *self._metrics)

    def read(self, materialized_df: DataFrame | None = None) -> dict[str, Any]:
        """Return the observed metrics once the action has finished.

        Metrics arrive as a listener event, which Spark may drop under load. On timeout they are recomputed in a
        separate pass, over ``materialized_df`` if provided.
        """
        deadline = time.monotonic() + METER_PATIENCE_SECONDS
        while time.monotonic() < deadline:
            if self._observation._jo.future().isCompleted():
                return dict(self._observation.get)
            time.sleep(0.005)
        return (
            (self._unmetered if materialized_df is None else materialized_df)
            .agg(*self._metrics)
            .first()
            .asDict()
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    In local mode, fall back to the environment variable when none is configured.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(LOCAL_CHECKPOINT_ENV_VAR)
    if not checkpoint_dir:
        raise InputError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return a job's output directory under ``out_dir``, defaulting to a new path in the checkpoint directory."""
    root = (
        out_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/dwellmark-{uuid.uuid4().hex}"
    )
    return f"{root.rstrip('/')}/{job}"


def stage(frame: DataFrame, **metrics: Column) -> StagedTable:
    """Checkpoint a DataFrame, computing its row count, size and any extra aggregate ``metrics`` in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    observer = MetricsObserver(
        frame,
        staged_rows=F.expr("count(*)"),
        staged_bytes=F.sum(_estimate_row_bytes(frame)),
        **metrics,
    )
    checkpoint_df = _with_bounded_estimate(observer.frame.checkpoint())
    stats = observer.read(checkpoint_df)
    return StagedTable(
        checkpoint_df, stats.pop("staged_rows"), stats.pop("staged_bytes") or 0, stats
    )


def as_staged(table: DataFrame | StagedTable) -> StagedTable:
    """Stage the table unless it is already staged."""
    return table if isinstance(table, StagedTable) else stage(table)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the Spark planner's size estimate for a DataFrame, in bytes."""
    return int(str(frame._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def _with_bounded_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's planner size estimate to unknown if it exceeds ``MAX_SIZE_ESTIMATE``.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits that estimate. In
    iterative joins its digit count grows exponentially, until BigInt multiplication dominates driver CPU and memory.
    """
    if estimate_size_bytes(checkpoint_df) <= MAX_SIZE_ESTIMATE:
        return checkpoint_df
    spark = checkpoint_df.sparkSession
    rdd = checkpoint_df._jdf.queryExecution().analyzed().rdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            rdd, checkpoint_df._jdf.schema(), False
        ),
        spark,
    )


def _estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the bytes that each row takes in a join's hash table, rounding up."""
    return F.expr(
        " + ".join(
            ["32L", *[_build_size_sql(ident(f.name), f.dataType) for f in frame.schema]]
        )
    )


def _build_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's in-memory size in a row, including its slot, content and padding."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _build_size_sql(f"{value}.{ident(f.name)}", f.dataType)
                    for f in data_type
                ],
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _build_size_sql("item", data_type.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (total, item) -> total + {item_bytes}), 0)"
    if isinstance(data_type, MapType):
        key_bytes = _build_size_sql(f"map_keys({value})", ArrayType(data_type.keyType))
        return f"{key_bytes} + {_build_size_sql(f'map_values({value})', ArrayType(data_type.valueType))}"
    return "24" if isinstance(data_type, DecimalType) else "8"
