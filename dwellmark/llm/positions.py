"""Filter a Parquet table by row position, applying per-row decisions without shuffling the table.

A join would have to shuffle the text once the decisions are too large to broadcast. Instead, the indices of the rows to
keep are written to shared storage, partitioned by source file, and each scan task reads only the indices for its file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.sources import files
from dwellmark.staging import resolve_output_dir

# Maximum number of consecutive rows of a file covered by one index list.
SPAN_ROWS = 2**20
# Logical plan nodes that never duplicate rows.
_SUPPORTED_PLAN_NODES = ("Filter", "Project", "Repartition", "RepartitionByExpression")


def row_position(df: DataFrame) -> Column | None:
    """Return each row's file ``span`` and ``row`` index, or None if ``df`` is not read directly from Parquet."""
    plan_node = df._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in _SUPPORTED_PLAN_NODES:
        plan_node = plan_node.child()
    if plan_node.nodeName() != "LogicalRelation":
        return None
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return None
    span = F.md5(
        F.concat_ws(
            "#", metadata["file_path"], F.floor(metadata["row_index"] / SPAN_ROWS)
        )
    )
    return F.struct(span.alias("span"), metadata["row_index"].alias("row"))


def filter_by_position(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep the rows whose :func:`row_position` appears in the ``position`` column of ``positions``."""
    index_dir = resolve_output_dir(df.sparkSession, None, "kept_rows")
    index_df = positions.selectExpr("position.span", "string(position.row) AS row")
    index_df.repartition("span").write.partitionBy("span").text(
        index_dir, compression="none"
    )
    load_indices = partial(
        _load_row_indices, files.qualified(df.sparkSession, index_dir)
    )

    @F.arrow_udf("boolean")
    def is_listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load_cached_indices = lru_cache(maxsize=2)(load_indices)
        for batch in batches:
            spans = batch.field("span").dictionary_encode()
            row_indices = batch.field("row").to_numpy()
            keep_mask = np.zeros(len(row_indices), bool)
            for span_index, span in enumerate(spans.dictionary.to_pylist()):
                span_mask = spans.indices.to_numpy() == span_index
                keep_mask[span_mask] = np.isin(
                    row_indices[span_mask], load_cached_indices(span)
                )
            yield pa.array(keep_mask)

    return df.where(is_listed(row_position(df)))


def _load_row_indices(uri: str, span: str) -> np.ndarray:
    file_system, index_dir = FileSystem.from_uri(uri)
    if file_system.get_file_info(index_dir).type != FileType.Directory:
        raise FileNotFoundError(f"The lists of kept rows cannot be reached at {uri}")
    row_indices = []
    for file_info in file_system.get_file_info(
        FileSelector(f"{index_dir}/span={span}", allow_not_found=True)
    ):
        if file_info.base_name.startswith("part-"):
            with file_system.open_input_stream(file_info.path) as stream:
                row_indices += map(int, stream.read().split())
    return np.array(row_indices, np.int64)
