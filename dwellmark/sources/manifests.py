"""Manifest-tracked outputs that are rebuilt only when their inputs or parameters change.

Each build is a numbered folder containing the output, a listing of its input files and a manifest of its parameters.
The completion marker is written last, so a partial build is never treated as current. Nothing is overwritten or
deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.sources import files
from dwellmark.sources.outputs import latest_complete, mark_complete, next_run


@dataclass(frozen=True)
class BuildResult:
    """The path of the current output and the reasons it was rebuilt. ``reasons`` is empty if it was up to date."""

    path: str
    reasons: list[str]


def build_if_stale(
    spark: SparkSession,
    folder: str,
    inputs: Mapping[str, str],
    parameters: Mapping[str, Any],
    build: Callable[[str], object],
) -> BuildResult:
    """Return the current output in ``folder``, calling ``build(path)`` if it is missing or stale.

    An output is stale if its inputs or parameters have changed. ``inputs`` maps names to files or folders; include
    another output's path to propagate its rebuilds downstream. File changes are detected by size and modification
    time. Files are listed before the build, so a change during the build triggers a rebuild on the next call.
    """
    current_files = input_files(spark, inputs)
    params = json.loads(json.dumps(parameters))
    last_run = latest_complete(spark, f"{folder}/run-*")
    reasons = (
        _detect_changes(spark, last_run, current_files, params)
        if last_run
        else ["no complete build"]
    )
    if not reasons:
        return BuildResult(f"{last_run}/data", [])
    _, path = next_run(spark, folder)
    current_files.write.parquet(f"{path}/input_files")
    files.write_record(
        spark,
        f"{path}/manifest.json",
        {"inputs": inputs, "parameters": params, "reasons": reasons},
    )
    build(f"{path}/data")
    mark_complete(spark, path)
    return BuildResult(f"{path}/data", reasons)


def input_files(spark: SparkSession, inputs: Mapping[str, str]) -> DataFrame:
    """Recursively list each input's data files as ``input``, ``path`` and ``version``, without opening them."""
    version = F.expr(
        "struct(length AS bytes, unix_millis(modificationTime) AS modified) AS version"
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listings = [
        reader.load(path).select(F.lit(name).alias("input"), "path", version)
        for name, path in inputs.items()
    ]
    return reduce(DataFrame.union, listings)


def _detect_changes(
    spark: SparkSession, path: str, current: DataFrame, params: Mapping[str, Any]
) -> list[str]:
    """Describe the input file and parameter changes since the build at ``path``.

    File listings are compared with a join because a table may have millions of files.
    """
    previous = (
        spark.read.schema(current.schema)
        .parquet(f"{path}/input_files")
        .withColumnRenamed("version", "earlier")
    )
    diff = current.join(previous, ["input", "path"], "full").where(
        "NOT version <=> earlier"
    )
    change = F.expr(
        "CASE WHEN earlier IS NULL THEN 'added' WHEN version IS NULL THEN 'removed' ELSE 'changed' END"
    )
    file_changes = [
        f"{name}: {count} {kind}"
        for name, kind, count in diff.groupBy("input", change).count().collect()
    ]
    old_params = files.read_record(spark, f"{path}/manifest.json")["parameters"]
    param_changes = [
        f"{key}: new value"
        for key in {*old_params, *params}
        if old_params.get(key) != params.get(key)
    ]
    return sorted([*file_changes, *param_changes])
