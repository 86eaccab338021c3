"""Directory listing and small text file I/O on any Hadoop-compatible file system. These helpers never delete files."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from dwellmark.errors import DataCheckError

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, for tools that do not know Spark's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: Mapping[str, Any]) -> None:
    """Log a run's settings, counts or scores, and write them to a JSON file."""
    log.info("%s: %s", path, record)
    write_text(spark, path, json.dumps(record, ensure_ascii=False, indent=2) + "\n")


def report_check(
    spark: SparkSession, path: str, problems: Mapping[str, Any], strict: bool
) -> None:
    """Write a check result as JSON. If there are ``problems``, raise when ``strict`` and log a warning otherwise."""
    write_record(spark, path, {"check": "failed" if problems else "passed", **problems})
    if problems and strict:
        raise DataCheckError(f"A check failed, as recorded in {path}: {problems}")
    if problems:
        log.warning("A check failed, as recorded in %s: %s", path, problems)


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by :func:`write_record`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
