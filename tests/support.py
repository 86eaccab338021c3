"""Test helpers for comparing results and building small input tables."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dwellmark.sizing import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from dwellmark.sources.schemas import TABLES

CLUSTER_SCALE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    TASK_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    func: Callable[[str], Any], names: Iterable[str]
) -> dict[str, Future]:
    """Call ``func`` for each name in a thread pool, since jobs on small tables mostly wait and leave cores idle.

    Return a future per name so that each result or exception surfaces in the test that requests it.
    """
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in names}


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each selected test that uses the requesting fixture."""
    return [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]


def make_sale(row_id: int, **overrides: Any) -> dict[str, Any]:
    """Build a synthetic sale record from typical defaults and ``overrides``."""
    defaults = {
        "region": "서울특별시 강남구 가상동",
        "name": "가상단지",
        "road": "가상로 1",
        "area": 84.0,
        "contract_ym": 202001,
        "contract_day": 15,
        "floor": 5,
        "built_year": 2000,
        "target": 50_000,
    }
    return {"row_id": row_id, **defaults, **overrides}


def write_input(
    data_dir: Path, name: str, rows: Sequence[Mapping[str, Any]], part: int = 0
) -> str:
    """Write a Parquet part file to an input table and return the data directory. Missing columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in TABLES[name].items()}
    )
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        data_dir / f"{name}.parquet" / f"part-{part}.parquet",
    )
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read all CSV rows under a directory in file order, as an external consumer would."""
    rows = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as handle:
            rows += csv.DictReader(handle)
    return rows


def read_json_record(directory: Path, name: str) -> dict[str, Any]:
    """Read the single JSON file matching ``name`` under a directory."""
    (path,) = directory.rglob(name)
    return json.loads(path.read_text(encoding="utf-8"))


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    expected = run_sql(data_dir, query)
    types = [
        DUCKDB_TO_SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(result: DataFrame, expected: Sequence[Sequence[Any]]) -> None:
    """Assert that ``result`` has the expected rows, ignoring order and floating-point rounding."""
    actual_rows = sorted(map(tuple, result.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected


def _row_sort_key(row: tuple[Any, ...]) -> list[tuple[bool, Any]]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
