"""Shared fixtures for the Spark session and the sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dwellmark.session import build_session
from dwellmark.sources import files
from dwellmark.staging import CHECKPOINT_SETTING
from tests.awkward import write_edge_case_inputs
from tests.support import CLUSTER_SCALE_SETTINGS, settings

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny queries, none long enough to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        TEST_SETTINGS | {CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_inputs(small_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["small_plan", "cluster_plan"])
def either_plan(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test twice: with default settings, and with thresholds low enough to force the cluster-scale plans."""
    with settings(
        spark, CLUSTER_SCALE_SETTINGS if request.param == "cluster_plan" else {}
    ):
        yield


@pytest.fixture
def stop_once(monkeypatch):
    """Inject one failure just before or after writing a completion marker whose path contains the given substring."""
    write_text = files.write_text
    pending_failures = {}

    def write_or_fail(spark, path, text):
        write_first_flags = [
            flag
            for substring, flag in pending_failures.items()
            if substring in path and path.endswith("_COMPLETE")
        ]
        if not write_first_flags or write_first_flags[0]:
            write_text(spark, path, text)
        if write_first_flags:
            pending_failures.clear()
            raise InterruptedError

    monkeypatch.setattr(files, "write_text", write_or_fail)
    return lambda substring, after_marking=False: pending_failures.update(
        {substring: after_marking}
    )
