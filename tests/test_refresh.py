"""Test that materialized stages are rebuilt exactly when their dependencies change."""

import shutil
from pathlib import Path

import pytest
from dwellmark.plans.features.refresh import refresh_features
from dwellmark.sources.manifests import build_if_stale


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source/year=2024").mkdir(parents=True)
    (tmp_path / "source/a.txt").write_text("one")
    return tmp_path / "source"


@pytest.fixture
def copy(spark, source, tmp_path):
    def refresh_copy(**parameters):
        def build(path):
            shutil.copytree(source, path)

        return build_if_stale(
            spark, str(tmp_path / "copies"), {"notes": str(source)}, parameters, build
        )

    return refresh_copy


def test_detects_file_and_parameter_changes(copy, source):
    assert copy(sizes=(1, 2)).reasons == ["no complete build"]
    (source / "_SUCCESS").write_text("no data file")
    assert copy(sizes=[1, 2]).reasons == []
    assert copy().reasons == ["sizes: new value"]
    (source / "year=2024/b.txt").write_text("two")
    assert copy().reasons == ["notes: 1 added"]
    (source / "a.txt").write_text("uno")
    (source / "year=2024/b.txt").unlink()
    assert copy().reasons == ["notes: 1 changed", "notes: 1 removed"]
    cached = copy()
    assert (
        cached.reasons,
        Path(cached.path.removeprefix("file:"), "a.txt").read_text(),
    ) == ([], "uno")


def test_interrupted_build_is_not_treated_as_current(copy, source, stop_once):
    copy()
    (source / "a.txt").write_text("longer")
    stop_once("copies")
    with pytest.raises(InterruptedError):
        copy()
    resumed = copy()
    assert resumed.reasons == ["notes: 1 changed"]
    assert resumed.path.endswith("run-000003/data")
