"""Tests that each job with a SQL definition matches its output, on the sample tables plus edge-case rows."""

import pytest

from dwellmark.catalogue import JOBS
from dwellmark.definitions import list_statement_names, get_sql_definition
from dwellmark.sizing import TASK_ROWS_SETTING
from tests.support import (
    CLUSTER_SCALE_SETTINGS,
    assert_matches_sql,
    get_selected_names,
    settings,
    run_concurrently,
)


def compare_concurrently(spark, data_dir, job_names):
    def compare_job(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_sql_definition(name)
        )

    return run_concurrently(compare_job, job_names)


@pytest.fixture(scope="module")
def comparisons(spark, awkward_data, request):
    return compare_concurrently(spark, awkward_data, get_selected_names(request))


@pytest.fixture(scope="module")
def comparisons_at_scale(spark, awkward_data, request):
    with settings(spark, CLUSTER_SCALE_SETTINGS | {TASK_ROWS_SETTING: "150"}):
        return compare_concurrently(spark, awkward_data, get_selected_names(request))


@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in JOBS]
)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "baseline_prepare",
        "geocode_addresses",
        "rate_revision_merge",
        "cancellation_conflicts",
        "complex_features",
        "area_box_stats",
        "ordered_target_encoding",
        "nested_target_encoding",
        "address_similarity_match",
        "complex_price_history",
        "geocode_spelling_cascade",
    ],
)
def test_job_matches_sql_definition_with_large_table_plans(comparisons_at_scale, name):
    comparisons_at_scale[name].result()


def test_sql_comparison_detects_single_wrong_value(spark, awkward_data):
    result = JOBS["recent_training_set"](spark, awkward_data)
    perturbed = result.withColumn(
        "log_target",
        result.log_target + (result.contract_ym == 202401).cast("int") * 1e-5,
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(
            perturbed, awkward_data, get_sql_definition("recent_training_set")
        )
