"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from dwellmark import staging
from dwellmark.catalogue import JOBS
from dwellmark.models.explain import with_permuted_values
from dwellmark.operators import geocoding, interpolation
from dwellmark.plans.preparation.encoding import sale_labels
from dwellmark.sizing import TASK_ROWS_SETTING
from dwellmark.sources.tables import read_sales, read_table
from dwellmark.staging import stage
from tests.support import CLUSTER_SCALE_SETTINGS, settings

LARGE_TABLE_SETTINGS = CLUSTER_SCALE_SETTINGS | {TASK_ROWS_SETTING: "500"}


def get_shuffled_columns(plan):
    """Return the input column names of each shuffle in a formatted plan."""
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["deal_row_features", "brand_tiers"])
def test_row_features_avoid_shuffles_and_python_udfs(spark, small_data, plan_of, name):
    assert not re.search(
        r"\bExchange|Python|Cartesian|NestedLoop",
        plan_of(JOBS[name](spark, small_data)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(JOBS["recent_training_set"](spark, small_data))
    assert "GreaterThanOrEqual(contract_ym,201310)" in plan
    assert "ReadSchema: struct<row_id:bigint,contract_ym:int,target:bigint>" in plan


def test_replies_are_limited_to_five_per_address_before_shuffle(
    spark, small_data, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        geocoding, "stage", lambda df: plans.append(plan_of(df)) or stage(df)
    )
    geocoding.resolve_requests(read_table(spark, small_data, "geocoder_replies"))
    assert "row_number(), 5, Partial" in plans[0]


def test_label_encoding_does_not_shuffle_string_columns(spark, small_data, plan_of):
    sales = read_sales(spark, small_data).select(
        "is_test", "row_id", "name", "road", "deal_type"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        encoder = sale_labels(sales)
        shuffled = get_shuffled_columns(
            plan_of(encoder.encode(sales, encoder.fit_codes()))
        )
    assert len([columns for columns in shuffled if "row_id" in columns]) == 2
    assert not {"name", "road", "deal_type"} & set().union(*shuffled)


def test_interpolation_shuffles_rows_once(spark, small_data, plan_of, monkeypatch):
    staged_plans = []
    for module in (interpolation, staging):
        monkeypatch.setattr(
            module, "stage", lambda df: staged_plans.append(plan_of(df)) or stage(df)
        )
    with settings(spark, {TASK_ROWS_SETTING: "500"}):
        interpolated = interpolation.interpolate(
            read_table(spark, small_data, "deals_train"), ["floor"], ["row_id"]
        )
    shuffled = [
        columns
        for plan in [*staged_plans, plan_of(interpolated)]
        for columns in get_shuffled_columns(plan)
    ]
    assert (
        staged_plans
        and len([columns for columns in shuffled if columns & {"row_id", "_key"}]) == 1
    )


def test_column_permutation_uses_single_join(spark, plan_of):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = plan_of(
            with_permuted_values(
                spark.range(900).selectExpr("id AS row_id", "array(id) AS inputs"),
                "inputs",
                3,
                1,
            )
        )
    assert len(re.findall(r"\(\d+\) \w*Join", plan)) == 1
