"""Tests for nested target statistics: hand-computed values, invariants and out-of-time accuracy."""

import pytest

from dwellmark.functions.numbers import rmse
from dwellmark.models.inputs import split_by_time, with_label
from dwellmark.models.nested_statistics import HierarchicalSmoothing
from dwellmark.plans.modelling.ordered import nested_target_encoding
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales, create_small_table
from tests.support import assert_rows_equal, make_sale, run_concurrently, write_input

COLUMNS = {"town": "string", "shop": "string", "week": "int"}


def test_categories_are_scoped_by_parent_and_fall_back_to_parent_when_unseen(spark):
    history = [("x", "a", 1, 13.0), ("y", "a", 1, 7.0), (None, None, 4, 20.0)]
    history += [("x", "a", None, 9.0), ("x", "a", 5, None)]
    train_df = create_small_table(spark, history, COLUMNS | {"label": "double"})
    expected = [
        ("x", "a", None, None, 0, 0.0, 0, 0.0),
        ("x", "a", 1, None, 0, 0.0, 0, 0.0),
        *[("x", "a", 2, 10.0, 1, 1.0, 1, 5 / 3)] * 2,
        ("y", "a", 4, 10.0, 1, -1.0, 1, -5 / 3),
        ("x", "new", 9, 20.0, 1, 1.0, 0, 1.0),
        ("xa", "", 9, 20.0, 0, 0.0, 0, 0.0),
        ("", None, 9, 20.0, 1, 0.0, 1, 0.0),
    ]
    encoder = HierarchicalSmoothing(parent_weight=2, market_periods=1).fit(
        train_df, ["town", "shop"], "week"
    )
    assert_rows_equal(
        encoder.transform(create_small_table(spark, expected, COLUMNS)), expected
    )


def test_price_change_affects_only_later_months_and_empty_history_preserves_sales(
    spark, tmp_path
):
    def encode_variant(variant):
        train = [
            make_sale(
                n,
                name=f"단지{n % 3}",
                contract_ym=202001 + n // 6,
                target=1000 + 37 * n,
            )
            for n in range(30)
        ]
        train[14]["target"] *= 5 if variant == "dearer" else 1
        write_input(
            tmp_path / variant, "deals_train", [] if variant == "empty" else train
        )
        return sorted(
            nested_target_encoding(
                spark, write_input(tmp_path / variant, "deals_test", [make_sale(0)])
            ).collect()
        )

    baseline, perturbed, no_history = (
        future.result()
        for future in run_concurrently(
            encode_variant, ["plain", "dearer", "empty"]
        ).values()
    )
    assert [before == after for before, after in zip(baseline, perturbed)] == [
        True
    ] * 18 + [False] * 12 + [True]
    assert no_history == [(1, 0, None, 0, 0.0, 0, 0.0, 0, 0.0, None)]


def test_estimate_explains_most_price_variance_in_latest_year(spark, medium_data):
    validation_df = split_by_time(with_label(read_sales(spark, medium_data)))[1].select(
        *SALE_KEY_COLUMNS, "label"
    )
    scored = nested_target_encoding(spark, medium_data).join(
        validation_df, list(SALE_KEY_COLUMNS)
    )
    assert (
        scored.agg(rmse("label", "estimate")).first()[0]
        < 0.5 * scored.agg({"label": "stddev"}).first()[0]
    )


@pytest.mark.parametrize("setting", ["parent_weight", "market_periods"])
def test_settings_must_be_positive(setting):
    with pytest.raises(ValueError, match="positive weight"):
        HierarchicalSmoothing(**{setting: 0})
