"""Tests that models fitted on different feature subsets share one encoding and one packed dataset."""

from unittest.mock import Mock

from dwellmark.models import packed_trees
from dwellmark.models.ensemble import Voting, boosted_trees
from tests.test_packed_trees import (
    FEATURES,
    PACKED_LAYOUT,
    make_nonlinear_sales,
    outputs,
)


def test_fit_subsets_packs_once_and_matches_separate_fits(spark, monkeypatch):
    sales = make_nonlinear_sales(spark, 2000)
    estimators = {"boosted": boosted_trees(5, 2)}
    tree_blocks_spy = Mock(wraps=packed_trees.TreeBlocks)
    monkeypatch.setattr(packed_trees, "TreeBlocks", tree_blocks_spy)
    subset_models = Voting(estimators, layout=PACKED_LAYOUT, **FEATURES).fit_subsets(
        sales, [["y"], ["band", "y", "x"]]
    )
    assert tree_blocks_spy.call_count == 1
    for model, (numeric, categorical) in zip(
        subset_models, [(["y"], []), (["y", "x"], ["band"])], strict=True
    ):
        reference_model = Voting(
            estimators, amounts=numeric, categories=categorical, layout=PACKED_LAYOUT
        ).fit(sales)
        assert (outputs(model, sales) == outputs(reference_model, sales)).all()
