"""Tests for the stacking ensemble's meta-model, using synthetic sales."""

from dwellmark.models.ensemble import Stacking, Voting, boosted_trees
from dwellmark.models.linear import LeastSquares
from tests.test_packed_trees import FEATURES, make_nonlinear_sales


def test_meta_model_fits_on_materialized_predictions_without_rerunning_base_models(
    spark, monkeypatch, capsys
):
    original_fit = LeastSquares.fit
    monkeypatch.setattr(
        LeastSquares, "fit", lambda self, df: df.explain() or original_fit(self, df)
    )
    model = Stacking(Voting({"boosted": boosted_trees(1, 1)}, **FEATURES), folds=2).fit(
        make_nonlinear_sales(spark, 300)
    )
    assert "UDF" not in capsys.readouterr().out
    assert 0.5 < model.blend.coefficients["boosted_pred"] < 1.5
