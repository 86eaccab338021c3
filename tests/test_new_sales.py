"""Tests that new sales are encoded only once, on synthetic data."""

from unittest.mock import Mock

from dwellmark.operators.interpolation import Interpolation
from dwellmark.plans.preparation.matrix import prepare_scoring_matrix
from dwellmark.sources.tables import read_sales, create_small_table
from tests.support import assert_rows_equal, make_sale, write_input


def test_interpolation_of_new_sales_is_planned_without_joining_category_codes(
    spark, tmp_path, monkeypatch, capsys
):
    write_input(tmp_path, "deals_test", [])
    rows = [
        make_sale(1, name="a"),
        make_sale(2, name="b", built_year=None),
        make_sale(3, name="a", built_year=2020),
    ]
    sales = read_sales(spark, write_input(tmp_path, "deals_train", rows))
    schema = {
        "column_name": "string",
        "label": "string",
        "code": "bigint",
        "in_train": "boolean",
    }
    category_codes = create_small_table(spark, [("name", "b", 0, True)], schema)
    plan_spy = Mock(wraps=Interpolation.plan)
    monkeypatch.setattr(Interpolation, "plan", plan_spy)
    matrix, _ = prepare_scoring_matrix(
        sales, ["name_code", "built_year", "is_new"], category_codes
    )
    plan_spy.call_args.args[0].explain()
    assert "Join" not in capsys.readouterr().out
    assert_rows_equal(
        matrix.select("row_id", "name_code", "built_year"),
        [(1, 1, 2000.0), (2, 0, 2010.0), (3, 1, 2020.0)],
    )
