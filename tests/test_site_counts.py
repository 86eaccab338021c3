"""Tests for per-site sale counts, using synthetic sales."""

from dwellmark.plans.location.complexes import _count_sales_by_site
from dwellmark.sources.tables import read_sales
from tests.support import assert_rows_equal, make_sale, write_input


def test_finds_first_sale_per_site_without_sort(spark, tmp_path, capsys):
    write_input(
        tmp_path,
        "deals_train",
        [make_sale(9, name="both"), make_sale(7, name="both"), make_sale(8, name=None)],
    )
    write_input(
        tmp_path,
        "deals_test",
        [make_sale(1, name="both"), make_sale(3, name="new"), make_sale(2, name="new")],
    )
    site_counts_df = _count_sales_by_site(read_sales(spark, str(tmp_path)))
    site_counts_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(
        site_counts_df.drop("site"),
        [("both", 3, 0, 7), (None, 1, 0, 8), ("new", 2, 1, 2)],
    )
