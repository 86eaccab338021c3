"""Tests for merging spelling variants of a complex's name. All names and typos are synthetic."""

import unicodedata
from collections import Counter

import pytest

from dwellmark.definitions import get_sql_definition
from dwellmark.plans.location.names import (
    complex_name_variants,
    name_variants,
    with_canonical_names,
)
from dwellmark.plans.modelling.ordered import nested_target_encoding
from dwellmark.sources.tables import read_sales
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_sale,
    run_concurrently,
    write_input,
)

# (lot, name, sale count, expected canonical name, expected match type)
SPELLINGS = [
    ("1", "가상하늘Park", 60, "가상하늘Park", "usual"),
    ("1", "가상하늘PARK　", 2, "가상하늘Park", "tidied"),
    ("1 ", unicodedata.normalize("NFD", "가상하늘Park"), 1, "가상하늘Park", "tidied"),
    ("1", "가상하눌Park", 3, "가상하늘Park", "similar"),
    ("1", "가하눌Park", 1, "가상하늘Park", "similar"),
    ("2", "가상하눌Park", 1, "가상하눌Park", "usual"),
    ("3", "가상마을1단지", 5, "가상마을1단지", "usual"),
    ("3", "가상마을2단지", 1, "가상마을2단지", "usual"),
    ("3", "가상빌라A동", 5, "가상빌라A동", "usual"),
    ("3", "가상빌라B동", 1, "가상빌라B동", "usual"),
    ("4", "가상", 2, "가상", "usual"),
    ("4", "가상 ", 2, "가상", "tidied"),
    ("4", "가성", 1, "가성", "usual"),
]
EXCLUDED_SPELLINGS = [(None, "가상 "), (" ", "가상 "), ("4", None), ("4", " ")]


@pytest.fixture(scope="module")
def reported(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("names")
    lot_name_pairs = [
        (lot, name) for lot, name, count, *_ in SPELLINGS for _ in range(count)
    ] + EXCLUDED_SPELLINGS
    test_sale, *train_sales = (
        make_sale(row_id, lot=lot, name=name)
        for row_id, (lot, name) in enumerate(lot_name_pairs)
    )
    write_input(data_dir, "deals_test", [test_sale | {"contract_ym": 202307}])
    return write_input(data_dir, "deals_train", train_sales)


def test_variants_merge_transitively_but_not_across_lots_numbers_blocks_or_short_names(
    spark, reported, either_plan
):
    variants = complex_name_variants(spark, reported).checkpoint()
    assert_rows_equal(variants.drop("region"), SPELLINGS)
    assert_matches_sql(variants, reported, get_sql_definition("complex_name_variants"))


def test_canonical_names_preserve_all_sales_and_merge_complex_history(spark, reported):
    sales = read_sales(spark, reported)
    queries = {
        "renamed": lambda: with_canonical_names(sales),
        "encoded": lambda: nested_target_encoding(
            spark, reported, merge_names=True
        ).where("is_test = 1"),
        "empty": lambda: name_variants(sales.where("row_id < 0")),
    }
    renamed, encoded, empty = (
        future.result()
        for future in run_concurrently(
            lambda name: queries[name]().collect(), queries
        ).values()
    )
    canonical_pairs = [
        (lot, name) for lot, _, count, name, _ in SPELLINGS for _ in range(count)
    ]
    assert Counter((row.lot, row.name) for row in renamed) == Counter(
        canonical_pairs + EXCLUDED_SPELLINGS
    )
    assert list(renamed[0].asDict()) == sales.columns
    assert [row.name_count for row in encoded] == [66]
    assert empty == []
