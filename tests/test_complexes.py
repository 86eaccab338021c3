"""Tests that same-name complexes keep their own transport features and match unplaced rows only within a neighbourhood."""

import pytest
from dwellmark.plans.location.complexes import assign_unplaced_to_complexes
from dwellmark.sources.tables import create_small_table
from tests.support import assert_rows_equal

ASSIGNMENT_COLUMNS = {
    "name": "string",
    "region": "string",
    "sale_count": "bigint",
    "role": "string",
    "complex_no": "int",
}


def test_assigns_unplaced_rows_to_largest_same_name_complex_in_neighbourhood(
    spark, either_plan
):
    unchanged = [
        *[("a", "city east hill", 3, "core", 1)] * 2,
        ("a", "city east hill", 7, "core", 2),
        ("a", "city east hill", 1, "noise", None),
        ("a", "city east lake", 4, "core", 4),
        ("a", "city east lake", 4, "border", 3),
        ("a", "city east", 9, "core", 5),
        ("a", "city east", 1, "unplaced", None),
        ("a", "city west hill", 1, "unplaced", None),
        ("b", "city east hill", 1, "unplaced", None),
        (None, "city east hill", 1, "unplaced", None),
    ]
    assigned = [
        *[("a", "city  east hill", 50, "adopted", 2)] * 30,
        ("a", "city east lake", 1, "adopted", 3),
    ]
    df = create_small_table(
        spark,
        unchanged + [(*row[:3], "unplaced", None) for row in assigned],
        ASSIGNMENT_COLUMNS,
    )
    assert_rows_equal(assign_unplaced_to_complexes(df), unchanged + assigned)
