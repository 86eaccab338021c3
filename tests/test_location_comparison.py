"""Tests for the sales that the location feature comparison passes to the coordinate backfill."""

import pytest

from dwellmark.plans.location import geocoding
from dwellmark.plans.modelling.comparisons import location_feature_comparison


def test_unused_columns_are_pruned_before_address_join(spark, small_data, monkeypatch):
    def raise_with_columns(sales, _):
        raise InterruptedError(set(sales.columns))

    monkeypatch.setattr(geocoding, "backfill", raise_with_columns)
    with pytest.raises(InterruptedError) as exc_info:
        location_feature_comparison(spark, small_data)
    location_columns = {"region", "road", "lot", "lon", "lat"}
    assert (
        exc_info.value.args[0]
        == {"row_id", "target", "area", "contract_ym", "floor", "built_year"}
        | location_columns
    )
