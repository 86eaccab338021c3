"""Test distributed operators against brute-force references on data with nulls, ties and a hot key."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellmark.errors import DataCheckError
from dwellmark.operators.cleaning import (
    filter_missing,
    screen_sparse_columns,
    within_fences,
)
from dwellmark.operators.groups import group_modes
from dwellmark.operators.imputation import (
    fill_by_group,
    fill_by_regression,
    fill_with_mode,
)
from dwellmark.operators.interpolation import interpolate
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import BLOCK, RangeBlocks, with_running_totals
from dwellmark.operators.proximity import PlaceGrid
from dwellmark.operators.quantiles import describe, frequencies
from dwellmark.operators.reconcile import check_submission, compare_shapes
from dwellmark.operators.reshape import pivot_cells
from dwellmark.operators.splits import expanding_folds, is_held_out
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import stage
from tests.support import CLUSTER_SCALE_SETTINGS, assert_rows_equal, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sample_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"key{rng.randrange(12)}"])


def get_max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize(
    "how, null_safe",
    [("left", False), ("inner", True), ("left_semi", False), ("left_anti", True)],
)
def test_attach_matches_native_join(spark, either_plan, how, null_safe):
    rng = random.Random(1)
    facts = create_small_table(
        spark,
        [(n, sample_skewed_key(rng)) for n in range(200)],
        {"row_id": "bigint", "key": "string"},
    )
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("key1", 4), ("unused", 5)]
    lookup = create_small_table(spark, lookup_rows, {"key": "string", "value": "int"})
    native_join = facts.join(
        lookup,
        facts.key.eqNullSafe(lookup.key) if null_safe else facts.key == lookup.key,
        how,
    )
    expected = native_join.drop(lookup.key).collect()
    assert_rows_equal(attach(facts, lookup, ["key"], how, null_safe), expected)
    assert_rows_equal(
        attach(
            facts,
            lookup,
            ["key"],
            how,
            null_safe,
            F.col("value") * 30,
            skip_null_keys=True,
        ),
        expected,
    )


def test_attach_matches_equal_hot_keys_with_different_representations(
    spark, either_plan
):
    facts = spark.range(200).selectExpr(
        "id AS row_id", "7 AS month", "struct(-0D AS x, string(NULL) AS y) AS site"
    )
    lookup = spark.range(1).selectExpr(
        "7L AS month", "struct(0D AS x, string(NULL) AS y) AS site", "1 AS found"
    )
    assert_rows_equal(
        attach(facts, lookup, ["month", "site"]).groupBy("found").count(), [(1, 200)]
    )


def test_attach_mitigates_skew_when_lookup_is_too_large_to_broadcast(spark):
    facts = spark.range(2000).selectExpr(
        "id AS row_id", "if(id % 10 < 9, 0, id) AS key"
    )
    lookup = spark.range(2000).selectExpr("id AS key", "-id AS value")
    with settings(spark, CLUSTER_SCALE_SETTINGS | NO_COALESCE_SETTINGS):
        assert get_max_partition_rows(attach(facts, lookup, ["key"])) < 2000 / 4


def test_chained_joins_with_known_weights_scan_facts_once_and_mitigate_hot_and_null_key_skew(
    spark,
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    keys = spark.range(2000).selectExpr(
        "id AS row_id", "CASE WHEN id % 10 < 5 THEN 0 WHEN id % 10 = 9 THEN id END key"
    )
    joined = keys.mapInArrow(count_rows, keys.schema)
    with settings(spark, CLUSTER_SCALE_SETTINGS | NO_COALESCE_SETTINGS):
        for name in "abc":
            joined = attach(
                joined,
                keys.groupBy("key").agg(F.count("*").alias(name)),
                ["key"],
                weight=name,
            )
        assert get_max_partition_rows(joined) < 2000 / 4
    assert rows_read.value == 2000


def test_range_block_boundaries_stay_small_for_long_keys(spark):
    df = spark.range(400).selectExpr(
        "concat(lpad(id, 3, '0'), repeat('x', 10000)) AS key"
    )
    with settings(spark, CLUSTER_SCALE_SETTINGS):
        blocks = RangeBlocks.of(df, ["key"], 400)
    assert len(spark.range(1).select(F.to_json(blocks.cuts)).first()[0]) < 20 * 300
    assert [row[BLOCK] for row in sorted(blocks.assign(df).collect())] == [
        n // 20 for n in range(400)
    ]


def test_stage_estimates_broadcast_size(spark):
    df = spark.range(10).selectExpr(
        "struct(array(repeat('가', 1000))) AS nested",
        "map(id, repeat('x', 500)) AS map",
    )
    staged = stage(df, widest=F.max(F.size("map")))
    assert (staged.rows, staged.metrics) == (10, {"widest": 1})
    assert 35_000 < staged.size_bytes < 40_000


def test_range_blocks_are_balanced_and_ordered_with_skewed_groups_and_keys(spark):
    df = spark.range(400).selectExpr(
        "if(id < 300, 'hot', string(id)) AS group", "id * id * id AS key"
    )
    with settings(spark, CLUSTER_SCALE_SETTINGS):
        assigned_df = RangeBlocks.of(df, ["group", "key"], 400).assign(df)
    block_ids = [row[BLOCK] for row in sorted(assigned_df.collect())]
    assert block_ids == sorted(block_ids)
    assert set(Counter(block_ids).values()) == {20}


def test_running_totals(spark, either_plan):
    rng = random.Random(2)
    rows = [
        (sample_skewed_key(rng), step, rng.randrange(-5, 50))
        for step in range(-50, 100)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        running_totals = list(itertools.accumulate(amount for _, _, amount in group))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group, running_totals)
        ]
    df = create_small_table(
        spark,
        rng.sample(rows, len(rows)),
        {"key": "string", "step": "int", "amount": "int"},
    )
    assert_rows_equal(
        with_running_totals(df, ["amount"], ["step"], by=["key"]), expected
    )


def test_describe_matches_numpy(spark, either_plan):
    rng = random.Random(3)
    groups = {
        "hot": [rng.randrange(90) / 7 for _ in range(200)],
        None: [2e7 + 0.1] * 5,
        "pair": [-1.0, 4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows += [("none", None), ("one", 3.0)]
    counts = frequencies(
        create_small_table(spark, rows, {"key": "string", "value": "double"}),
        by=["key"],
    )
    expected = [
        (
            key,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            min(v),
            *np.percentile(v, [0, 37, 100]),
            max(v),
        )
        for key, v in groups.items()
    ]
    expected += [("none", 0, *[None] * 7), ("one", 1, 3.0, None, *[3.0] * 5)]
    assert_rows_equal(
        describe(counts, {"p0": 0, "p37": 0.37, "p100": 1}, by=["key"]), expected
    )


def test_interpolation_matches_pandas_across_all_null_blocks(spark, either_plan):
    rng = random.Random(4)
    columns = {
        "scattered": [rng.choice([None, rng.random()]) for _ in range(150)],
        "long_gap": [{3: 1.0, 120: 7.0}.get(position) for position in range(150)],
        "no_values": [None] * 150,
    }
    keys = [(position // 100, position % 100 * 3) for position in range(150)]
    rows = [
        (*key, f"text{key}", *values) for key, *values in zip(keys, *columns.values())
    ]
    schema = {"part": "int", "step": "bigint", "other": "string"} | dict.fromkeys(
        columns, "double"
    )
    interpolated = (
        pd.DataFrame(columns, dtype=float)
        .interpolate()
        .replace({np.nan: None})
        .to_numpy()
        .tolist()
    )
    df = create_small_table(spark, rng.sample(rows, len(rows)), schema)
    expected = [(*row[:3], *values) for row, values in zip(rows, interpolated)]
    assert_rows_equal(interpolate(df, list(columns), ["part", "step"]), expected)


def test_grouped_interpolation_matches_pandas_for_groups_spanning_blocks(
    spark, either_plan
):
    rng = np.random.default_rng(3)
    sizes = {
        "long": 150,
        "empty": 45,
        None: 30,
        "short": 2,
        "lone": 1,
        **{f"g{i}": 7 for i in range(12)},
    }
    pdf = pd.DataFrame(
        [(group, step) for group, size in sizes.items() for step in range(size)],
        columns=["g", "step"],
    )
    for name, density in (("sparse", 0.04), ("dense", 0.5)):
        pdf[name] = np.where(
            (rng.random(len(pdf)) < density) & (pdf.g != "empty"),
            rng.random(len(pdf)),
            np.nan,
        )
    interpolated = pdf.groupby("g", dropna=False)[["sparse", "dense"]].transform(
        pd.Series.interpolate
    )

    input_rows, expected = (
        frame.replace({np.nan: None}).to_numpy().tolist()
        for frame in (pdf, pdf.assign(**interpolated))
    )
    df = create_small_table(
        spark,
        input_rows[::-1],
        {"g": "string", "step": "int", "sparse": "double", "dense": "double"},
    )
    assert_rows_equal(
        interpolate(df, ["sparse", "dense"], ["step"], by=["g"]), expected
    )


def test_interpolation_reports_duplicate_sort_key(spark, either_plan):
    df = spark.range(60).selectExpr(
        "'a' AS g", "if(id = 31, 30, id) AS step", "if(id % 2 = 0, id, NULL) AS value"
    )
    with pytest.raises(
        Exception, match=r"several rows have the same g, step: \{a, 30\}"
    ):
        interpolate(df, ["value"], ["step"], by=["g"]).collect()


def haversine_distance(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(np.radians, (a, b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_proximity_matches_brute_force_including_date_line_and_pole(spark, either_plan):
    rng = random.Random(5)

    def sample_points(count):
        city = [
            (127 + rng.gauss(0, 0.02), 37.5 + rng.gauss(0, 0.02)) for _ in range(count)
        ]
        date_line = [
            (rng.choice([-1, 1]) * rng.uniform(179.99, 180), 0.001 * n)
            for n in range(8)
        ]
        return (
            city
            + date_line
            + [(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(8)]
        )

    places = {
        "dense": sample_points(150) + [(127.0, 37.5)] * 80,
        "single": [(10.0, -40.0)],
        "none": [],
    }
    points = [*sample_points(50), (0.0, 0.0), (127.0, 37.5)]
    invalid = [(None, 1.0), (37.5, 127.0), (181.0, 0.0)]
    schema = {"lon": "double", "lat": "double"}
    grid = PlaceGrid.build(
        {
            name: create_small_table(spark, rows + invalid, schema)
            for name, rows in places.items()
        }
    )

    expected = [(*point, *[None] * 9) for point in invalid]
    for point in points * 2:
        features = []
        for distances in (
            [haversine_distance(point, place) for place in rows]
            for rows in places.values()
        ):
            counts = [sum(km <= radius for km in distances) for radius in (2.5, 0.3)]
            features += [min(distances, default=None), *counts]
        expected.append((*point, *features))
    assert_rows_equal(
        grid.enrich(
            create_small_table(spark, points * 2 + invalid, schema),
            {"far": 2.5, "near": 0.3},
        ),
        expected,
    )


def test_proximity_radius_is_inclusive(spark):
    schema = {"lon": "double", "lat": "double"}
    places = [
        (127.0, 37.5 + math.degrees(km / 6371.0)) for km in (0.3, 0.5, 1.0, 1.000001)
    ]
    grid = PlaceGrid.build({"stop": create_small_table(spark, places, schema)})
    enriched = grid.enrich(
        create_small_table(spark, [(127.0, 37.5)], schema),
        {"a": 0.3, "b": 0.5, "c": 1.0},
    )
    assert_rows_equal(enriched, [(127.0, 37.5, 0.3, 1, 2, 3)])


@pytest.mark.parametrize("rows", [0, 1, 5, 6, 30_001])
def test_holdout_has_exact_size_and_is_independent_of_partitioning(spark, rows):
    ids = spark.range(rows).selectExpr("id * 3 - 10 AS row_id")
    holdouts = [
        set(df.where(is_held_out(df, "row_id", 0.2, 7)).collect())
        for df in (ids, ids.repartition(3))
    ]
    assert len(holdouts[0]) == math.ceil(rows / 5)
    assert holdouts[0] == holdouts[1]


def test_expanding_folds_with_fewer_months_than_folds(spark):
    months = create_small_table(spark, [(3,), (1,), (1,), (2,)], {"month": "int"})
    assert_rows_equal(
        expanding_folds(months, "month", 5), [(1, 1, 2, 2, 2, 1), (2, 2, 3, 3, 3, 1)]
    )


def test_group_modes_apply_weights_ignore_nulls_and_break_ties_by_lowest_value(spark):
    rows = [("a", 3, 2), ("a", 1, 1), ("a", 1, 1), ("a", None, 9), ("b", None, 1)]
    df = create_small_table(
        spark, rows, {"key": "string", "floor": "int", "weight": "int"}
    )
    assert_rows_equal(
        group_modes(df, ["key"], ["floor"], "weight"), [("a", 1), ("b", None)]
    )


def test_iqr_fences_are_inclusive(spark):
    train_df = create_small_table(
        spark, [(1,), (2,), (3,), (4,), (100,), (None,)], {"area": "double"}
    )
    boundary_df = create_small_table(
        spark, [(-1.01,), (-1.0,), (7.0,), (7.01,), (None,)], {"area": "double"}
    )
    assert_rows_equal(
        boundary_df.where(within_fences(train_df, "area")), [(-1.0,), (7.0,)]
    )


def test_sparse_column_threshold_as_fraction_or_count(spark):
    df = spark.range(10).selectExpr(
        "if(id < 1, 1, NULL) AS at_limit", "if(id < 5, '-', NULL) AS hidden"
    )
    cases = [
        ({}, [True, False]),
        ({"max_null_count": 8}, [False, False]),
        ({"max_null_count": 10}, [True, True]),
    ]
    for kwargs, expected in cases:
        assert [
            row.kept
            for row in screen_sparse_columns(df, {"hidden": "-"}, **kwargs).collect()
        ] == expected


def test_filter_missing(spark):
    df = create_small_table(
        spark, [(1, 1), (1, None), (None, None)], {"a": "int", "b": "int"}
    )
    assert [
        filter_missing(df, ["a", "b"], how).count() for how in ("any", "all", "none")
    ] == [2, 1, 1]


def test_imputation_leaves_nulls_when_training_data_is_insufficient(spark):
    schema = {"key": "string", "x": "double", "y": "double"}
    train_df = create_small_table(
        spark, [("a", 0.1, 1.0), ("a", 0.1, 2.0), ("a", 0.1, 9.0)], schema
    )
    missing_df = create_small_table(spark, [("a", 5.0, None), ("b", 5.0, None)], schema)
    unfilled = [("a", 5.0, None, False), ("b", 5.0, None, False)]
    assert_rows_equal(
        fill_by_group(missing_df, train_df, ["y"], ["key"], "mean"),
        [("a", 5.0, 4.0, True), unfilled[1]],
    )
    assert_rows_equal(
        fill_by_regression(missing_df, train_df, "y", predictor="x"), unfilled
    )
    assert_rows_equal(fill_with_mode(missing_df, missing_df, ["y"]), unfilled)


def test_pivot_rejects_duplicate_cells(spark):
    cells = [(2020, "m", 1), (2021, "m", 1), (2021, "m", 2)]
    panel = create_small_table(spark, cells, {"y": "int", "c": "string", "v": "int"})
    with pytest.raises(DataCheckError, match="2021"):
        pivot_cells(panel, ["y"], "c", "v", {"m": "male"})


def test_compare_shapes_reports_matching_dimensions(spark):
    narrow = spark.range(2)
    wide = spark.range(2).withColumn("extra", F.lit(1))
    tables = {
        "both": narrow,
        "rows_only": wide,
        "columns_only": narrow.limit(1),
        "neither": wide.limit(1),
    }
    report = compare_shapes(tables, [("both", name) for name in tables])
    assert [row.verdict for row in report.collect()] == list(tables)


def test_every_submission_check_is_reported(spark):
    template = spark.range(1, 4).selectExpr("id AS row_id", "0L AS target")
    rows = [
        (1, 5.0, ""),
        (1, math.nan, ""),
        (9, 0.0, ""),
        (None, None, ""),
        (2, 0.5, ""),
    ]
    submission = create_small_table(
        spark, rows, {"row_id": "bigint", "target": "double", "note": "string"}
    )
    actual = {
        name: violations
        for name, violations, _ in check_submission(submission, template).collect()
    }
    assert actual == dict(
        columns=1,
        types=1,
        row_count=2,
        missing_ids=1,
        extra_ids=2,
        repeated_ids=1,
        bad_targets=3,
    )
    assert (
        check_submission(spark.range(3), template)
        .where("passed")
        .select("check_name")
        .count()
        == 2
    )
