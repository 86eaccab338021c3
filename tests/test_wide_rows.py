"""Tests that wide tables use smaller partitions and are joined without sorting, using synthetic rows."""

from dwellmark import sizing
from dwellmark.operators.interpolation import Interpolation, _block_edges
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import RangeBlocks
from tests.support import assert_rows_equal, settings

NO_BROADCAST_SETTINGS = {
    sizing.BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_interpolation_block_size_accounts_for_column_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MOST_TASK_VALUES", 1100)
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id", "nullif(id % 3, 0) AS a", "nullif(id % 5, 0) AS b"
    )
    assert Interpolation.plan(df, ["a", "b"], ["id"], 1000).blocks.count == 10


def test_block_edges_avoids_sort_aggregate(spark, capsys):
    df = spark.range(10, numPartitions=2).selectExpr("id", "nullif(id % 3, 0) AS a")
    edges_df = _block_edges(df, RangeBlocks.single(["id"]), ["a"])
    edges_df.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert_rows_equal(
        edges_df.select("length", "before_0", "before_at_0", "after_0", "after_at_0"),
        [(10, 2.0, 9, 1.0, 2)],
    )


def test_wide_join_sizes_partitions_by_value_count_regardless_of_compression(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MOST_TASK_VALUES", 100)
    facts_df = spark.range(200, numPartitions=2).selectExpr(
        "id AS row_id", "id % 40 AS key"
    )
    lookup_df = spark.range(39, numPartitions=1).selectExpr(
        "id AS key", "-id AS value", "5 AS uses"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = attach(facts_df, lookup_df, ["key"], weight="uses", wide=True).drop(
            "uses"
        )
        assert joined_df.rdd.getNumPartitions() == 12
        assert_rows_equal(
            joined_df,
            [(n, n % 40, None if n % 40 == 39 else -(n % 40)) for n in range(200)],
        )
