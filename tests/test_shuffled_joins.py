"""Test that density clustering uses shuffle joins, which bypass the driver. Locations are synthetic."""

from dwellmark.operators import joins
from dwellmark.operators.density import density_clusters
from dwellmark.operators.joins import attach_by_shuffle
from tests.support import assert_rows_equal


def test_clustering_chained_points_avoids_broadcast_joins(spark, monkeypatch):
    original_join, hints = joins._join, set()
    monkeypatch.setattr(
        joins, "_join", lambda *args: hints.add(args[-1]) or original_join(*args)
    )
    points_df = spark.range(6, numPartitions=1).selectExpr(
        "id", "'a' AS name", "127D AS lon", "37 + id / 500 AS lat"
    )
    clusters = density_clusters(
        points_df, ["name"], ["id"], radius_km=0.3, fewest_rows=3
    )
    assert_rows_equal(
        clusters.select("role", "cluster_no", "cluster_rows"),
        [("core", 1, 6)] * 4 + [("border", 1, 6)] * 2,
    )
    assert hints == {"shuffle_merge"}


def test_shuffle_join_matches_all_rows_of_hot_key(spark, either_plan):
    facts = spark.range(60, numPartitions=2).selectExpr(
        "id", "nullif(greatest(id, 55), 59) AS key"
    )
    lookup = spark.range(55, 58, numPartitions=1).selectExpr(
        "id AS key", "-id AS value"
    )
    joined = attach_by_shuffle(facts, lookup, ["key"], heaviest=56)
    assert_rows_equal(
        joined.select("id", "value"),
        [(n, -max(n, 55) if n < 58 else None) for n in range(60)],
    )
