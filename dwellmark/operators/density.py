"""Exact per-group density clustering (DBSCAN) of points on the sphere, using equi-joins on grid cells.

Space is divided into cubes small enough that any two points in a cube are neighbours (Gan and Tao, 2015). Duplicate
points are aggregated into one weighted point. A dense cube therefore contains only core points, which need no pairwise
comparison regardless of their number. Only the few points in sparse cubes are compared with adjacent cubes. Clusters
are connected components of cubes rather than points, and most edges between cubes follow from their bounding boxes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, alias_columns
from dwellmark.functions.geo import (
    BOUNDARY_TOLERANCE_KM,
    arc_to_chord_km,
    is_valid_point,
    to_cartesian_km,
)
from dwellmark.functions.vectors import (
    AXES,
    squared_box_distance,
    bounding_box,
    squared_distance,
    build_vector,
)
from dwellmark.operators.components import connected_components
from dwellmark.operators.joins import Join, attach_by_shuffle
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.staging import StagedTable, stage

# Adjacent cubes are found by joining on coarser blocks with this many cubes per axis.
_BLOCK_CUBES = 8
# Cubes with unresolved connectivity are subdivided into this many parts per axis.
_REFINEMENT = 4


def density_clusters(
    frame: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    radius_km: float,
    fewest_rows: int,
    weight: str | None = None,
) -> DataFrame:
    """Run DBSCAN within each group and return one row per group and distinct valid ``lon`` and ``lat``.

    The result includes ``point_rows``, ``role``, ``cluster_no`` and ``cluster_rows``.

    Rows in the same group within ``radius_km`` (inclusive) are neighbours. A row with at least ``fewest_rows``
    neighbours, including itself, is ``core``, and connected core rows form a cluster. A group's clusters are numbered
    from 1 by their first core row in ``order_by``, which must be unique. A non-core row with a core neighbour is
    ``border`` and is assigned to the lowest-numbered neighbouring cluster. All other rows are ``noise`` and have no
    cluster. The optional ``weight`` column gives the number of occurrences each row represents.
    """
    if radius_km <= 0 or fewest_rows < 1:
        raise ValueError(
            "Density needs a positive radius and a positive number of rows"
        )
    eps = arc_to_chord_km(radius_km) + BOUNDARY_TOLERANCE_KM
    cube_size = arc_to_chord_km(radius_km) / math.sqrt(3)
    points = _aggregate_points(
        frame, by, order_by, F.col(ident(weight)) if weight else F.lit(1), cube_size
    )
    cubes = stage(
        points.groupBy("cube").agg(
            F.sum("weight").alias("weight"),
            F.count("*").alias("spots"),
            *_bounding_box(),
        )
    )
    # Every join stays within a group, so the largest group's point count bounds the rows per join key.
    (max_group_size,) = (
        cubes.frame.groupBy("cube.group")
        .agg(F.sum("spots").alias("spots"))
        .agg(F.max("spots"))
        .first()
    )
    join = partial(attach_by_shuffle, heaviest=max_group_size or 0)
    adjacent = _adjacent_cubes(cubes.frame, cube_size, eps, join)

    sparse_points = join(
        points,
        cubes.where(F.col("weight") < fewest_rows),
        ["cube"],
        "left_semi",
        weight="spots",
    )
    neighbours = _find_neighbours(sparse_points, points, adjacent, eps, join)
    neighbour_counts = neighbours.groupBy("spot").agg(F.sum("weight").alias("weight"))
    non_core_points = stage(
        neighbour_counts.where(F.col("weight") < fewest_rows).select("spot")
    )
    core_points = stage(
        join(points, non_core_points, ["spot"], "left_anti", weight=F.lit(1))
    ).frame

    cube_labels = _cluster_numbers(
        core_points,
        _link_core_cubes(
            core_points, adjacent.frame.where("cube < other"), cube_size, eps, join
        ),
        join,
    )
    core_labels = stage(
        join(core_points, cube_labels, ["cube"], weight="spots").select(
            "spot", "cluster_no"
        )
    )
    neighbour_labels = core_labels.select(F.expr("spot AS neighbour"), "cluster_no")
    candidate_labels = join(
        join(neighbours, non_core_points, ["spot"], "left_semi"),
        neighbour_labels,
        ["neighbour"],
    )
    non_core_labels = candidate_labels.groupBy("spot").agg(
        F.min("cluster_no").alias("cluster_no")
    )
    roles = core_labels.frame.selectExpr("*", "'core' AS role").union(
        non_core_labels.selectExpr("*", "if(cluster_no IS NULL, 'noise', 'border')")
    )

    labelled = stage(
        join(
            points.select("spot", "spot.*", "weight"), roles, ["spot"], weight=F.lit(1)
        )
    ).frame
    clustered = labelled.where("cluster_no IS NOT NULL").groupBy("group", "cluster_no")
    cluster_sizes = clustered.agg(
        F.sum("weight").alias("cluster_rows"), F.count("*").alias("spots")
    )
    return join(
        labelled, cluster_sizes, ["group", "cluster_no"], weight="spots"
    ).select(
        *[F.col("group")[name].alias(name) for name in by],
        *[
            "lon",
            "lat",
            F.expr("weight AS point_rows"),
            "role",
            F.col("cluster_no").cast("int"),
            "cluster_rows",
        ],
    )


def _aggregate_points(
    frame: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    cube_size: float,
) -> DataFrame:
    """Return each group's distinct points (``spot``) with ``weight``, ``first`` row, position ``at`` and ``cube``."""
    point_key = F.struct(
        F.struct(*map(ident, by), F.lit(0).alias("_any")).alias("group"), "lon", "lat"
    ).alias("spot")
    first_row = F.min(F.struct(*map(ident, order_by))).alias("first")
    distinct_points = (
        frame.where(is_valid_point())
        .groupBy(point_key)
        .agg(F.sum(weight).alias("weight"), first_row)
    )
    with_position = distinct_points.withColumn(
        "at", F.struct(*alias_columns(to_cartesian_km("spot.lon", "spot.lat")))
    )
    return stage(with_position.withColumn("cube", _cube_key(cube_size))).frame


def _cube_key(cube_size: float) -> Column:
    return F.struct(
        F.col("spot.group"),
        build_vector(lambda axis: F.floor(F.col("at")[axis] / cube_size)).alias(
            "index"
        ),
    )


def _bounding_box() -> list[Column]:
    return alias_columns(bounding_box("at"))


def _adjacent_cubes(
    cubes: DataFrame, cube_size: float, eps: float, join: Join
) -> StagedTable:
    """Pair each ``cube`` with every ``other`` in its group, including itself, whose bounding box is within ``eps``."""
    block_size = cube_size * _BLOCK_CUBES
    block_keys = [F.floor(F.col("low")[axis] / block_size).alias(axis) for axis in AXES]
    other_columns = map(
        F.expr, ["cube AS other", "low AS other_low", "high AS other_high"]
    )
    indexed = cubes.select("cube.group", *block_keys, *other_columns)
    probes = cubes.select("cube.group", "cube", "low", "high")
    for axis in AXES:
        bounds = F.col("low")[axis] - eps, F.col("high")[axis] + eps
        probes = probes.withColumn(
            axis,
            F.explode(F.sequence(*[F.floor(bound / block_size) for bound in bounds])),
        )
    # A block holds a bounded number of cubes per group, so this join has no hot keys.
    candidates = join(probes, indexed, ["group", *AXES], "inner", weight=F.lit(1))
    return stage(
        candidates.where(
            squared_box_distance("low", "high", "other_low", "other_high") <= eps**2
        ).select("cube", "other")
    )


def _find_neighbours(
    sparse_points: DataFrame,
    points: DataFrame,
    adjacent: StagedTable,
    eps: float,
    join: Join,
) -> DataFrame:
    """Pair each ``spot`` in a sparse cube with every ``neighbour`` and that neighbour's ``weight``.

    The number of such points around any cube is bounded, so the output is at most linear in the total point count.
    """
    probes = join(sparse_points, adjacent, ["cube"], weight=F.lit(1)).selectExpr(
        "other AS cube", "spot", "at AS probe"
    )
    candidates = join(
        points.selectExpr("cube", "spot AS neighbour", "at", "weight"),
        probes,
        ["cube"],
        "inner",
    )
    return stage(
        candidates.where(squared_distance("at", "probe") <= eps**2).select(
            "spot", "neighbour", "weight"
        )
    ).frame


def _link_core_cubes(
    core_points: DataFrame,
    adjacent: DataFrame,
    cube_size: float,
    eps: float,
    join: Join,
) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) that have core points within ``eps`` of each other.

    A pair is connected if its representative points are within ``eps``, and pruned if its bounding boxes are too far
    apart. Otherwise both cubes are subdivided and the check repeats on the subcubes. In the worst case this terminates
    when each subcube holds a single point.
    """
    unresolved = adjacent.selectExpr(
        "cube AS a", "other AS b", "cube AS a_part", "other AS b_part"
    )
    edge_batches = []
    members = core_points.withColumn("whole", F.col("cube"))
    representative = F.min_by("at", F.xxhash64("at")).alias("witness")
    for level in itertools.count():
        members = members.withColumn("part", _cube_key(cube_size / _REFINEMENT**level))
        subcubes = stage(
            members.groupBy("whole", "part").agg(*_bounding_box(), representative)
        )
        pairs = unresolved.selectExpr(
            "a", "b", "a_part AS a_whole", "b_part AS b_whole"
        )
        for side in "ab":
            side_subcubes = subcubes.select(
                *[
                    F.col(name).alias(f"{side}_{name}")
                    for name in subcubes.frame.columns
                ]
            )
            pairs = join(pairs, side_subcubes, [f"{side}_whole"], "inner")
        is_linked = (squared_distance("a_witness", "b_witness") <= eps**2).alias(
            "is_linked"
        )
        candidates = pairs.where(
            squared_box_distance("a_low", "a_high", "b_low", "b_high") <= eps**2
        )
        evaluated = stage(
            candidates.select(*unresolved.columns, is_linked),
            open=F.count_if(~F.col("is_linked")),
        )
        edge_batches.append(
            evaluated.frame.where("is_linked").select("a", "b").distinct()
        )
        if not evaluated.metrics["open"]:
            break
        unresolved = join(
            evaluated.frame.where("NOT is_linked").drop("is_linked"),
            edge_batches[-1],
            ["a", "b"],
            "left_anti",
        )
        unresolved_subcubes = unresolved.select(
            F.explode(F.array("a_part", "b_part")).alias("part")
        ).distinct()
        members = stage(
            join(members, unresolved_subcubes, ["part"], "left_semi").withColumn(
                "whole", F.col("part")
            )
        ).frame
    return reduce(DataFrame.union, edge_batches)


def _cluster_numbers(core_points: DataFrame, edges: DataFrame, join: Join) -> DataFrame:
    """Return the core point count (``spots``) and ``cluster_no`` of each ``cube`` that contains core points."""
    cubes = core_points.groupBy(F.col("cube").alias("node")).agg(
        F.min("first").alias("first"), F.count("*").alias("spots")
    )
    joined = join(cubes, connected_components(edges, join), ["node"], weight=F.lit(1))
    members = stage(
        joined.selectExpr(
            "node AS cube", "coalesce(component, node) AS component", "first", "spots"
        )
    ).frame
    clusters = members.groupBy("component").agg(
        F.min("first").alias("first"), F.count("*").alias("cubes")
    )
    numbered = with_row_numbers(
        stage(clusters.select("*", "component.group")),
        "cluster_no",
        ["first"],
        by=["group"],
    )
    return join(members, numbered.drop("first"), ["component"], weight="cubes").select(
        "cube", "spots", "cluster_no"
    )
