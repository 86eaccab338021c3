"""Exact distances to polylines on the sphere, such as rivers and railways.

Each arc between two vertices is split into segments shorter than a grid cell. Each segment is indexed by the cell of
its midpoint, with a bounding box that covers all of it. Nearest-segment search then reuses the nearest-place search.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident
from dwellmark.functions.geo import EARTH_RADIUS_KM, is_valid_point, to_cartesian_km
from dwellmark.functions.vectors import AXES, blend, dot, squared_distance, build_vector
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.operators.proximity import CELL_KM, PlaceGrid
from dwellmark.staging import stage

# An arc whose sine is below this has no defined direction: its endpoints are coincident or antipodal.
_MIN_SINE = 1e-13


class PolylineGrid(PlaceGrid):
    """Grid index of named polylines. ``<name>_km`` is the shortest distance to a polyline; query it without radii."""

    @classmethod
    def through(
        cls, point_sets: Mapping[str, DataFrame], order_by: str
    ) -> PolylineGrid:
        """Build a grid by connecting each table's valid ``lon``/``lat`` points, in order, with minor great-circle arcs.

        Invalid points are skipped without breaking the polyline, and a single point is a valid polyline. Antipodal
        points have no minor arc and are left unconnected.
        """
        tagged = [
            table.selectExpr(
                f"{set_index} AS place_set", f"{ident(order_by)} AS step", "lon", "lat"
            )
            for set_index, table in enumerate(point_sets.values())
        ]
        valid_points = stage(reduce(DataFrame.union, tagged).where(is_valid_point()))
        numbered = with_row_numbers(
            valid_points, "number", ["step", "lon", "lat"], by=["place_set"]
        )
        start = build_vector(
            lambda axis: to_cartesian_km()[axis] / EARTH_RADIUS_KM
        ).alias("start")
        points = stage(numbered.select("place_set", "number", start))
        next_points = points.select(
            "place_set", F.expr("number - 1 AS number"), F.expr("start AS end")
        )
        arcs = attach(
            points.frame, next_points, ["place_set", "number"], weight=F.lit(1)
        )
        return cls.lay_out(
            list(point_sets),
            _split_arcs(arcs.withColumn("end", F.coalesce("end", "start"))),
        )

    def _squared_chord(self) -> Column:
        """Return the squared chord distance to the point's great-circle projection, clamped to the segment."""
        point = build_vector(F.col)
        midpoint = build_vector(lambda axis: F.col(f"place_{axis}"))
        angle = F.atan2(
            dot(point, "place_heading"), dot(point, midpoint) / EARTH_RADIUS_KM
        )
        half_angle = F.col("place_extent") / EARTH_RADIUS_KM
        clamped_angle = F.greatest(F.least(angle, half_angle), -half_angle)
        nearest = blend(
            midpoint,
            F.cos(clamped_angle),
            "place_heading",
            F.sin(clamped_angle) * EARTH_RADIUS_KM,
        )
        return squared_distance(point, nearest)


def _split_arcs(arcs: DataFrame) -> DataFrame:
    """Split arcs between unit vectors into equal segments, each with its midpoint, unit ``heading`` and half-length."""
    with_chord = arcs.withColumn("step", blend("end", 1.0, "start", -1.0))
    with_orthogonal = with_chord.withColumn(
        "across", blend("step", 1.0, "start", -dot("step", "start"))
    )
    with_sine = with_orthogonal.withColumn("sine", F.sqrt(dot("across", "across")))
    has_direction = F.col("sine") >= _MIN_SINE
    angle = F.when(has_direction, F.atan2("sine", dot("start", "end"))).otherwise(0.0)
    tangent = build_vector(
        lambda axis: F.when(
            has_direction, F.col("across")[axis] / F.col("sine")
        ).otherwise(0.0)
    )
    segment_count = F.greatest(
        F.ceil(F.col("angle") * EARTH_RADIUS_KM / CELL_KM), F.lit(1)
    )
    with_counts = with_sine.withColumns(
        {"angle": angle, "tangent": tangent}
    ).withColumn("pieces", segment_count)
    segments = with_counts.selectExpr("*", "explode(sequence(1, pieces)) AS piece")
    cos, sin = (
        F.expr(f"{function}(angle * (piece - 0.5D) / pieces)")
        for function in ("cos", "sin")
    )
    return segments.select(
        "place_set",
        F.lit(1).alias("copies"),
        *[
            (blend("start", cos, "tangent", sin)[axis] * EARTH_RADIUS_KM).alias(axis)
            for axis in AXES
        ],
        (F.expr("angle / pieces / 2") * EARTH_RADIUS_KM).alias("extent"),
        blend("start", -sin, "tangent", cos).alias("heading"),
    )
