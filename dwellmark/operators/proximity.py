"""Exact nearest-neighbour distances and radius counts from points to sets of places, using equi-joins on grid cells.

Earth-centred Cartesian space is divided into cubic cells. The algorithm has three steps:

1. Summarise the places per cell at several resolutions, storing a bounding box and one representative place.
2. For each cell that contains points (a *tile*), search from coarse to fine for candidate cells of places: those
   within the largest radius, and those that may contain the nearest place. The number of tiles depends on the area
   covered, not on the number of points, so this step does not grow with the data.
3. Join each point to the places in its tile's candidate cells, and compute all measures in one aggregation.

There is no maximum search distance, and a point far from every place is still compared with only a few candidates.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import alias_columns
from dwellmark.functions.geo import (
    BOUNDARY_TOLERANCE_KM,
    EARTH_RADIUS_KM,
    chord_to_arc_km,
    arc_to_chord_km,
    is_valid_point,
    to_cartesian_km,
)
from dwellmark.functions.vectors import AXES
from dwellmark.operators.joins import attach
from dwellmark.sizing import task_count
from dwellmark.staging import StagedTable, stage

CELL_KM = 1.0
CELL_GROWTH = 4
# Approximate cost of processing one point, in ordinary rows; used to size partitions.
ROWS_PER_POINT = 20

_ROOT_CELL = "-1L"


@dataclass(frozen=True)
class PlaceGrid:
    """A hierarchical spatial index over named sets of places, built once and reusable across point tables."""

    names: Sequence[str]
    places: StagedTable
    cells: StagedTable
    levels: int

    @classmethod
    def build(cls, place_sets: Mapping[str, DataFrame]) -> PlaceGrid:
        """Build the index from tables with ``lon`` and ``lat``. Invalid points are dropped; duplicates each count."""
        tagged = [
            table.selectExpr(f"{set_id} AS place_set", "lon", "lat")
            for set_id, table in enumerate(place_sets.values())
        ]
        counts = (
            reduce(DataFrame.union, tagged)
            .where(is_valid_point())
            .groupBy("place_set", "lon", "lat")
            .count()
        )
        positions = counts.select(
            "place_set",
            F.col("count").alias("copies"),
            *alias_columns(to_cartesian_km()),
        )
        return cls.lay_out(list(place_sets), positions.withColumn("extent", F.lit(0.0)))

    @classmethod
    def lay_out(cls, names: Sequence[str], positions: DataFrame) -> Self:
        """Index rows with ``place_set``, ``copies``, ``x``, ``y``, ``z`` and ``extent``, a bounding radius in km."""
        places = stage(
            positions,
            span=F.expr(f"greatest({', '.join(f'max({a}) - min({a})' for a in AXES)})"),
        )
        span = places.metrics["span"] or 0.0
        levels = next(
            depth
            for depth in itertools.count(1)
            if CELL_KM * CELL_GROWTH**depth >= span
        )

        ids = [*map(_cell_id, range(levels)), _ROOT_CELL]
        hierarchy = ", ".join(
            f"struct({child} AS child, {parent} AS cell)"
            for child, parent in itertools.pairwise(ids)
        )
        cells = (
            places.frame.selectExpr("*", f"inline(array({hierarchy}))")
            .groupBy("place_set", "cell", "child")
            .agg(
                *_bounding_box("box", "extent"),
                F.expr("min_by(struct(x, y, z), xxhash64(x, y, z)) AS witness"),
            )
        )
        return cls(names, places, stage(cells), levels)

    def measure(self, points: DataFrame, radii_km: Mapping[str, float]) -> StagedTable:
        """Return one row per distinct valid ``(lon, lat)``, with its row count ``point_rows`` and each set's measures.

        ``<set>_km`` is the distance to the set's nearest place, or null if the set is empty. ``<set>_<label>`` counts
        the places within that label's radius, inclusive.
        """
        distinct = stage(
            points.where(is_valid_point())
            .groupBy("lon", "lat")
            .agg(F.count("*").alias("point_rows"))
        )
        point_cols = distinct.frame.columns
        num_partitions = task_count(points.sparkSession, distinct.rows * ROWS_PER_POINT)
        tiled_points = distinct.frame.withColumns(to_cartesian_km()).selectExpr(
            "*", f"{_cell_id(0)} AS tile"
        )
        squared_radii = {
            label: (arc_to_chord_km(km) + BOUNDARY_TOLERANCE_KM) ** 2
            for label, km in radii_km.items()
        }

        candidate_cells = self._cells_in_reach(
            tiled_points, max(squared_radii.values(), default=0.0)
        )
        box_dist_sq = _sum_of_squares_sql(
            [f"greatest(box_low_{a} - {a}, {a} - box_high_{a}, 0D)" for a in AXES]
        )
        point_cells = (
            attach(
                tiled_points.repartition(num_partitions, "lon", "lat"),
                candidate_cells,
                ["tile"],
            )
            .where(f"reach IS NULL OR {box_dist_sq} <= reach")
            .select(*point_cols, *AXES, "place_set", "cell")
        )
        geometry_cols = self.places.frame.drop("place_set", "copies").columns
        prefixed_cols = [F.col(name).alias(f"place_{name}") for name in geometry_cols]
        places = self.places.select(
            "place_set", "copies", F.expr(f"{_cell_id(0)} AS cell"), *prefixed_cols
        )
        pairs = attach(point_cells, places, ["place_set", "cell"]).select(
            *point_cols,
            "place_set",
            "copies",
            self._squared_chord().alias("squared_chord"),
        )

        measures = []
        for set_id, name in enumerate(self.names):
            set_dist_sq = f"if(place_set = {set_id}, squared_chord, NULL)"
            measures.append(
                chord_to_arc_km(F.expr(f"sqrt(min({set_dist_sq}))")).alias(f"{name}_km")
            )
            for label, limit in squared_radii.items():
                measures.append(
                    F.expr(f"sum(if({set_dist_sq} <= {limit!r}D, copies, 0))").alias(
                        f"{name}_{label}"
                    )
                )
        return stage(pairs.groupBy(*point_cols).agg(*measures))

    def enrich(self, frame: DataFrame, radii_km: Mapping[str, float]) -> DataFrame:
        """Add the proximity measures to every row; they are null for rows without valid coordinates."""
        # Join on hashes, which are collision-free for doubles. Spark would normalise raw double keys and shuffle twice.
        join_keys = {
            f"_{axis}_key": F.xxhash64(F.col(axis).cast("double"))
            for axis in ("lon", "lat")
        }
        measures = self.measure(frame, radii_km)
        lookup = measures.select(
            *alias_columns(join_keys), *measures.frame.drop("lon", "lat").columns
        )
        keyed = frame.withColumns(
            {
                name: F.when(is_valid_point(), key_hash)
                for name, key_hash in join_keys.items()
            }
        )
        enriched = attach(
            keyed,
            lookup,
            list(join_keys),
            weight="point_rows",
            skip_null_keys=True,
            wide=True,
        )
        return enriched.drop(*join_keys, "point_rows")

    def _squared_chord(self) -> Column:
        """Return the squared chord distance from a point's ``x``, ``y`` and ``z`` to a place (``place_*`` columns)."""
        return F.expr(_sum_of_squares_sql([f"{a} - place_{a}" for a in AXES]))

    def _cells_in_reach(
        self, tiled_points: DataFrame, squared_radius: float
    ) -> DataFrame:
        """Return the finest-level candidate cells per tile and set, with ``reach``, the squared search radius.

        The distance to any cell's representative place (``witness``) is an upper bound on the nearest-neighbour
        distance. A cell whose bounding box is beyond both the tightest bound and the radius is pruned with its subtree.
        """
        box_dist_sq = _sum_of_squares_sql(
            [
                f"greatest(box_low_{a} - tile_high_{a}, tile_low_{a} - box_high_{a}, 0D)"
                for a in AXES
            ]
        )
        upper_bound = _sum_of_squares_sql(
            [
                f"greatest(witness.{a} - tile_low_{a}, tile_high_{a} - witness.{a})"
                for a in AXES
            ]
        )
        search_bound = f"greatest(min({upper_bound}) OVER (PARTITION BY tile, place_set), {squared_radius!r}D) AS reach"
        tile_cols = ["tile", *_box_columns("tile"), "place_set"]

        tiles = tiled_points.groupBy("tile").agg(*_bounding_box("tile"))
        set_ids = f"explode(sequence(0, {len(self.names) - 1})) AS place_set"
        candidates = tiles.selectExpr("*", set_ids, f"{_ROOT_CELL} AS child")
        for _ in range(self.levels):
            children = attach(
                candidates.selectExpr(*tile_cols, "child AS cell"),
                self.cells,
                ["place_set", "cell"],
                how="inner",
            )
            candidates = children.selectExpr("*", search_bound).where(
                f"{box_dist_sq} <= reach"
            )
        return candidates.selectExpr(
            "tile", "place_set", "child AS cell", *_box_columns("box"), "reach"
        )


def _cell_id(level: int) -> str:
    """Build SQL for a bigint cell ID that packs the level and the three axis indexes (19 bits per axis)."""
    cell_km = CELL_KM * CELL_GROWTH**level
    indexes = [
        f"shiftleft(floor(({a} + {EARTH_RADIUS_KM}D) / {cell_km}D), {19 * i})"
        for i, a in enumerate(AXES)
    ]
    return f"({level << 57}L + {' + '.join(indexes)})"


def _box_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{side}_{axis}" for side in ("low", "high") for axis in AXES]


def _bounding_box(prefix: str, margin: str = "0") -> list[Column]:
    bounds = [
        f"{agg_func}({axis} {sign} {margin})"
        for agg_func, sign in (("min", "-"), ("max", "+"))
        for axis in AXES
    ]
    return [
        F.expr(f"{bound} AS {name}")
        for bound, name in zip(bounds, _box_columns(prefix))
    ]


def _sum_of_squares_sql(terms: Sequence[str]) -> str:
    return "(" + " + ".join(f"({term}) * ({term})" for term in terms) + ")"
