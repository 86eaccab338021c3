"""Operations on 3D vectors represented as structs with ``x``, ``y`` and ``z`` fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column

AXES = "xyz"


def build_vector(component_fn: Callable[[str], Column]) -> Column:
    """Build a vector struct by calling ``component_fn`` for each axis."""
    return F.struct(*[component_fn(axis).alias(axis) for axis in AXES])


def blend(
    a: ColumnLike, a_weight: Column | float, b: ColumnLike, b_weight: Column | float
) -> Column:
    """Compute the linear combination ``a * a_weight + b * b_weight``."""
    return build_vector(
        lambda axis: as_column(a)[axis] * a_weight + as_column(b)[axis] * b_weight
    )


def dot(a: ColumnLike, b: ColumnLike) -> Column:
    """Compute the dot product of two vectors."""
    x, y, z = (as_column(a)[axis] * as_column(b)[axis] for axis in AXES)
    return x + y + z


def squared_distance(a: ColumnLike, b: ColumnLike) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return _sum_of_squares(lambda axis: as_column(a)[axis] - as_column(b)[axis])


def bounding_box(point: ColumnLike) -> dict[str, Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of the points' axis-aligned bounding box."""
    coords = as_column(point)
    return {
        "low": build_vector(lambda axis: F.min(coords[axis])),
        "high": build_vector(lambda axis: F.max(coords[axis])),
    }


def squared_box_distance(
    low: ColumnLike, high: ColumnLike, other_low: ColumnLike, other_high: ColumnLike
) -> Column:
    """Compute the squared minimum distance between two bounding boxes; 0 if they touch or overlap."""
    a_low, a_high, b_low, b_high = map(as_column, (low, high, other_low, other_high))
    return _sum_of_squares(
        lambda axis: F.greatest(
            a_low[axis] - b_high[axis], b_low[axis] - a_high[axis], F.lit(0.0)
        )
    )


def _sum_of_squares(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = map(component_fn, AXES)
    return x * x + y * y + z * z
