"""Strict numeric parsing, exact rounding, and statistics that return null when undefined."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column

# Spark's casts also accept padding, 'NaN', 'Infinity' and suffixes such as '1d'; these patterns do not.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
}


def parse_number(text: ColumnLike, data_type: str) -> Column:
    """Parse a string as ``int``, ``bigint`` or ``double``; return null on invalid input or overflow."""
    return F.when(
        F.rlike(text, F.lit(rf"\A{NUMBER_PATTERNS[data_type]}\z")),
        cast_finite(text, data_type),
    )


def cast_finite(text: ColumnLike, data_type: str) -> Column:
    """Cast a string with Spark's lenient ``try_cast``, replacing non-finite doubles with null."""
    value = as_column(text).try_cast(data_type)
    return F.when(F.abs(value) < math.inf, value) if data_type == "double" else value


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(2**52)


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int
) -> Column:
    """Divide two integers and round half to even; return null if the denominator is zero.

    Uses decimal division because floating-point error can push an exact tie in either direction.
    """
    quotient = F.try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return F.bround(quotient, decimals).cast("double")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Compute the weighted sum of the named columns; null if any of them is null."""
    return reduce(
        operator.add, [F.col(name) * float(weight) for name, weight in weights.items()]
    )


def squared_error(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Compute the squared difference between actual and predicted values."""
    error = as_column(actual) - as_column(predicted)
    return error * error


def rmse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Aggregate function: compute the root mean squared error."""
    return F.sqrt(F.avg(squared_error(actual, predicted)))


def has_multiple_values(value: ColumnLike) -> Column:
    """Aggregate function: check for at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate function: compute Pearson correlation; null if either column is constant. Expects non-null inputs."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
