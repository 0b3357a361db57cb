"""Numeric expressions that return null instead of raising when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    call_function,
    coalesce,
    floor,
    lit,
    nanvl,
    try_divide,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, to_column


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return to_column(value).isNotNull() & (F.abs(value) < math.inf)


def all_finite(values: ColumnOrName) -> Column:
    """Check that an array is non-null and all finite. A null element makes the overlap null, which yields false."""
    return arrays_overlap(values, lit([math.nan, math.inf, -math.inf])).eqNullSafe(
        False
    )


def finite_or_null(value: ColumnOrName) -> Column:
    return when(F.abs(value) < math.inf, to_column(value))


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate toward zero. Return null for NaN and values outside the signed 64-bit range."""
    value = to_column(value)
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if either is null or ``total`` is zero."""
    return try_divide(part, total) * 100


def add_present(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return coalesce(left + right, left, right)


def min_max_scale(value: ColumnOrName, min_value: Column, max_value: Column) -> Column:
    """Scale ``value`` so that ``min_value`` maps to 0 and ``max_value`` to 1. Return 0 if they are equal."""
    value_range = max_value - min_value
    return when(value_range == 0, 0.0).otherwise(
        (to_column(value) - min_value) / value_range
    )


def round_to_step_count(value: ColumnOrName, step: int) -> Column:
    """Round ``value / step`` to the nearest integer, with ties toward positive infinity."""
    return floor(to_column(value) / step + 0.5).cast("int")


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    value = to_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")
