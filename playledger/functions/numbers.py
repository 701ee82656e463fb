"""Exact integer arithmetic and null-safe sums.

Clients can send any 64-bit value. Results that overflow 64 bits become null instead of failing the job.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.schemas import WIDE_DECIMAL


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, rounded toward negative infinity. The divisor must be positive."""
    return truncating_div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values and null on overflow."""
    return F.when(F.count(value) == 0, 0).otherwise(F.try_sum(value))


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to ``WIDE_DECIMAL`` to avoid overflow in multi-stage sums."""
    return (F.col(value) if isinstance(value, str) else value).cast(WIDE_DECIMAL)


def try_cast_long(value: Column) -> Column:
    """Cast a wide decimal to long, returning null on overflow."""
    return value.try_cast("long")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def level_band(level: Column) -> Column:
    """Round the level down to a multiple of ten."""
    return F.try_multiply(floor_div(level, 10), F.lit(10))


def weighted_sum(values: Iterable[Column], weights: Iterable[float]) -> Column:
    """Return the dot product of columns and fixed weights, such as a fitted model's coefficients."""
    return sum(
        (value * float(weight) for value, weight in zip(values, weights, strict=True)),
        F.lit(0.0),
    )
