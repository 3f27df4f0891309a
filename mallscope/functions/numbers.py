"""Numeric expressions for scoring. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Floating-point sums are nondeterministic in their last digits, so comparisons are limited to this precision.
SIGNIFICANT_DECIMALS = 9
EPSILON = 1e-9


def integer_divide(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    divisor = F.lit(divisor) if isinstance(divisor, int) else F.nullifzero(divisor)
    return F.call_function("div", dividend, divisor)


def truncated_mean(column: str) -> Column:
    """Aggregate an integer column to its exact mean, truncated toward zero."""
    return integer_divide(F.sum(column), F.count(column))


def round_for_comparison(value: Column | str) -> Column:
    """Round a value for sorting and comparison, so that equal scores tie deterministically."""
    return F.round(value, SIGNIFICANT_DECIMALS)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with zero to remove floating-point noise."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def stddev_or_null(column: str) -> Column:
    """Aggregate a column to its population standard deviation, or null if all values are equal."""
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column))


def clip_symmetric(value: Column, bound: float) -> Column:
    """Clip a value to ``[-bound, bound]``, preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def log_scale(value: Column | str) -> Column:
    """Return ``ln(value + 1)``, which makes counts and durations approximately normally distributed."""
    return F.ln((F.col(value) if isinstance(value, str) else value) + 1)


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change, or 0 if either value is null or ``previous`` is zero."""
    return F.coalesce(snap_to_zero(F.try_divide(current, previous) - 1), F.lit(0.0))


def min_max_scale(column: str, window: WindowSpec) -> Column:
    """Min-max scale a column to [0, 1] over ``window``. Return null if the minimum equals the maximum."""
    min_value = F.min(column).over(window)
    max_value = F.max(column).over(window)
    return F.try_divide(F.col(column) - min_value, max_value - min_value)


def harmonic_mean(*columns: str) -> Column:
    """Return the harmonic mean of positive values, which is dominated by the smallest."""
    first_reciprocal, *other_reciprocals = (1 / F.col(column) for column in columns)
    return len(columns) / sum(other_reciprocals, first_reciprocal)
