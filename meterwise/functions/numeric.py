"""Numeric expressions and aggregates that safely handle constant and empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences up to this size are treated as floating-point noise.
TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def mean(value: Column | str) -> Column:
    """Compute the mean, clamped to the input range so that it is exact for a constant column."""
    return clamp(F.avg(value), F.min(value), F.max(value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    both_vary = (F.max(x) - F.min(x) >= TOLERANCE) & (F.max(y) - F.min(y) >= TOLERANCE)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary & is_finite(r), clamp(r, -1.0, 1.0))
