"""Rounding and ratio helpers with exact tie-breaking and safe division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, stddev_samp, try_divide

from spendwatch.schema import MONEY_TOTAL

# Ties must round away from zero even if floating-point error leaves them just short of the midpoint.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-15


def round_double(value: Column, decimals: int) -> Column:
    """Round a double half away from zero, avoiding the per-row string conversion in `round`."""
    scale = 10.0**decimals
    adjusted = (
        value * (scale + scale * _RELATIVE_TOLERANCE)
        + signum(value) * _ABSOLUTE_TOLERANCE
    )
    # Adding zero normalizes -0.0 to 0.0.
    return rint(adjusted) / scale + 0.0


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return a decimal quotient rounded half away from zero, or null if the denominator is 0."""
    return F.round(try_divide(numerator, denominator), decimals)


def rounded_mean(value: Column | str, decimals: int) -> Column:
    """Aggregate a decimal column to its rounded mean. Using `avg` would cause double rounding."""
    return rounded_ratio(F.sum(value), F.count(value), decimals)


def percent(count: Column, total: Column) -> Column:
    """Return `count` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(count * 100.0, total)


def rounded_percent(count: Column, total: Column, decimals: int) -> Column:
    """Return 100 * count / total rounded half away from zero, or null if `total` is 0."""
    return rounded_ratio((count * 100).cast("decimal(20,0)"), total, decimals).cast(
        "double"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sample_stddev(value: Column | str) -> Column:
    """Compute the sample standard deviation: exactly 0 for equal values, null for a single value.

    Merging partial aggregates introduces floating-point error where the result should be 0.
    Dividing by that error would produce false outliers in a category with a constant price.
    """
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("double")
