"""Rounding and validation helpers for measures that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, when


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite, propagating nulls. Spark sorts NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether `value` is finite and greater than zero, propagating nulls."""
    return (value > 0) & (value < math.inf)


def to_cents(amount: Column) -> Column:
    """Convert to cents, rounding half away from zero; null if non-finite or out of bigint range."""
    # `round` gives the same result, but converts every value to a decimal internally.
    scaled = amount * 100
    nearest = rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    rounded = when(is_tie, scaled + signum(scaled) / 2).otherwise(nearest)
    return when(F.abs(scaled) < 2.0**63, rounded.cast("long"))


def to_cents_or_zero(amount: Column) -> Column:
    """Apply `to_cents`, defaulting null or invalid amounts to zero for use in ledgers."""
    return coalesce(to_cents(amount), lit(0))


def round_hundredths(value: Column) -> Column:
    """Round to two decimal places as NumPy does: scale as a double, then round half to even."""
    return rint(value * 100) / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
