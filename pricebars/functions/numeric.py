"""Arithmetic on prices that may be null, zero, negative, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    raise_error,
    try_divide,
    try_sum,
    when,
)

# Tolerance for floating-point error: two means of the same constant prices can differ slightly.
ROUNDING_MARGIN = 1.000000001

# Variation in returns below these thresholds is rounding noise and is never used as a baseline.
MIN_VOLATILITY = 1e-6
MIN_VARIANCE = 1e-12


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), null for null."""
    return F.abs(value) < math.inf


def is_usable_price(price: Column) -> Column:
    """Return whether a price is finite and positive, or null for null input."""
    return (price > 0) & (price < math.inf)


def usable_price(price: Column) -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return when(is_usable_price(price), price)


def non_negative_volume(volume: Column) -> Column:
    """Replace null and negative volumes with 0."""
    return greatest(volume, lit(0))


def simple_return(price: Column, base_price: Column) -> Column:
    """Compute ``price / base_price - 1``; null if either is null or ``base_price`` is 0."""
    return try_divide(price, base_price) - 1


def clip(value: Column, limit: float) -> Column:
    """Clip a non-null value to ``[-limit, limit]``."""
    return greatest(least(value, lit(limit)), lit(-limit))


def exceeds_with_tolerance(value: Column, threshold: Column) -> Column:
    """Return whether ``value`` exceeds a positive ``threshold`` by more than rounding error."""
    return value > threshold * ROUNDING_MARGIN


def checked_sum(value: Column | str) -> Column:
    """Sum integers, failing the job on overflow even when ANSI mode is off."""
    overflow_error = when(
        count(value) > 0, raise_error("a sum does not fit into 64 bits")
    )
    return coalesce(try_sum(value), overflow_error)
