"""Calendar expressions on the ``date`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, trunc, weekday


def is_weekend() -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday("date") >= 5


def explode_periods(*grains: str) -> Column:
    """Explode into one row per ``grain``, such as day, week or month, with its ``period_start``."""
    period_starts = [
        col("date") if grain == "day" else trunc("date", grain) for grain in grains
    ]
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in zip(grains, period_starts)
    ]
    return inline(array(*periods))
