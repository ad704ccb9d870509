"""Rolling sums, means, minimums and maximums over sliding window frames.

Spark recomputes a sliding frame for every row. This module splits a long frame into short blocks,
which are pre-aggregated once and then looked up. That takes about ``sqrt(length)`` steps per row
instead of ``length``. Unlike subtracting cumulative sums, it loses no precision, and a NaN affects
only the frames that contain it.
"""

import operator
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide

# Looking up a block costs about as much as aggregating this many rows.
_LOOKUP_COST = 3


class Reduction(NamedTuple):
    """An aggregate function, a combiner for partial results and the value for an empty frame."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None

    def over(self, column: str, frame: WindowSpec) -> Column:
        return coalesce(self.aggregate(column).over(frame), lit(self.empty))


SUM = Reduction(F.sum, operator.add, 0)
COUNT = Reduction(F.count, operator.add, 0)
MAX = Reduction(F.max, greatest, None)
MIN = Reduction(F.min, least, None)


class RollingAggregate(NamedTuple):
    """A reduction of ``column`` over the last ``length`` rows. Nulls are skipped."""

    reduction: Reduction
    column: str
    length: int


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Restrict ``window`` to the last ``length`` rows, including the current row."""
    return window.rowsBetween(1 - length, 0)


def with_rolling_aggregates(
    df: DataFrame, window: WindowSpec, aggs: Mapping[str, RollingAggregate]
) -> DataFrame:
    """Add a column for each entry in ``aggs``. Aggregates differing only in length share blocks."""
    block_size = _choose_block_size({agg.length for agg in aggs.values()})
    block_names = {
        (agg.reduction, agg.column): f"_block_{name}" for name, agg in aggs.items()
    }
    blocks = {
        name: reduction.over(column, trailing_window(window, block_size))
        for (reduction, column), name in block_names.items()
    }

    def combine_blocks(reduction: Reduction, column: str, length: int) -> Column:
        block_col = block_names[reduction, column]
        remainder = length % block_size
        partials = [
            (
                F.lag(block_col, lag, reduction.empty).over(window)
                if lag
                else col(block_col)
            )
            for lag in range(remainder, length, block_size)
        ]
        if remainder:
            partials.append(reduction.over(column, trailing_window(window, remainder)))
        return reduce(reduction.combine, partials)

    results = {name: combine_blocks(*agg) for name, agg in aggs.items()}
    return df.withColumns(blocks).withColumns(results).drop(*blocks)


def with_moving_means(
    df: DataFrame, window: WindowSpec, column: str, lengths: Mapping[str, int]
) -> DataFrame:
    """Add moving averages of ``column``. ``lengths`` maps output names to window sizes in rows."""
    if not lengths:
        return df
    sums = {
        name: RollingAggregate(SUM, column, length) for name, length in lengths.items()
    }
    counts = {
        f"_count_{name}": RollingAggregate(COUNT, column, length)
        for name, length in lengths.items()
    }
    means = {name: try_divide(name, count) for name, count in zip(sums, counts)}
    return (
        with_rolling_aggregates(df, window, sums | counts)
        .withColumns(means)
        .drop(*counts)
    )


def _choose_block_size(lengths: Collection[int]) -> int:
    def estimate_cost(size: int) -> int:
        return size + sum(_LOOKUP_COST * ((n - 1) // size) + n % size for n in lengths)

    return min(range(1, max(lengths) + 1), key=estimate_cost)
