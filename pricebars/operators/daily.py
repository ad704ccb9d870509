"""Daily bars: one valid bar per symbol and date, the input to most analytics.

After deduplication, a symbol has at most one row per calendar day, however often it was loaded.
This bound makes per-symbol windows and arrays safe on daily bars, unlike on raw bars.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    exp,
    inline,
    log,
    row_number,
    sort_array,
    struct,
    when,
)

from pricebars.functions.numeric import MIN_VOLATILITY, clip, is_usable_price
from pricebars.operators.frames import trailing_window
from pricebars.operators.indicators import BY_DATE, RETURN_COLUMN, step_return
from pricebars.operators.versions import get_latest_bars_by_symbol

# Models clip returns to this magnitude so stock splits and bad ticks do not dominate statistics.
RETURN_LIMIT = 0.25


def history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return BY_DATE.window()


def rolling_window(length: int) -> WindowSpec:
    """Return a window over a symbol's last ``length`` daily bars."""
    return trailing_window(history_window(), length)


def expanding_window() -> WindowSpec:
    """Return a window over a symbol's daily bars up to and including the current row."""
    return history_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return a window over all of a symbol's daily bars."""
    return history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def symbol_geometric_mean(value: Column) -> Column:
    """Return the per-symbol geometric mean of a move or volatility, robust to halts and spikes."""
    return exp(
        avg(when(value > MIN_VOLATILITY, log(value))).over(full_history_window())
    )


def get_daily_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Return ``symbol``, ``date``, ``close`` and ``columns`` from each day's last loaded bar.

    A day is dropped if that bar's close is not finite and positive. The result is partitioned by
    symbol and sorted by date, so windows and aggregations by symbol need no extra shuffle.
    """
    latest_bars = get_latest_bars_by_symbol(bars, ("close", *columns))
    return latest_bars.filter(is_usable_price(col("close")))


def with_returns(daily_bars: DataFrame, clipped: bool = False) -> DataFrame:
    """Add ``return_1d`` since the previous daily bar, ignoring date gaps; null on the first bar."""
    df = daily_bars.withColumn(RETURN_COLUMN, step_return("close", history_window()))
    if not clipped:
        return df
    returns = col(RETURN_COLUMN)
    return df.withColumn(
        RETURN_COLUMN, when(returns.isNotNull(), clip(returns, RETURN_LIMIT))
    )


def get_daily_returns(bars: DataFrame, clipped: bool = False) -> DataFrame:
    """Return ``symbol``, ``date``, ``close`` and ``return_1d``, skipping a symbol's first day."""
    return with_returns(get_daily_bars(bars), clipped).filter(
        col(RETURN_COLUMN).isNotNull()
    )


def with_bar_number(daily_bars: DataFrame) -> DataFrame:
    """Add ``bar_number``, the 1-based row number per symbol in date order."""
    return daily_bars.withColumn("bar_number", row_number().over(history_window()))


def pack_histories(daily_bars: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per symbol, with ``date`` and ``columns`` as date-ordered arrays."""
    names = ("date", *columns)
    sorted_bars = sort_array(collect_list(struct(*names))).alias("bars")
    packed = daily_bars.groupBy("symbol").agg(sorted_bars)
    return packed.select("symbol", *(col("bars")[name].alias(name) for name in names))


def unpack_histories(packed: DataFrame) -> DataFrame:
    """Invert ``pack_histories`` by zipping and exploding every column except ``symbol``."""
    array_cols = [name for name in packed.columns if name != "symbol"]
    return packed.select("symbol", inline(arrays_zip(*array_cols)))
