"""Trend following: moving average crossovers, Bollinger Bands, yearly ranges, bull/bear phases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    product,
    stddev_pop,
    struct,
    when,
)

from pricebars.functions.numeric import exceeds_with_tolerance
from pricebars.operators.daily import (
    get_daily_bars,
    history_window,
    rolling_window,
    pack_histories,
    with_bar_number,
)
from pricebars.operators.frames import (
    MAX,
    MIN,
    RollingAggregate,
    with_rolling_aggregates,
    with_moving_means,
)
from pricebars.schema import DAY_KEY


def detect_crossovers(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Return the days on which the fast moving average crosses the slow one, ``up`` or ``down``."""
    direction = when(col("is_above"), "up").otherwise("down").alias("direction")
    return (
        _with_crossover_signal(bars, fast, slow)
        .filter(col("is_above") != col("was_above"))
        .select(*DAY_KEY, direction, "close", f"ma_{fast}", f"ma_{slow}")
    )


def backtest_crossover(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Backtest a long-only moving average crossover strategy against buy-and-hold.

    The position is held while the fast average is above the slow one. Trades execute at the signal
    bar's close, so returns accrue from the next bar. Transaction costs are ignored.
    """
    is_long = col("was_above")
    is_entry = is_long & ~coalesce(lag(is_long).over(history_window()), lit(False))
    growth = col("close") / lag("close").over(history_window())
    first_close = F.max(when(col("bar_number") == slow, col("close")))
    return (
        _with_crossover_signal(bars, fast, slow)
        .withColumns(
            {"enters": is_entry, "growth": when(is_long, growth).otherwise(1.0)}
        )
        .filter(col("bar_number") >= slow)
        .groupBy("symbol")
        .agg(
            count_if(is_long).alias("bars_held"),
            count_if("enters").alias("entries"),
            product("growth").alias("rule_growth"),
            (max_by("close", "date") / first_close).alias("hold_growth"),
            F.max("bar_number").alias("num_bars"),
        )
        .filter(col("num_bars") > slow)
        .drop("num_bars")
    )


def compute_bollinger_bands(
    bars: DataFrame, window: int = 20, width: float = 2.0, year: int = 252
) -> DataFrame:
    """Compute Bollinger Bands at ``width`` standard deviations, and ``year``-bar highs and lows."""
    close = col("close")
    moving_avg = col(f"ma_{window}")
    extremes = {
        "earlier_high": RollingAggregate(MAX, "close", year - 1),
        "earlier_low": RollingAggregate(MIN, "close", year - 1),
    }
    rolling_df = with_rolling_aggregates(
        get_daily_bars(bars), history_window(), extremes
    ).withColumns(
        {
            **{name: lag(name).over(history_window()) for name in extremes},
            f"ma_{window}": avg(close).over(rolling_window(window)),
            "half_width": width * stddev_pop(close).over(rolling_window(window)),
        }
    )
    return rolling_df.select(
        *DAY_KEY,
        close,
        moving_avg,
        (moving_avg + col("half_width")).alias("upper_band"),
        (moving_avg - col("half_width")).alias("lower_band"),
        greatest(close, "earlier_high").alias(f"high_{year}"),
        least(close, "earlier_low").alias(f"low_{year}"),
        coalesce(close > col("earlier_high"), lit(False)).alias("new_high"),
        coalesce(close < col("earlier_low"), lit(False)).alias("new_low"),
    )


def detect_bull_bear_phases(
    bars: DataFrame, fall_to: float = 0.8, rise_to: float = 1.2
) -> DataFrame:
    """Segment each symbol's history into alternating bull and bear phases, starting with bull.

    A bull phase ends at the first close below ``fall_to`` times its peak, a bear phase at the first
    above ``rise_to`` times its trough. Each boundary depends on the previous one, so this uses a
    fold over the history rather than a window function.
    """

    def start_phase(bar: Column, is_bull: Column) -> Column:
        return _phase_struct(bar.date, bar.date, is_bull, lit(1), bar.close)

    def update_state(state: Column, bar: Column) -> Column:
        phase = state.open
        is_reversal = when(
            phase.is_bull, bar.close < fall_to * phase.extreme
        ).otherwise(bar.close > rise_to * phase.extreme)
        extreme = when(phase.is_bull, greatest(phase.extreme, bar.close)).otherwise(
            least(phase.extreme, bar.close)
        )
        extended_phase = _phase_struct(
            phase.first, bar.date, phase.is_bull, phase.bars + 1, extreme
        )
        reversal_state = _state(
            array_append(state.closed, phase), start_phase(bar, ~phase.is_bull)
        )
        return when(is_reversal, reversal_state).otherwise(
            _state(state.closed, extended_phase)
        )

    days = col("days")
    initial_phase = start_phase(days[0], lit(True))
    phases = aggregate(
        F.slice(days, 2, F.size(days)),
        _state(array_repeat(initial_phase, 0), initial_phase),
        update_state,
        lambda state: array_append(state.closed, state.open),
    )
    return (
        pack_histories(get_daily_bars(bars), "close")
        .withColumn("days", arrays_zip("date", "close"))
        .select("symbol", inline(phases))
        .select(
            "symbol",
            col("first").alias("phase_start"),
            col("last").alias("phase_end"),
            when(col("is_bull"), "bull").otherwise("bear").alias("kind"),
            col("bars").cast("bigint").alias("num_bars"),
            col("extreme").alias("extreme_close"),
        )
    )


def _phase_struct(
    start_date: Column,
    end_date: Column,
    is_bull: Column,
    num_bars: Column,
    extreme: Column,
) -> Column:
    return struct(
        start_date.alias("first"),
        end_date.alias("last"),
        is_bull.alias("is_bull"),
        num_bars.alias("bars"),
        extreme.alias("extreme"),
    )


def _state(closed_phases: Column, open_phase: Column) -> Column:
    return struct(closed_phases.alias("closed"), open_phase.alias("open"))


def _with_crossover_signal(bars: DataFrame, fast: int, slow: int) -> DataFrame:
    """Return daily bars with both averages, ``is_above`` and ``was_above``, null during warm-up."""
    window_sizes = {f"ma_{size}": size for size in (fast, slow)}
    is_above = exceeds_with_tolerance(col(f"ma_{fast}"), col(f"ma_{slow}"))
    return (
        with_moving_means(
            with_bar_number(get_daily_bars(bars)),
            history_window(),
            "close",
            window_sizes,
        )
        .withColumn("is_above", when(col("bar_number") >= slow, is_above))
        .withColumn("was_above", lag("is_above").over(history_window()))
    )
