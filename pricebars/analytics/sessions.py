"""Trading calendar operations: gap detection, forward fill, calendar-day windows and resampling."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    stddev_pop,
    unix_date,
    when,
)

from pricebars.functions.dates import explode_periods, is_weekend
from pricebars.functions.numeric import (
    checked_sum,
    is_usable_price,
    non_negative_volume,
    usable_price,
)
from pricebars.operators.daily import get_daily_bars, history_window
from pricebars.operators.indicators import (
    DEFAULT_WINDOWS,
    IndicatorWindows,
    step_return,
)
from pricebars.operators.joins import broadcast_calendar
from pricebars.operators.versions import get_latest_bars_by_symbol
from pricebars.schema import DAY_KEY


def get_trading_sessions(bars: DataFrame) -> DataFrame:
    """Return each distinct weekday ``date`` in ``bars`` with its ``session`` number."""
    dates = bars.filter(~is_weekend()).select("date").distinct()
    # An unpartitioned window is safe here because there is only one row per date.
    return dates.withColumn("session", row_number().over(Window.orderBy("date")))


def find_session_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of missing sessions between each symbol's first and last session."""
    sessions = get_trading_sessions(bars)
    gaps = (
        get_latest_bars_by_symbol(bars, columns=())
        .join(broadcast_calendar(sessions), "date")
        .select(
            "symbol",
            (lag("session").over(history_window()) + 1).alias("first"),
            (col("session") - 1).alias("last"),
        )
        .filter(col("first") <= col("last"))
    )
    dated_gaps = _with_session_date(gaps, sessions, "first", "gap_start")
    dated_gaps = _with_session_date(dated_gaps, sessions, "last", "gap_end")
    gap_length = (col("last") - col("first") + 1).cast("bigint")
    return dated_gaps.select(
        "symbol", "gap_start", "gap_end", gap_length.alias("missing_sessions")
    )


def forward_fill_sessions(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and session in its date range, forward-filling the last valid close.

    Each bar is exploded into the sessions up to the next bar, avoiding a calendar cross join.
    """
    sessions = get_trading_sessions(bars)
    next_session = coalesce(lead("session").over(history_window()), col("session") + 1)
    filled = (
        get_daily_bars(bars, "volume")
        .join(broadcast_calendar(sessions), "date")
        .withColumn("next_session", next_session)
        .withColumn("covers", explode(sequence("session", col("next_session") - 1)))
        .withColumnRenamed("date", "source_date")
    )
    is_filled = col("source_date") < col("date")
    return _with_session_date(filled, sessions, "covers", "date").select(
        *DAY_KEY,
        "close",
        when(is_filled, 0).otherwise(col("volume")).alias("volume"),
        "source_date",
        is_filled.alias("is_filled"),
    )


def compute_calendar_day_indicators(
    bars: DataFrame, windows: IndicatorWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute indicators over calendar days instead of rows, so windows with gaps have fewer bars.

    ``bars_<n>`` counts the bars in the volatility window.
    """
    day_window = Window.partitionBy("symbol").orderBy("day")

    def trailing_window(days: int) -> WindowSpec:
        return day_window.rangeBetween(1 - days, 0)

    indicators = {
        windows.volatility_column: stddev_pop("return_1d").over(
            trailing_window(windows.volatility)
        ),
        **{
            name: avg("close").over(trailing_window(n))
            for name, n in windows.mean_lengths.items()
        },
        f"bars_{windows.volatility}": count("*").over(
            trailing_window(windows.volatility)
        ),
    }
    return (
        get_daily_bars(bars)
        .withColumn("day", unix_date("date"))
        .withColumn("return_1d", step_return("close", day_window))
        .withColumns(indicators)
        .drop("day")
    )


def resample(bars: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Resample daily bars to each grain (week, month, quarter or year) and add period returns."""
    valid_open_date = when(is_usable_price(col("open")), col("date"))
    period_window = Window.partitionBy("symbol", "grain").orderBy("period_start")
    return (
        get_daily_bars(bars, "open", "high", "low", "volume")
        .select("*", explode_periods(*grains))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", valid_open_date).alias("open"),
            F.max(usable_price(col("high"))).alias("high"),
            F.min(usable_price(col("low"))).alias("low"),
            max_by("close", "date").alias("close"),
            checked_sum(non_negative_volume(col("volume"))).alias("volume"),
            count("*").alias("num_bars"),
        )
        .withColumn("period_return", step_return("close", period_window))
    )


def _with_session_date(
    df: DataFrame, sessions: DataFrame, session_col: str, date_col: str
) -> DataFrame:
    """Look up the date of the session number in ``session_col`` and add it as ``date_col``."""
    dates = sessions.select(
        col("session").alias(session_col), col("date").alias(date_col)
    )
    return df.join(broadcast_calendar(dates), session_col)
