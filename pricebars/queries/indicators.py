"""Returns, rolling volatility and moving averages."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.analytics import adjustments, market, sessions
from pricebars.operators.indicators import (
    BY_DATE_AND_LOAD_ORDER,
    IndicatorWindows,
    with_indicators,
    with_previous,
)
from pricebars.operators.series import Series
from pricebars.queries.inputs import (
    DAILY_BARS_SQL,
    HISTORY_WINDOW_SQL,
    indicators_sql,
    read_raw_bars,
)
from pricebars.sources.tables import read_table

_BASE_COLUMNS = ("bar_id", "symbol", "date", "close")
_SHORT_WINDOWS = IndicatorWindows(means=(2, 3), volatility=3)


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the return, 20-row volatility and 20- and 50-row moving averages to each bar."""
    return with_indicators(
        read_raw_bars(spark, data_dir), series=BY_DATE_AND_LOAD_ORDER
    )


TECHNICAL_INDICATORS_SQL = indicators_sql("price_bars", "date, bar_id")


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the close of the symbol's previous row to each bar."""
    bars = read_raw_bars(spark, data_dir).select(*_BASE_COLUMNS)
    return with_previous(bars, "close", "previous_close", BY_DATE_AND_LOAD_ORDER)


PREVIOUS_CLOSE_SQL = """
SELECT bar_id, symbol, date, close,
       lag(close) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST, bar_id) AS previous_close
FROM price_bars"""


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's daily return. Spark prunes the unselected indicator columns."""
    return technical_indicators(spark, data_dir).select(*_BASE_COLUMNS, "return_1d")


DAILY_RETURN_SQL = f"""
SELECT bar_id, symbol, date, close, return_1d FROM ({TECHNICAL_INDICATORS_SQL})"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the trailing 20 returns for each bar."""
    return technical_indicators(spark, data_dir).select(*_BASE_COLUMNS, "vol_20d")


ROLLING_VOLATILITY_SQL = f"""
SELECT bar_id, symbol, date, close, vol_20d FROM ({TECHNICAL_INDICATORS_SQL})"""


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20- and 50-row moving averages of the close for each bar."""
    return technical_indicators(spark, data_dir).select(
        *_BASE_COLUMNS, "ma_20", "ma_50"
    )


MOVING_AVERAGES_SQL = f"""
SELECT bar_id, symbol, date, close, ma_20, ma_50 FROM ({TECHNICAL_INDICATORS_SQL})"""


def indicators_other_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicators on a non-price time series: each user's event values."""
    events = read_table(spark, data_dir, "events")
    # Events can be exact duplicates; the file row index breaks ties so long runs can be split.
    indexed = events.select("event_id", "user_id", "ts", "value", "_metadata.row_index")
    by_user = Series(("user_id",), ("ts", "event_id", "value", "row_index"))
    return with_indicators(indexed, _SHORT_WINDOWS, by_user, price="value").drop(
        "row_index"
    )


INDICATORS_OTHER_SERIES_SQL = indicators_sql(
    "(SELECT event_id, user_id, ts, value FROM events)",
    "ts, event_id, value",
    _SHORT_WINDOWS,
    key="user_id",
    price="value",
)


def indicators_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily indicators over windows of 20 and 50 calendar days instead of rows."""
    return sessions.compute_calendar_day_indicators(read_raw_bars(spark, data_dir))


INDICATORS_CALENDAR_DAYS_SQL = f"""
SELECT symbol, date, close, return_1d, stddev_pop(return_1d) OVER days_20 AS vol_20d,
       avg(close) OVER days_20 AS ma_20, avg(close) OVER days_50 AS ma_50,
       count(*) OVER days_20 AS bars_20
FROM ({DAILY_BARS_SQL})
WINDOW days_20 AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 19 DAYS PRECEDING),
       days_50 AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 49 DAYS PRECEDING)"""


def latest_indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest bar, indicators and days behind the latest date in the data."""
    return market.get_latest_snapshot(read_raw_bars(spark, data_dir))


LATEST_INDICATOR_SNAPSHOT_SQL = f"""
SELECT symbol, bar_id, date, close, return_1d, vol_20d, ma_20, ma_50,
       (max(date) OVER () - date)::INT AS days_behind
FROM ({TECHNICAL_INDICATORS_SQL}) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, bar_id DESC) = 1"""

ADJUSTABLE_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, adj_close, row_number() OVER history AS bar_number
FROM ({DAILY_BARS_SQL}) WHERE isfinite(adj_close) AND adj_close > 0 {HISTORY_WINDOW_SQL}"""


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and payouts from changes in the ratio of adjusted close to close."""
    return adjustments.detect_corporate_actions(read_raw_bars(spark, data_dir))


ADJUSTMENT_EVENTS_SQL = f"""
SELECT *, CASE WHEN factor_change > 1.2 THEN 'split'
               WHEN factor_change < 0.8 THEN 'reverse_split' ELSE 'payout' END AS kind
FROM (SELECT symbol, date, lag(date) OVER history AS previous_date,
             (adj_close / close) / lag(adj_close / close) OVER history AS factor_change
      FROM ({ADJUSTABLE_BARS_SQL}) {HISTORY_WINDOW_SQL})
WHERE abs(factor_change - 1) > 0.001"""


def adjusted_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust bars for splits and payouts, and compute indicators over full windows only."""
    return adjustments.compute_adjusted_bars(read_raw_bars(spark, data_dir))


ADJUSTED_INDICATORS_SQL = f"""
SELECT symbol, date, open * adj_close / close AS adj_open, high * adj_close / close AS adj_high,
       low * adj_close / close AS adj_low, adj_close, return_1d,
       CASE WHEN bar_number >= 21 THEN vol_20d END AS vol_20d,
       CASE WHEN bar_number >= 20 THEN ma_20 END AS ma_20,
       CASE WHEN bar_number >= 50 THEN ma_50 END AS ma_50
FROM ({indicators_sql(f"({ADJUSTABLE_BARS_SQL})", price="adj_close")})"""
