"""Per-symbol time series analytics."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.analytics import risk, sessions, smoothing, trend
from pricebars.queries.inputs import (
    DAILY_BARS_SQL,
    HISTORY_WINDOW_SQL,
    trailing_window_sql,
    read_raw_bars,
)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with period returns."""
    return sessions.resample(read_raw_bars(spark, data_dir))


RESAMPLE_BARS_SQL = f"""
SELECT *, close / lag(close) OVER (PARTITION BY symbol, grain ORDER BY period_start) - 1
          AS period_return
FROM (SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start,
             arg_min(open, date) FILTER (isfinite(open) AND open > 0) AS open,
             max(high) FILTER (isfinite(high) AND high > 0) AS high,
             min(low) FILTER (isfinite(low) AND low > 0) AS low, arg_max(close, date) AS close,
             coalesce(sum(volume) FILTER (volume >= 0), 0)::BIGINT AS volume, count(*) AS num_bars
      FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({DAILY_BARS_SQL}))
      GROUP BY 1, 2, 3)"""

AVERAGE_STATES_SQL = f"""
SELECT *, lag(is_above) OVER history AS was_above, lag(is_above, 2) OVER history AS had_been_above
FROM (SELECT *, CASE WHEN bar_number >= 50 THEN ma_20 > ma_50 * 1.000000001 END AS is_above
      FROM (SELECT *, avg(close) {trailing_window_sql(20)} AS ma_20,
                   avg(close) {trailing_window_sql(50)} AS ma_50
            FROM ({DAILY_BARS_SQL}) {HISTORY_WINDOW_SQL}))
{HISTORY_WINDOW_SQL}"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the 20-bar and 50-bar moving averages cross."""
    return trend.detect_crossovers(read_raw_bars(spark, data_dir))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
SELECT symbol, date, CASE WHEN is_above THEN 'up' ELSE 'down' END AS direction, close, ma_20, ma_50
FROM ({AVERAGE_STATES_SQL}) WHERE is_above <> was_above"""


def crossover_rule_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 20/50 moving average crossover strategy against buy-and-hold per symbol."""
    return trend.backtest_crossover(read_raw_bars(spark, data_dir))


CROSSOVER_RULE_RETURNS_SQL = f"""
SELECT symbol, count(*) FILTER (was_above) AS bars_held,
       count(*) FILTER (was_above AND had_been_above IS NOT TRUE) AS entries,
       coalesce(product(close / previous) FILTER (was_above), 1) AS rule_growth,
       arg_max(close, date) / max(close) FILTER (bar_number = 50) AS hold_growth
FROM ({AVERAGE_STATES_SQL}) GROUP BY symbol HAVING count(*) > 50"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands and the trailing one-year high and low for each daily close."""
    return trend.compute_bollinger_bands(read_raw_bars(spark, data_dir))


PRICE_BANDS_SQL = f"""
SELECT symbol, date, close, avg(close) {trailing_window_sql(20)} AS ma_20,
       ma_20 + 2 * stddev_pop(close) {trailing_window_sql(20)} AS upper_band,
       ma_20 - 2 * stddev_pop(close) {trailing_window_sql(20)} AS lower_band,
       max(close) {trailing_window_sql(252)} AS high_252, min(close) {trailing_window_sql(252)} AS low_252,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM ({DAILY_BARS_SQL}) {HISTORY_WINDOW_SQL},
     earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING)"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, the MACD and its 9-bar signal line."""
    return smoothing.macd(read_raw_bars(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR)."""
    return smoothing.compute_rsi_and_atr(read_raw_bars(spark, data_dir))


def bull_bear_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising and falling phases, each ended by a 20% move from its own extreme."""
    return trend.detect_bull_bear_phases(read_raw_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    return risk.compute_max_drawdowns(read_raw_bars(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH daily AS (SELECT *, max(close) OVER history AS peak FROM ({DAILY_BARS_SQL}) {HISTORY_WINDOW_SQL}),
troughs AS (
    SELECT symbol, 1 - close / peak AS depth, date AS trough, peak AS top FROM daily
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, date) = 1)
SELECT symbol, depth AS max_drawdown, min(date) FILTER (depth > 0 AND close = top) AS peak_date,
       min(trough) FILTER (depth > 0) AS trough_date,
       min(date) FILTER (depth > 0 AND date > trough AND close >= top) AS recovery_date
FROM daily JOIN troughs USING (symbol) GROUP BY symbol, depth"""


def yearly_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth, annualised volatility, 95% VaR and expected shortfall by symbol and year."""
    return risk.compute_yearly_risk_profile(read_raw_bars(spark, data_dir))


YEARLY_RISK_RETURN_SQL = f"""
SELECT * EXCLUDE (worst), worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall
FROM (SELECT symbol, year(date)::INT AS year, count(*) AS num_returns,
             product(1 + return_1d) AS growth, avg(return_1d) AS mean_return,
             stddev_pop(return_1d) * sqrt(252) AS annual_volatility,
             list(return_1d ORDER BY return_1d)[1:(count(*) + 19) // 20] AS worst
      FROM ({DAILY_BARS_SQL}) WHERE bar_number > 1 GROUP BY 1, 2)"""
