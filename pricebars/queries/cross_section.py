"""Cross-sectional analytics across symbols."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.analytics import copies, correlation, lookalikes, market, risk
from pricebars.queries.inputs import (
    CLIPPED_RETURNS_SQL,
    DAILY_BARS_SQL,
    EXCHANGES_SQL,
    HISTORY_WINDOW_SQL,
    trailing_window_sql,
    listings,
    read_raw_bars,
)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.get_top_movers(read_raw_bars(spark, data_dir))


DAILY_TOP_MOVERS_SQL = f"""
SELECT date, CASE WHEN return_1d > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY date, side ORDER BY abs(return_1d) DESC, symbol)::INT
           AS place,
       symbol, close, return_1d
FROM ({DAILY_BARS_SQL}) WHERE return_1d <> 0 QUALIFY place <= 10"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers, decliners and symbols above their 50-bar moving average."""
    return market.compute_market_breadth(read_raw_bars(spark, data_dir))


MARKET_BREADTH_SQL = f"""
SELECT *, sum(advancers - decliners) OVER (ORDER BY date)::BIGINT AS advance_decline_line
FROM (SELECT date, count(*) AS num_symbols, count(*) FILTER (close > previous) AS advancers,
             count(*) FILTER (close < previous) AS decliners,
             count(*) FILTER (close = previous) AS unchanged,
             count(*) FILTER (bar_number >= 50 AND close > 1.000000001 * ma_50) AS above_ma_50
      FROM (SELECT *, avg(close) {trailing_window_sql(50)} AS ma_50
            FROM ({DAILY_BARS_SQL}) {HISTORY_WINDOW_SQL})
      GROUP BY date)"""


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each exchange."""
    return market.compute_exchange_indices(
        read_raw_bars(spark, data_dir), listings(spark, data_dir)
    )


EQUAL_WEIGHT_INDEX_SQL = f"""
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY listing_exchange ORDER BY date)
          AS index_level
FROM (SELECT coalesce(exchange, 'unknown') AS listing_exchange, date, count(*) AS num_symbols,
             avg(return_1d) AS mean_return
      FROM ({CLIPPED_RETURNS_SQL}) LEFT JOIN ({EXCHANGES_SQL}) USING (symbol) GROUP BY 1, 2)"""


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta and correlation over a rolling window of 60 returns."""
    return risk.compute_market_betas(read_raw_bars(spark, data_dir))


ROLLING_MARKET_BETA_SQL = f"""
SELECT symbol, date, market_return,
       CASE WHEN market_variance >= 1e-12 THEN covariance / market_variance END AS beta,
       CASE WHEN least(own_variance, market_variance) >= 1e-12
            THEN covariance / sqrt(own_variance * market_variance) END AS correlation
FROM (SELECT *, row_number() OVER history AS number,
             covar_pop(return_1d, market_return) {trailing_window_sql(60)} AS covariance,
             var_pop(return_1d) {trailing_window_sql(60)} AS own_variance,
             var_pop(market_return) {trailing_window_sql(60)} AS market_variance
      FROM (SELECT *, avg(return_1d) OVER (PARTITION BY date) AS market_return
            FROM ({CLIPPED_RETURNS_SQL})) {HISTORY_WINDOW_SQL})
WHERE number >= 60"""


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quintiles of six-month momentum and each quintile's next-month return."""
    return market.compute_momentum_quintiles(read_raw_bars(spark, data_dir))


MOMENTUM_QUINTILES_SQL = f"""
WITH months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, arg_max(close, date) AS close
    FROM ({DAILY_BARS_SQL}) GROUP BY 1, 2),
growth AS (
    SELECT own.symbol, own.month_start, own.close / past.close AS momentum,
           later.close / own.close - 1 AS next_return
    FROM months AS own
    JOIN months AS past
         ON past.symbol = own.symbol AND past.month_start = own.month_start - INTERVAL 6 MONTH
    LEFT JOIN months AS later
         ON later.symbol = own.symbol AND later.month_start = own.month_start + INTERVAL 1 MONTH)
SELECT month_start, (5 * (place - 1) // size + 1)::INT AS quintile, count(*) AS num_symbols,
       avg(momentum) AS avg_momentum, avg(next_return) AS avg_next_return
FROM (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, symbol) AS place,
             count(*) OVER (PARTITION BY month_start) AS size FROM growth)
GROUP BY 1, 2"""


def liquid_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return covariance and correlation for the 200 most liquid symbols."""
    return correlation.compute_correlation_matrix(read_raw_bars(spark, data_dir))


LIQUID_CORRELATION_MATRIX_SQL = f"""
WITH liquid AS (
    SELECT * FROM ({CLIPPED_RETURNS_SQL}) WHERE symbol IN (
        SELECT symbol FROM ({DAILY_BARS_SQL}) GROUP BY symbol
        ORDER BY sum(close * greatest(volume, 0) ORDER BY date) DESC, symbol LIMIT 200))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS num_days,
       covar_pop(a.return_1d, b.return_1d) AS covariance,
       CASE WHEN least(var_pop(a.return_1d), var_pop(b.return_1d)) >= 1e-12
            THEN corr(a.return_1d, b.return_1d) END AS correlation
FROM liquid AS a JOIN liquid AS b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 60"""


def copied_history_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of symbols linked by ten or more identical bars."""
    return copies.find_duplicate_symbol_groups(read_raw_bars(spark, data_dir))


COPIED_HISTORY_GROUPS_SQL = f"""
WITH RECURSIVE traded AS (SELECT * FROM ({DAILY_BARS_SQL}) WHERE volume > 0),
links AS (
    SELECT a.symbol, b.symbol AS other
    FROM traded AS a JOIN traded AS b USING (date, open, high, low, close, volume)
    WHERE a.symbol <> b.symbol GROUP BY 1, 2 HAVING count(*) >= 10),
reach AS (
    SELECT symbol, other FROM links
    UNION
    SELECT reach.symbol, links.other FROM reach JOIN links ON links.symbol = reach.other)
SELECT * FROM (SELECT symbol, min(other) AS group_symbol, count(*) AS group_size
               FROM reach GROUP BY symbol)
JOIN (SELECT symbol, count(*) AS num_links FROM links GROUP BY symbol) USING (symbol)"""


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all symbols for pairs with highly correlated returns, such as share classes."""
    return lookalikes.find_similar_pairs(read_raw_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of all returns in each month."""
    return market.compute_return_quantiles(read_raw_bars(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per day, month and year."""
    return market.estimate_active_symbols(read_raw_bars(spark, data_dir))
