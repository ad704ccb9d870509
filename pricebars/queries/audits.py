"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from pricebars.analytics import quality, sessions
from pricebars.plans import cleaning
from pricebars.queries.inputs import (
    DAILY_BARS_SQL,
    HISTORY_WINDOW_SQL,
    LATEST_BARS_SQL,
    VALUES_SQL,
    listings,
    read_raw_bars,
)
from pricebars.sources import filesystem
from pricebars.sources.scratch import new_scratch_path


def dedupe_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return bars deduplicated by symbol and date, quarantining rows with null dates."""
    base_dir = output_dir or new_scratch_path(spark, "deduplicated")
    paths = filesystem.join(base_dir, "bars"), filesystem.join(base_dir, "quarantine")
    return cleaning.write_deduplicated_bars(read_raw_bars(spark, data_dir), *paths)


DEDUPE_DAILY_BARS_SQL = f"""
SELECT * FROM ({LATEST_BARS_SQL}) JOIN (
    SELECT symbol, date, count(*) AS versions, count(DISTINCT ({VALUES_SQL})) > 1 AS conflicting
    FROM price_bars GROUP BY symbol, date) USING (symbol, date)"""


def bar_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined bars separately; return one row per bar and violated rule."""
    base_dir = output_dir or new_scratch_path(spark, "audited")
    paths = filesystem.join(base_dir, "bars"), filesystem.join(base_dir, "quarantine")
    invalid_bars = cleaning.audit_and_write_bars(read_raw_bars(spark, data_dir), *paths)
    return invalid_bars.select(
        "bar_id", "symbol", "date", explode("rules").alias("rule_name")
    )


BAR_QUALITY_AUDIT_SQL = """
SELECT * FROM (
    SELECT bar_id, symbol, date, unnest([
        CASE WHEN date IS NULL THEN 'null_date' END,
        CASE WHEN isodow(date) > 5 THEN 'weekend' END,
        CASE WHEN volume IS NULL OR list_count(prices) < 5 THEN 'missing_value' END,
        CASE WHEN list_bool_or([x <= 0 OR NOT isfinite(x) FOR x IN prices]) THEN 'bad_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN has_range AND high < low THEN 'high_below_low' END,
        CASE WHEN has_range AND low <= high AND list_bool_or(
            [isfinite(x) AND (x < low OR x > high) FOR x IN [open, close]]) THEN 'outside_range' END
        ]) AS rule_name
    FROM (SELECT *, [open, high, low, close, adj_close] AS prices,
                 isfinite(high) AND isfinite(low) AS has_range FROM price_bars))
WHERE rule_name IS NOT NULL"""


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol as unlisted, missing prices, listed more than once, or matched."""
    return quality.check_listing_coverage(
        read_raw_bars(spark, data_dir), listings(spark, data_dir)
    )


LISTING_COVERAGE_SQL = """
SELECT symbol, coalesce(bars, 0) AS num_bars, coalesce(listed, 0) AS num_listings,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN bars IS NULL THEN 'no_prices'
            WHEN listed > 1 THEN 'duplicated' ELSE 'matched' END AS status,
       listed IS NULL AND symbol IN (
           SELECT trim(upper(symbol), ' ') FROM listings WHERE symbol IS NOT NULL) AS near_match
FROM (SELECT symbol, count(*) AS bars FROM price_bars GROUP BY 1)
FULL JOIN (SELECT upper(symbol) AS symbol, count(*) AS listed FROM listings
           WHERE symbol IS NOT NULL GROUP BY 1) USING (symbol)"""

SESSIONS_SQL = "SELECT DISTINCT date AS session FROM price_bars WHERE isodow(date) <= 5"


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing from each symbol's history."""
    return sessions.find_session_gaps(read_raw_bars(spark, data_dir))


TRADING_GAPS_SQL = f"""
SELECT symbol, min(session) AS gap_start, max(session) AS gap_end, count(*) AS missing_sessions
FROM (SELECT symbol, date, lag(date) OVER history AS previous
      FROM price_bars WHERE isodow(date) <= 5 {HISTORY_WINDOW_SQL})
JOIN ({SESSIONS_SQL}) ON previous < session AND session < date
GROUP BY symbol, date"""


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to one trading calendar, forward-filling the last valid close."""
    return sessions.forward_fill_sessions(read_raw_bars(spark, data_dir))


CALENDAR_FILL_SQL = f"""
SELECT symbol, session AS date, close, CASE WHEN day < session THEN 0 ELSE volume END AS volume,
       day AS source_date, day < session AS is_filled
FROM (SELECT symbol, date AS day, close, volume, lead(date, 1, date + 1) OVER history AS next_day
      FROM ({DAILY_BARS_SQL}) WHERE isodow(date) <= 5 {HISTORY_WINDOW_SQL})
JOIN ({SESSIONS_SQL}) ON day <= session AND session < next_day"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars with the same close."""
    return quality.find_stale_runs(read_raw_bars(spark, data_dir))


STALE_PRICE_RUNS_SQL = f"""
SELECT symbol, min(date) AS run_start, max(date) AS run_end, count(*) AS num_bars, close,
       count(*) FILTER (volume > 0) AS traded_bars
FROM (SELECT *, bar_number - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS run
      FROM ({DAILY_BARS_SQL}))
GROUP BY symbol, close, run HAVING count(*) >= 5"""


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns beyond five times trailing volatility; flag those reverted by the next bar."""
    return quality.detect_return_outliers(read_raw_bars(spark, data_dir))


RETURN_OUTLIERS_SQL = f"""
SELECT symbol, date, return_1d, prior_vol, return_1d / prior_vol AS score,
       coalesce(round_trip > 0.95 AND round_trip < 1.05, false) AS reverted
FROM (SELECT *, lead(close) OVER history / previous AS round_trip, stddev_pop(return_1d)
             OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS prior_vol
      FROM ({DAILY_BARS_SQL}) {HISTORY_WINDOW_SQL})
WHERE bar_number >= 22 AND prior_vol > 0.000001 AND abs(return_1d / prior_vol) > 5"""
