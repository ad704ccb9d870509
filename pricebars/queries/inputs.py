"""Shared query inputs and their DuckDB SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.operators.indicators import DEFAULT_WINDOWS, IndicatorWindows
from pricebars.operators.listings import conform_listings
from pricebars.sources.tables import read_table


def read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bars, including duplicates, revisions and invalid values."""
    return read_table(spark, data_dir, "price_bars")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings and conform them to the standard schema."""
    return conform_listings(read_table(spark, data_dir, "listings"))


VALUES_SQL = "open, high, low, close, adj_close, volume"

ATTRIBUTES_SQL = """
    security_name, listing_exchange, market_category, etf AS is_etf,
    TRY_CAST(round_lot_size AS DOUBLE) AS round_lot_size, test_issue, financial_status,
    cqs_symbol, nasdaq_symbol, nextshares"""

LISTINGS_SQL = f"SELECT upper(symbol) AS symbol, {ATTRIBUTES_SQL} FROM listings"

EXCHANGES_SQL = """
SELECT upper(symbol) AS symbol, min(listing_exchange) AS exchange FROM listings GROUP BY 1"""

LATEST_BARS_SQL = """
SELECT * FROM price_bars WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id DESC) = 1"""

LATEST_UPDATES_SQL = """
SELECT * FROM price_updates WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY update_id DESC) = 1"""

HISTORY_WINDOW_SQL = "WINDOW history AS (PARTITION BY symbol ORDER BY date)"

DAILY_BARS_SQL = f"""
SELECT *, row_number() OVER history AS bar_number, lag(close) OVER history AS previous,
       close / lag(close) OVER history - 1 AS return_1d
FROM ({LATEST_BARS_SQL}) WHERE isfinite(close) AND close > 0 {HISTORY_WINDOW_SQL}"""

CLIPPED_RETURNS_SQL = f"""
SELECT symbol, date, greatest(-0.25, least(0.25, return_1d)) AS return_1d
FROM ({DAILY_BARS_SQL}) WHERE bar_number > 1"""


def trailing_window_sql(num_rows: int) -> str:
    """Build the ``OVER`` clause for the last ``num_rows`` rows of the ``history`` window."""
    return f"OVER (history ROWS {num_rows - 1} PRECEDING)"


def indicators_sql(
    source: str,
    order_by: str = "date",
    windows: IndicatorWindows = DEFAULT_WINDOWS,
    key: str = "symbol",
    price: str = "close",
) -> str:
    """Build a query that adds the indicator columns to the relation ``source``."""
    nulls_first = ", ".join(f"{name} NULLS FIRST" for name in order_by.split(", "))
    frame = trailing_window_sql(windows.volatility)
    ma_exprs = "".join(
        f", avg({price}) {trailing_window_sql(n)} AS ma_{n}" for n in windows.means
    )
    # DuckDB's stddev_pop raises on non-finite values, whereas Spark's returns NaN.
    return f"""
SELECT * EXCLUDE (step),
       CASE WHEN bool_or(NOT isfinite(return_1d)) {frame} THEN 'NaN'::DOUBLE
            ELSE stddev_pop(CASE WHEN isfinite(return_1d) THEN return_1d END) {frame}
       END AS {windows.volatility_column} {ma_exprs}
FROM (SELECT *, {price} / nullif(lag({price}) OVER series, 0) - 1 AS return_1d,
             row_number() OVER series AS step
      FROM {source} WINDOW series AS (PARTITION BY {key} ORDER BY {nulls_first}))
WINDOW history AS (PARTITION BY {key} ORDER BY step)"""
