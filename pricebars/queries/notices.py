"""Listing notice queries: current listings, listing history and point-in-time enrichment."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.analytics.events import run_event_study, detect_listing_changes
from pricebars.operators.listings import attach_listings_as_of, build_validity_periods
from pricebars.plans import merges
from pricebars.queries.inputs import (
    ATTRIBUTES_SQL,
    CLIPPED_RETURNS_SQL,
    LISTINGS_SQL,
    read_raw_bars,
)
from pricebars.sources import filesystem
from pricebars.sources.scratch import new_scratch_path
from pricebars.sources.tables import read_table

DAILY_NOTICES_SQL = f"""
SELECT * FROM (
    SELECT upper(symbol) AS symbol, {ATTRIBUTES_SQL}, change_id, effective_date
    FROM listing_updates WHERE symbol IS NOT NULL AND effective_date IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY symbol, effective_date ORDER BY change_id DESC) = 1"""


def upsert_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the listing table, upsert the notices, and return the merged table."""
    base_dir = output_dir or new_scratch_path(spark, "listings")
    table = merges.listing_table(spark, filesystem.join(base_dir, "listings"))
    merges.initialize_listing_table(table, read_table(spark, data_dir, "listings"))
    notices = read_table(spark, data_dir, "listing_updates")
    merges.merge_listing_notices(
        table, notices, filesystem.join(base_dir, "quarantine"), "notices"
    )
    return table.read().drop("effective_date")


UPSERT_LISTINGS_SQL = f"""
WITH latest AS (
    SELECT * EXCLUDE (effective_date) FROM ({DAILY_NOTICES_SQL})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY effective_date DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT *, NULL FROM ({LISTINGS_SQL}) ANTI JOIN latest USING (symbol)"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each symbol's name, exchange, category and status."""
    return build_validity_periods(read_table(spark, data_dir, "listing_updates"))


LISTING_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, [security_name, listing_exchange, market_category, is_etf, financial_status] AS state
    FROM ({DAILY_NOTICES_SQL})),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY symbol ORDER BY effective_date))
SELECT symbol, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY symbol ORDER BY effective_date) AS valid_to,
       security_name, listing_exchange, market_category, is_etf, financial_status
FROM changes"""


def enrich_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with the listing in effect on its date, using an as-of join."""
    bars = read_raw_bars(spark, data_dir).select("bar_id", "symbol", "date", "close")
    return attach_listings_as_of(bars, read_table(spark, data_dir, "listing_updates"))


ENRICH_POINT_IN_TIME_SQL = f"""
SELECT bar_id, bar.symbol, date, close, change_id, effective_date, listing_exchange,
       market_category, is_etf, financial_status
FROM price_bars AS bar LEFT JOIN ({DAILY_NOTICES_SQL}) AS notice
     ON notice.symbol = bar.symbol AND effective_date <= date
QUALIFY row_number() OVER (PARTITION BY bar_id ORDER BY effective_date DESC) = 1"""


def listing_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abnormal returns within ten bars of a change in exchange or financial status."""
    events = detect_listing_changes(read_table(spark, data_dir, "listing_updates"))
    return run_event_study(read_raw_bars(spark, data_dir), events)


LISTING_EVENT_STUDY_SQL = f"""
WITH returns AS (
    SELECT symbol, date, return_1d - avg(return_1d) OVER (PARTITION BY date) AS abnormal,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS number
    FROM ({CLIPPED_RETURNS_SQL})),
events AS (
    SELECT * FROM (
        SELECT symbol, valid_from,
               unnest(['listing_exchange', 'financial_status']) AS changed_field,
               unnest([listing_exchange, financial_status]) AS new_value
        FROM ({LISTING_HISTORY_SQL}))
    QUALIFY new_value <> lag(new_value)
        OVER (PARTITION BY symbol, changed_field ORDER BY valid_from)),
anchored AS (
    SELECT events.*, min(number) AS anchor
    FROM events JOIN returns USING (symbol) WHERE date >= valid_from GROUP BY ALL),
windows AS (
    SELECT *, (number - anchor)::INT AS bar_offset, count(*) OVER event AS size,
           sum(abnormal) OVER (event ORDER BY number) AS cumulative
    FROM anchored JOIN returns USING (symbol) WHERE abs(number - anchor) <= 10
    WINDOW event AS (PARTITION BY symbol, valid_from, changed_field))
SELECT changed_field, new_value, bar_offset, count(*) AS num_events, avg(abnormal) AS mean_abnormal,
       avg(cumulative) AS mean_cumulative, stddev_pop(cumulative) AS stddev_cumulative
FROM windows WHERE size = 21 GROUP BY ALL"""
