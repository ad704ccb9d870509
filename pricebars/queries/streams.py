"""Queries that run a streaming job over all available input and return its stored output.

Rerunning a query with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from pricebars.operators.reports import date_span
from pricebars.queries.inputs import (
    EXCHANGES_SQL,
    LATEST_UPDATES_SQL,
    VALUES_SQL,
    listings,
    read_raw_bars,
)
from pricebars.queries.raw_files import TYPED_PRICES_SQL
from pricebars.queries.updates import REFRESHED_INDICATORS_SQL
from pricebars.sources.scratch import new_scratch_path
from pricebars.sources.tables import stream_table
from pricebars.streaming.bar_upserts import BarUpsertJob
from pricebars.streaming.feed_monitor import FeedMonitor
from pricebars.streaming.file_ingest import FileIngest
from pricebars.streaming.live_indicators import LiveIndicators
from pricebars.streaming.runner import catch_up


def stream_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each landed price file exactly once and summarize the bar table by symbol."""
    job = FileIngest(spark, output_dir or new_scratch_path(spark, "file-ingest"))
    catch_up(job, stream_table(spark, data_dir, "price_files"))
    return (
        job.bars()
        .groupBy("symbol")
        .agg(
            count_distinct("file_path").alias("num_files"),
            count("*").alias("num_rows"),
            *date_span(),
            avg("close").alias("avg_close"),
        )
    )


INGESTED_SYMBOLS_SQL = f"""
SELECT symbol, count(DISTINCT file_path) AS num_files, count(*) AS num_rows,
       min(date) AS first_date, max(date) AS last_date, avg(close) AS avg_close
FROM ({TYPED_PRICES_SQL}) GROUP BY symbol"""


def stream_upsert_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the streamed updates and return the latest version of each bar."""
    job = BarUpsertJob(spark, output_dir or new_scratch_path(spark, "bar-upserts"))
    catch_up(job, stream_table(spark, data_dir, "price_updates"))
    return job.bars()


LATEST_FEED_BARS_SQL = (
    f"SELECT symbol, date, {VALUES_SQL}, update_id FROM ({LATEST_UPDATES_SQL})"
)


def stream_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return current indicators for each symbol in the feed, seeding state from historical bars."""
    job = LiveIndicators(
        spark, output_dir or new_scratch_path(spark, "live-indicators")
    )
    job.warm_up(read_raw_bars(spark, data_dir))
    catch_up(job, stream_table(spark, data_dir, "price_updates"))
    return job.current()


LIVE_INDICATORS_SQL = f"""
SELECT * FROM ({REFRESHED_INDICATORS_SQL})
WHERE symbol IN (SELECT symbol FROM price_updates WHERE date IS NOT NULL)
QUALIFY date = max(date) OVER (PARTITION BY symbol)"""


def stream_exchange_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct updates, symbols, late bars and invalid bars by hour and exchange."""
    base_dir = output_dir or new_scratch_path(spark, "feed-monitor")
    job = FeedMonitor(spark, base_dir, listings(spark, data_dir))
    catch_up(job, stream_table(spark, data_dir, "price_updates"))
    return job.counts()


EXCHANGE_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start,
       coalesce(exchange, 'unknown') AS listing_exchange, count(*) AS num_updates,
       count(DISTINCT symbol) AS num_symbols,
       count(*) FILTER (date < received_at::DATE) AS late_updates,
       count(*) FILTER (date IS NULL OR (isfinite(close) AND close > 0) IS NOT TRUE)
           AS unusable_updates
FROM (SELECT DISTINCT * FROM price_updates) LEFT JOIN ({EXCHANGES_SQL}) USING (symbol)
GROUP BY 1, 2"""
