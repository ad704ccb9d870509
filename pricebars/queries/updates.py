"""Price update feed queries: restatements, upserts and incremental indicator refresh."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.analytics import quality
from pricebars.operators.indicators import DEFAULT_WINDOWS
from pricebars.plans import merges, refresh
from pricebars.queries.inputs import (
    LATEST_BARS_SQL,
    LATEST_UPDATES_SQL,
    VALUES_SQL,
    indicators_sql,
    read_raw_bars,
)
from pricebars.schema import VALUE_COLUMNS
from pricebars.sources import filesystem
from pricebars.sources.scratch import new_scratch_path
from pricebars.sources.tables import read_table


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored values that the feed would change, with one row per changed field."""
    updates = read_table(spark, data_dir, "price_updates")
    return quality.find_restatements(read_raw_bars(spark, data_dir), updates)


RESTATEMENT_REPORT_SQL = f"""
WITH stored AS ({LATEST_BARS_SQL}), fed AS ({LATEST_UPDATES_SQL})""" + "\nUNION ALL".join(
    f"""
SELECT symbol, date, '{name}' AS field_name, stored.{name}::DOUBLE AS old_value,
       fed.{name}::DOUBLE AS new_value, update_id
FROM stored JOIN fed USING (symbol, date) WHERE stored.{name} IS DISTINCT FROM fed.{name}"""
    for name in VALUE_COLUMNS
)


def upsert_price_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bars deduplicated by symbol and date, upsert the feed, and return the merged table."""
    base_dir = output_dir or new_scratch_path(spark, "prices")
    table = merges.price_table(spark, filesystem.join(base_dir, "prices"))
    merges.initialize_price_table(table, read_raw_bars(spark, data_dir))
    updates = read_table(spark, data_dir, "price_updates")
    merges.merge_price_updates(
        table, updates, filesystem.join(base_dir, "quarantine"), "feed"
    )
    return table.read()


UPSERT_PRICE_UPDATES_SQL = f"""
WITH stored AS ({LATEST_BARS_SQL}), fed AS ({LATEST_UPDATES_SQL})
SELECT symbol, date, {VALUES_SQL}, NULL::BIGINT AS update_id, 'kept' AS action
FROM stored ANTI JOIN fed USING (symbol, date)
UNION ALL
SELECT symbol, date, {VALUES_SQL}, update_id, 'updated'
FROM fed SEMI JOIN stored USING (symbol, date)
UNION ALL
SELECT symbol, date, {VALUES_SQL}, update_id, 'inserted'
FROM fed ANTI JOIN stored USING (symbol, date)"""


def incremental_indicator_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the daily indicator table, refresh it in monthly batches, and return it."""
    table = refresh.indicator_table(
        spark, output_dir or new_scratch_path(spark, "indicators")
    )
    refresh.initialize_indicator_table(table, read_raw_bars(spark, data_dir))
    refresh.refresh_by_month(table, read_table(spark, data_dir, "price_updates"))
    return table.read().select("symbol", "date", "close", *DEFAULT_WINDOWS.columns)


REFRESHED_INDICATORS_SQL = indicators_sql(
    f"(SELECT symbol, date, close FROM ({UPSERT_PRICE_UPDATES_SQL}))"
)
