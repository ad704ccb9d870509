"""Upserts of price updates and listing notices into stored tables.

Each stored row records its version and is replaced only by a newer one. Duplicates, replays after
an interruption and batch order therefore do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from pricebars.operators.joins import prefilter_by_keys
from pricebars.operators.listings import (
    conform_listings,
    get_daily_notices,
    is_usable_notice,
)
from pricebars.operators.versions import get_latest_bars, get_latest_rows
from pricebars.schema import BAR_SCHEMA, DAY_KEY, LISTING_SCHEMA
from pricebars.sources.datasets import write_batch
from pricebars.sources.keyed_table import KeyedTable, by_month, by_symbol_bucket


def price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the price table, keyed by symbol and date and partitioned by month.

    ``update_id`` identifies the update that supplied the bar. ``action`` describes the change
    relative to the initial load: kept, updated or inserted.
    """
    schema = f"{BAR_SCHEMA}, update_id bigint, action string"
    return KeyedTable(spark, path, schema, DAY_KEY, by_month("date"))


def listing_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the listing table, with the date and change ID of each row's source notice, if any."""
    schema = f"{LISTING_SCHEMA}, effective_date date, change_id bigint"
    return KeyedTable(spark, path, schema, ("symbol",), by_symbol_bucket())


def with_null_update_id(bars: DataFrame) -> DataFrame:
    """Add a null ``update_id`` to mark bars from the historical load rather than the feed."""
    return bars.withColumn("update_id", lit(None).cast("bigint"))


def initialize_price_table(table: KeyedTable, bars: DataFrame) -> None:
    """Create the table from raw ``bars`` if it does not exist."""
    if not table.exists():
        table.replace(
            with_null_update_id(get_latest_bars(bars)).withColumn("action", lit("kept"))
        )


def merge_price_updates(
    table: KeyedTable, updates: DataFrame, quarantine_path: str, batch_id: str
) -> None:
    """Upsert the bar with the highest ``update_id`` per symbol and date. Quarantine null dates."""
    write_batch(updates.filter(col("date").isNull()), quarantine_path, batch_id)
    changes = (
        get_latest_bars(updates, "update_id")
        .join(_lookup_stored_state(table, updates), list(DAY_KEY), "left")
        .filter(col("stored_id").isNull() | (col("update_id") > col("stored_id")))
        .withColumn(
            "action", when(col("was_there_at_start"), "updated").otherwise("inserted")
        )
    )
    table.upsert(changes, batch_id)


def _lookup_stored_state(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Look up ``stored_id`` and ``was_there_at_start`` for the keys in ``updates``.

    Only the affected month partitions are read. A bar inserted by an earlier update is equivalent
    to a missing bar. Pushing that filter down lets Parquet statistics skip files from past batches.
    """
    min_update_id = updates.agg(F.min("update_id")).first()[0]
    is_relevant = (col("update_id") >= min_update_id) | (col("action") != "inserted")
    versions = table.versions(table.partitions_of(updates)).filter(is_relevant)
    return (
        prefilter_by_keys(versions, updates.select(*DAY_KEY))
        .groupBy(*DAY_KEY)
        .agg(
            F.max("update_id").alias("stored_id"),
            bool_or(col("action") != "inserted").alias("was_there_at_start"),
        )
    )


def initialize_listing_table(table: KeyedTable, listings: DataFrame) -> None:
    """Create the table from raw ``listings``, including duplicates, if it does not exist."""
    if not table.exists():
        null_notice_cols = {
            "effective_date": lit(None).cast("date"),
            "change_id": lit(None).cast("bigint"),
        }
        table.replace(conform_listings(listings).withColumns(null_notice_cols))


def merge_listing_notices(
    table: KeyedTable, notices: DataFrame, quarantine_path: str, batch_id: str
) -> None:
    """Upsert each symbol's latest notice, replacing all its rows. Quarantine unusable notices."""
    write_batch(notices.filter(~is_usable_notice()), quarantine_path, batch_id)
    version = struct("effective_date", "change_id")
    daily_notices = get_daily_notices(notices)
    stored_notices = table.read(table.partitions_of(daily_notices)).filter(
        col("change_id").isNotNull()
    )
    changes = (
        get_latest_rows(daily_notices, ("symbol",), "effective_date")
        .join(
            stored_notices.select("symbol", version.alias("stored")), "symbol", "left"
        )
        .filter(col("stored").isNull() | (version > col("stored")))
    )
    table.upsert(changes, batch_id)
