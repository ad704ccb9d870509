"""Incremental refresh and backfill of stored indicators."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    make_ym_interval,
    trunc,
)

from pricebars.operators.daily import history_window, expanding_window
from pricebars.operators.indicators import (
    BY_DATE_AND_LOAD_ORDER,
    DEFAULT_WINDOWS,
    IndicatorWindows,
    with_window_indicators,
    with_indicators,
)
from pricebars.operators.joins import lookup_join
from pricebars.operators.series import get_last_n_rows
from pricebars.operators.versions import (
    get_last_row_per_day,
    get_latest_bars,
    get_latest_bars_by_symbol,
)
from pricebars.plans.merges import with_null_update_id
from pricebars.schema import DAY_KEY
from pricebars.sources.datasets import overwrite_date_range
from pricebars.sources.keyed_table import KeyedTable, Partitioning, by_symbol_bucket
from pricebars.sources.scratch import materialize

log = logging.getLogger(__name__)


def indicator_table(
    spark: SparkSession,
    path: str,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
    partitioning: Partitioning = by_symbol_bucket(),
) -> KeyedTable:
    """Return the table of closes and indicators, keyed by symbol and date.

    ``partitioning`` must keep all rows of a symbol in the same partition.
    """
    schema = (
        f"symbol string, date date, close double, update_id bigint, {windows.schema}"
    )
    return KeyedTable(spark, path, schema, DAY_KEY, partitioning)


def get_initial_closes(bars: DataFrame) -> DataFrame:
    """Return the last loaded close for each symbol and date, before any updates."""
    return with_null_update_id(get_latest_bars_by_symbol(bars, ["close"]))


def initialize_indicator_table(
    table: KeyedTable, bars: DataFrame, windows: IndicatorWindows = DEFAULT_WINDOWS
) -> None:
    """Create the table from raw ``bars`` if it does not exist."""
    if not table.exists():
        table.replace(
            with_window_indicators(get_initial_closes(bars), history_window(), windows)
        )


def apply_close_updates(stored_closes: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates with a non-null date and return all closes for the affected symbols.

    ``stored_closes`` has at most a few versions per symbol and date, identified by ``update_id``.
    In the result, ``is_new`` flags the closes that were updated or inserted.
    """
    latest_updates = get_latest_bars(updates, "update_id", ["close"])
    symbols = updates.filter(col("date").isNotNull()).select("symbol").distinct()
    affected_df = lookup_join(
        stored_closes.select(*latest_updates.columns), symbols, ["symbol"], "left_semi"
    )
    old_df = affected_df.withColumn("is_new", lit(False))
    new_df = latest_updates.withColumn("is_new", lit(True))
    return get_last_row_per_day(old_df.union(new_df), "update_id", desc("is_new"))


def refresh_indicators(
    table: KeyedTable,
    updates: DataFrame,
    batch_id: str,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
) -> None:
    """Refresh indicators for one batch of updates.

    Only affected buckets are read, and only affected symbols are shuffled. Rows whose window frames
    include a changed close are recomputed and upserted.
    """
    lookback = windows.lookback
    change_count = col("changes_so_far")
    count_before_frame = lag(change_count, lookback + 1, 0).over(history_window())
    precedes_change = coalesce(
        lead(change_count, lookback).over(history_window()) > change_count, lit(True)
    )
    refresh_df = (
        apply_close_updates(table.versions(table.partitions_of(updates)), updates)
        .withColumn("changes_so_far", count_if("is_new").over(expanding_window()))
        .withColumns(
            {"is_stale": change_count > count_before_frame, "warms_up": precedes_change}
        )
        .filter(col("is_stale") | col("warms_up"))
    )
    table.upsert(
        with_window_indicators(refresh_df, history_window(), windows).filter(
            "is_stale"
        ),
        batch_id,
    )


def refresh_by_month(
    table: KeyedTable, updates: DataFrame, windows: IndicatorWindows = DEFAULT_WINDOWS
) -> list[str]:
    """Apply updates in batches by month of receipt and return the batch IDs applied in this run.

    Completed batches are skipped. A batch ID combines the month, row count and highest update ID,
    so a month is reprocessed if it has since received more updates.
    """
    received_at = col("received_at")
    months = (
        updates.filter(col("date").isNotNull())
        .groupBy(trunc(received_at.cast("date"), "month").alias("start"))
        .agg(count("*").alias("size"), F.max("update_id").alias("last_id"))
    )
    applied_batch_ids = []
    for month in sorted(months.collect()):
        batch_id = f"{month.start:%Y-%m}_{month.size}_{month.last_id}"
        if table.has_batch(batch_id):
            log.info("batch %s was applied before", batch_id)
            continue
        start = lit(month.start.isoformat()).cast("timestamp_ntz")
        end = start + make_ym_interval(months=lit(1))
        batch_updates = updates.filter((received_at >= start) & (received_at < end))
        refresh_indicators(table, batch_updates, batch_id, windows)
        applied_batch_ids.append(batch_id)
    return applied_batch_ids


def backfill(
    bars: DataFrame,
    output_path: str,
    start_date: datetime.date,
    end_date: datetime.date,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Recompute, write and return indicators for raw bars in the inclusive date range.

    Only the required lookback rows are shuffled from earlier history, but the results match a full
    recomputation.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    date = col("date")
    earlier_bars = bars.filter(date.isNull() | (date < start_date))
    lookback_bars = get_last_n_rows(
        earlier_bars, BY_DATE_AND_LOAD_ORDER, windows.lookback
    )
    input_bars = bars.filter(date.between(start_date, end_date)).unionByName(
        lookback_bars
    )
    result_df = with_indicators(
        materialize(input_bars, "backfill"), windows, BY_DATE_AND_LOAD_ORDER
    )
    return overwrite_date_range(result_df, output_path, start_date, end_date)
