"""Incrementally maintain each symbol's latest indicators from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, lit, struct

from pricebars.operators.daily import history_window
from pricebars.operators.indicators import (
    BY_DATE,
    DEFAULT_WINDOWS,
    IndicatorWindows,
    with_window_indicators,
)
from pricebars.operators.series import get_last_n_rows
from pricebars.operators.versions import latest_value_aggregates
from pricebars.plans.refresh import apply_close_updates, get_initial_closes
from pricebars.sources import filesystem
from pricebars.sources.keyed_table import KeyedTable, Partitioning, by_symbol_bucket


class LiveIndicators:
    """Stores one row per symbol with its latest indicators and the bars in its lookback window.

    Bars are updated but never deleted, so a bar that leaves the window cannot affect later results.
    State is therefore bounded per symbol, and results stay exact for corrections of any age. Each
    batch reads only the partitions that contain its symbols.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: IndicatorWindows = DEFAULT_WINDOWS,
        partitioning: Partitioning = by_symbol_bucket(),
    ) -> None:
        self.path = path
        self.windows = windows
        schema = (
            f"symbol string, date date, close double, {windows.schema}, is_live boolean, "
            "tail array<struct<date: date, close: double, update_id: bigint>>"
        )
        table_path = filesystem.join(path, "indicators")
        self.table = KeyedTable(spark, table_path, schema, ("symbol",), partitioning)

    def warm_up(self, bars_df: DataFrame) -> None:
        """Initialize the state table from historical raw bars, unless it already exists."""
        if not self.table.exists():
            self.table.replace(self._state(get_initial_closes(bars_df), is_live=False))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        lookback_df = self.table.read(self.table.partitions_of(batch_df)).select(
            "symbol", inline("tail")
        )
        self.table.upsert(
            self._state(apply_close_updates(lookback_df, batch_df), is_live=True),
            batch_id,
        )

    def current(self) -> DataFrame:
        """Return the latest bar and indicators for each symbol updated by the feed."""
        return self.table.read().filter("is_live").drop("is_live", "tail")

    def _state(self, daily_df: DataFrame, is_live: bool) -> DataFrame:
        lookback_df = get_last_n_rows(daily_df, BY_DATE, self.windows.lookback + 1)
        return (
            with_window_indicators(lookback_df, history_window(), self.windows)
            .groupBy("symbol")
            .agg(
                *latest_value_aggregates("date", ["close", *self.windows.columns]),
                lit(is_live).alias("is_live"),
                collect_list(struct("date", "close", "update_id")).alias("tail"),
            )
        )
