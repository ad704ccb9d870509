"""Maintain the latest version of each bar from a feed with duplicates, corrections and late data."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.plans.merges import merge_price_updates, price_table
from pricebars.sources import filesystem


class BarUpsertJob:
    """Merges each batch of updates into a price table. Updates without a date are quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = price_table(spark, filesystem.join(path, "bars"))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        merge_price_updates(
            self.table, batch_df, filesystem.join(self.path, "quarantine"), batch_id
        )

    def bars(self) -> DataFrame:
        """Return the current bar for each symbol and date."""
        return self.table.read().drop("action")
