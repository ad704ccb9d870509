"""Hourly counts of the update feed by exchange."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, make_dt_interval

from pricebars.functions.numeric import is_usable_price
from pricebars.operators.listings import with_exchange
from pricebars.sources import filesystem
from pricebars.sources.datasets import rebalance_by, with_write_parallelism
from pricebars.sources.keyed_table import KeyedTable, by_month

_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, listing_exchange string, num_updates bigint, num_symbols bigint, "
    "late_updates bigint, unusable_updates bigint"
)


class FeedMonitor:
    """Counts distinct updates, symbols, late bars and unusable bars per hour and exchange.

    Exact distinct counts without a watermark would require unbounded streaming state. Instead,
    each batch is appended to a ledger partitioned by hour of receipt, and the affected partitions
    are re-aggregated. The aggregation deduplicates repeated updates and replayed batches.
    """

    def __init__(self, spark: SparkSession, path: str, listings: DataFrame) -> None:
        self.spark = spark
        self.path = path
        self.listings = listings
        keys = ("hour_start", "listing_exchange")
        table_path = filesystem.join(path, "hourly")
        self.table = KeyedTable(
            spark, table_path, _COUNTS_SCHEMA, keys, by_month("hour_start")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        entries_df = _to_ledger_entries(batch_df)
        affected_partitions = (
            entries_df.select(col("day").cast("string"), "hour").distinct().collect()
        )
        if not affected_partitions:
            return
        ledger_path = filesystem.join(self.path, "ledger")
        partition_columns = ["day", "hour"]
        with with_write_parallelism(entries_df.sparkSession):
            rebalance_by(entries_df, *partition_columns).write.parquet(
                ledger_path, "append", partition_columns
            )

        root = filesystem.escape_glob(ledger_path)
        partition_paths = [
            filesystem.join(root, f"day={day}", f"hour={hour}")
            for day, hour in affected_partitions
        ]
        with filesystem.batched_listing(self.spark):
            ledger_df = self.spark.read.load(
                partition_paths, "parquet", entries_df.schema, basePath=ledger_path
            )
        self.table.upsert(self._count(ledger_df), batch_id)

    def counts(self) -> DataFrame:
        """Return the counts for all hours processed so far."""
        return self.table.read()

    def _count(self, entries_df: DataFrame) -> DataFrame:
        symbol_counts_df = (
            entries_df.distinct()
            .groupBy("day", "hour", "symbol")
            .agg(
                count("*").alias("updates"),
                count_if("is_late").alias("late"),
                count_if(~col("is_usable")).alias("unusable"),
            )
        )
        hour_start = col("day").cast("timestamp_ntz") + make_dt_interval(hours="hour")
        return (
            with_exchange(symbol_counts_df, self.listings)
            .groupBy(hour_start.alias("hour_start"), "listing_exchange")
            .agg(
                F.sum("updates").alias("num_updates"),
                count("*").alias("num_symbols"),
                F.sum("late").alias("late_updates"),
                F.sum("unusable").alias("unusable_updates"),
            )
        )


def _to_ledger_entries(updates_df: DataFrame) -> DataFrame:
    received_date = col("received_at").cast("date")
    is_usable = col("date").isNotNull() & is_usable_price(col("close"))
    return updates_df.select(
        "update_id",
        "symbol",
        (col("date") < received_date).alias("is_late"),
        coalesce(is_usable, lit(False)).alias("is_usable"),
        F.hour("received_at").alias("hour"),
        received_date.alias("day"),
    )
