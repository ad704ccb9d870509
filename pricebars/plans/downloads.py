"""The incremental job, which merges unvalidated downloads into a published enriched dataset.

Bars are deduplicated by symbol and date. Downloads take precedence over the initial load, with ties
broken by the greatest file path and then the last line. Each published bar records its source file,
so precedence is stable across runs and merges are idempotent and order-independent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, struct, when
from pyspark.sql.types import StructType

from pricebars.operators.daily import history_window
from pricebars.operators.indicators import (
    DEFAULT_WINDOWS,
    IndicatorWindows,
    with_window_indicators,
)
from pricebars.operators.listings import attach_listings
from pricebars.operators.versions import get_latest_rows
from pricebars.plans.salvage import build_quarantine_tables
from pricebars.schema import BAR_COLUMNS, BAR_SCHEMA, DAY_KEY, VALUE_COLUMNS
from pricebars.sources import datasets, filesystem, price_files, text_files
from pricebars.sources.csv_files import CsvFolder, ListedCsv
from pricebars.sources.scratch import materialize

_STORED_COLUMNS = ("symbol", *BAR_COLUMNS, "file_path")


@dataclass(frozen=True)
class PublishedPrices:
    """The dataset at ``path``, enriched with the conformed ``listings``.

    ``state_path`` holds the manifest of merged files and the quarantine. Source file paths are
    prefixed with their folder name, so the initial load folder and the downloads folder must have
    different names. Concurrent writers are not supported.
    """

    path: str
    state_path: str
    listings: DataFrame
    windows: IndicatorWindows = DEFAULT_WINDOWS

    @property
    def spark(self) -> SparkSession:
        return self.listings.sparkSession

    def start(self, folder: str) -> None:
        """Run the initial load from the price files directly in ``folder``, unless already done."""
        if self._next_batch() == 0:
            files = CsvFolder(self.spark, folder, price_files.PRICE_FILE_FILTER)
            enriched_df = self._enriched(
                self._usable_bars(files, folder, "0"), lit(False)
            )
            with datasets.with_write_parallelism(self.spark):
                datasets.write_by_symbol(enriched_df, self.path, allow_empty=True)
            self._record(files.files.limit(0), "0")

    def merge(self, folder: str) -> int:
        """Merge unprocessed files found recursively under ``folder`` and return their count.

        Only the affected symbol partitions are overwritten. The overwrite is not atomic, so the new
        rows are staged first. After an interruption, the next run starts by republishing them.
        """
        batch_id = str(self._next_batch())
        staging_path = filesystem.join(self.state_path, "pending", batch_id)
        attempt_path = filesystem.join(
            staging_path, f"{self._finish_stopped_run(staging_path):06d}"
        )

        all_files = text_files.list_folder(
            self.spark, folder, price_files.PRICE_FILE_FILTER, recursive=True
        )
        new_files = ListedCsv(
            all_files.join(self._merged_files(), "file_path", "left_anti")
        )
        if new_files.count:
            incoming_bars = self._usable_bars(new_files, folder, batch_id)
            stored_bars = datasets.filter_by_symbols(self.read(), incoming_bars).select(
                *_STORED_COLUMNS
            )
            is_download = col("file_path").startswith(self._prefix(folder))
            bars = incoming_bars.unionByName(stored_bars, allowMissingColumns=True)
            staged_df = datasets.write_unpartitioned(
                self._enriched(bars, is_download), attempt_path
            )
            datasets.replace_symbols(staged_df, self.path)
            self._record(new_files.files, batch_id)
            fs, resolved_attempt_path = filesystem.resolve(self.spark, attempt_path)
            fs.delete(resolved_attempt_path, True)
        return new_files.count

    def read(self) -> DataFrame:
        """Read the published dataset."""
        listing_schema = self.listings.drop("symbol").schema
        price_schema = StructType.fromDDL(f"{BAR_SCHEMA}, {self.windows.schema}")
        schema = StructType([*price_schema, *listing_schema]).add("file_path", "string")
        return datasets.read_by_symbol(self.spark, self.path, schema)

    def _finish_stopped_run(self, staging_path: str) -> int:
        """Republish the batch's last fully staged attempt, if any, and return the attempt count."""
        attempt_names = filesystem.list_child_names(self.spark, staging_path)
        for path in (
            filesystem.join(staging_path, name) for name in reversed(attempt_names)
        ):
            if filesystem.exists(self.spark, filesystem.join(path, "_SUCCESS")):
                datasets.replace_symbols(
                    datasets.read_parquet(self.spark, path), self.path
                )
                break
        return len(attempt_names)

    def _usable_bars(self, files: ListedCsv, folder: str, batch_id: str) -> DataFrame:
        """Return bars with a non-null date and close. Quarantine invalid files and lines."""
        fields = price_files.read_fields(files).withColumn("text", col("line"))
        parsed_df = price_files.parse_bars(fields, lenient=True)
        reject_reason = when(isnull("date"), "no date").when(
            isnull("close"), "no close"
        )
        line = when(reject_reason.isNotNull(), col("text")).otherwise(col("line"))
        parsed_df = parsed_df.withColumns(
            {"rejected": reject_reason, "line": line}
        ).drop("text")
        parsed_df = materialize(parsed_df, "bars")

        file_path = concat(lit(self._prefix(folder)), "file_path")
        for name, df in build_quarantine_tables(
            files, parsed_df, reasons=("malformed", "rejected")
        ).items():
            quarantine_path = filesystem.join(self.state_path, "quarantine", name)
            datasets.write_batch(
                df.withColumn("file_path", file_path), quarantine_path, batch_id
            )
        usable_df = parsed_df.filter(isnull("rejected")).withColumn(
            "file_path", file_path
        )
        return usable_df.select(*_STORED_COLUMNS, "line_id")

    def _enriched(self, bars: DataFrame, is_download: Column) -> DataFrame:
        # Pack the values into the version struct to avoid shuffling a copy of it per value column.
        version = struct(
            is_download.alias("is_download"), "file_path", "line_id", *VALUE_COLUMNS
        )
        latest_versions = get_latest_rows(
            bars.select(*DAY_KEY, version.alias("version")), DAY_KEY, "version"
        )
        latest_bars = latest_versions.select(*DAY_KEY, "version.*").select(
            *_STORED_COLUMNS
        )
        return attach_listings(
            with_window_indicators(latest_bars, history_window(), self.windows),
            self.listings,
        )

    def _prefix(self, folder: str) -> str:
        return f"{filesystem.resolve(self.spark, folder)[1].getName()}/"

    def _next_batch(self) -> int:
        return len(
            filesystem.list_child_names(
                self.spark, filesystem.join(self.state_path, "merged")
            )
        )

    def _merged_files(self) -> DataFrame:
        manifest_path = filesystem.join(self.state_path, "merged")
        if not filesystem.exists(self.spark, manifest_path):
            return self.spark.range(0).select(lit("").alias("file_path"))
        return datasets.read_parquet(self.spark, manifest_path, "file_path string")

    def _record(self, files: DataFrame, batch_id: str) -> None:
        manifest_path = filesystem.join(self.state_path, "merged")
        datasets.write_batch(files.select("file_path"), manifest_path, batch_id)
