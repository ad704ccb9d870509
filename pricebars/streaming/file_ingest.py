"""Streaming ingestion of price files from a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricebars.plans.salvage import parse_leniently, build_quarantine_tables
from pricebars.schema import BAR_SCHEMA
from pricebars.sources import filesystem, text_files
from pricebars.sources.csv_files import CsvFiles, ListedCsv
from pricebars.sources.datasets import read_parquet, write_batch
from pricebars.sources.price_files import PRICE_FILE_FILTER, price_texts

_BAR_TABLE_SCHEMA = f"file_path string, {BAR_SCHEMA}"


def watch_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream with one row per price file under ``path``, emitted on first discovery.

    It discovers the same files as a batch load. The stream carries only metadata, so the job can
    read large files in splits. Files must arrive atomically, for example through a rename.
    """
    ticks_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    folders_df = ticks_df.select(
        lit(text_files.folder_uri(spark, path)).alias("folder")
    )
    return text_files.list_files(
        folders_df, PRICE_FILE_FILTER, recursive=True
    ).dropDuplicates(["file_path"])


@dataclass(frozen=True)
class FileIngest:
    """Appends the bars from each new file to a table. Malformed files never fail the stream.

    Accepts the output of ``watch_folder``, or any stream with ``file_path`` and ``file_text``.
    """

    spark: SparkSession
    path: str

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if "file_text" in batch_df.columns:
            self._ingest(price_texts(batch_df), batch_id)
        elif (listed_files := ListedCsv(batch_df)).count:
            self._ingest(listed_files, batch_id)

    def bars(self) -> DataFrame:
        """Return all bars ingested so far, each with its source file path."""
        table_path = filesystem.join(self.path, "bars")
        if not filesystem.exists(self.spark, table_path):
            return self.spark.createDataFrame([], _BAR_TABLE_SCHEMA)
        return read_parquet(self.spark, table_path, _BAR_TABLE_SCHEMA).drop("batch")

    def _ingest(self, files: CsvFiles, batch_id: str) -> None:
        parsed_df = write_batch(
            parse_leniently(files), filesystem.join(self.path, "bars"), batch_id
        )
        for name, rejected_df in build_quarantine_tables(files, parsed_df).items():
            write_batch(
                rejected_df, filesystem.join(self.path, "quarantine", name), batch_id
            )
