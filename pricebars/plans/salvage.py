"""Lenient loads of unvalidated downloads: keep parseable data, quarantine the rest with reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricebars.schema import BAR_COLUMNS
from pricebars.sources import datasets, filesystem, listing_files, price_files
from pricebars.sources.csv_files import CsvFiles, CsvFolder
from pricebars.sources.scratch import materialize


def parse_leniently(files: CsvFiles) -> DataFrame:
    """Parse one bar per line from files with a valid header, setting malformed values to null."""
    return price_files.parse_bars(price_files.read_fields(files), lenient=True)


def build_quarantine_tables(
    files: CsvFiles, parsed_df: DataFrame, reasons: Sequence[str] = ("malformed",)
) -> dict[str, DataFrame]:
    """Build quarantine tables for skipped ``files`` and for ``lines`` with invalid values."""
    header_report = price_files.build_header_report(files)
    return {
        "files": header_report.filter(~col("passed")).drop("passed", "extra_columns"),
        "lines": parsed_df.filter(col("line").isNotNull()).select(
            "file_path", "line", *reasons
        ),
    }


def load_prices_leniently(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    """Load bars recursively from price files under ``path``. Quarantine invalid files and lines."""
    folder = CsvFolder(spark, path, price_files.PRICE_FILE_FILTER, recursive=True)
    parsed_df = materialize(parse_leniently(folder), "bars")
    for name, df in build_quarantine_tables(folder, parsed_df).items():
        datasets.write_unpartitioned(df, filesystem.join(quarantine_path, name))
    return parsed_df.select("file_path", "symbol", *BAR_COLUMNS)


def load_listing_extracts(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    """Recursively load all listing extracts under ``path``.

    Files with no rows or no ``Symbol`` column are recorded in the quarantine table.
    """
    folder = CsvFolder(spark, path, recursive=True)
    invalid_files = listing_files.build_extract_report(folder).filter(
        col("verdict") != "ok"
    )
    datasets.write_unpartitioned(invalid_files, quarantine_path)
    return listing_files.read_extracts(folder)
