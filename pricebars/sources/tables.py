"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricebars.schema import TABLE_SCHEMAS
from pricebars.sources import filesystem

# By default a file stream skips files that are a week older than the newest it has seen.
ANY_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(
        filesystem.escape_glob(filesystem.join(data_dir, f"{name}.parquet"))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream, limiting each micro-batch to ``max_bytes_per_trigger``."""
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    pattern = filesystem.join(filesystem.escape_glob(data_dir), f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge=ANY_FILE_AGE)
        .parquet(pattern)
    )
