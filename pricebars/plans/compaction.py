"""Small-file compaction for datasets partitioned by symbol."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import avg, col, count, count_distinct

from pricebars.functions.numeric import checked_sum
from pricebars.operators.reports import date_span
from pricebars.sources.datasets import write_by_year


def compact_by_year(dataset: DataFrame, output_path: str) -> DataFrame:
    """Write a year-partitioned copy of a stored dataset, verify its row count, and return it."""
    observation = Observation()
    compacted_df = write_by_year(
        dataset.observe(observation, count("*").alias("rows")), output_path
    )
    output_count = compacted_df.count()
    # Stage retries can inflate the observed count. Rescan the small source files only if the
    # counts differ or the output is empty.
    if (output_count == 0 or observation.get.get("rows") != output_count) and (
        source_count := dataset.count()
    ) != output_count:
        raise RuntimeError(
            f"{output_path} holds {output_count} rows, but its source holds {source_count}"
        )
    return compacted_df


def summarize_year_partitions(compacted_df: DataFrame) -> DataFrame:
    """Return summary statistics and the file count for each year of a compacted dataset."""
    yearly_stats = compacted_df.groupBy("year").agg(
        count("*").alias("num_rows"),
        count_distinct("symbol").alias("num_symbols"),
        *date_span(),
        checked_sum("volume").alias("total_volume"),
        avg("close").alias("avg_close"),
    )
    file_counts = compacted_df.groupBy(col("year").alias("folder")).agg(
        count_distinct("_metadata.file_name").alias("num_files")
    )
    return yearly_stats.join(file_counts, col("year").eqNullSafe(col("folder"))).drop(
        "folder"
    )
