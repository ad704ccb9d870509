"""Jobs that split raw bars into a clean table and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricebars.analytics import quality
from pricebars.sources.datasets import write_unpartitioned


def write_deduplicated_bars(
    bars: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return one bar per symbol and date. Quarantine rows with a null date."""
    write_unpartitioned(bars.filter(col("date").isNull()), quarantine_path)
    return write_unpartitioned(quality.deduplicate(bars), output_path)


def audit_and_write_bars(
    bars: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid bars. Quarantine and return the rest, with the quality ``rules`` they violate."""
    is_invalid = quality.violates_any_rule()
    write_unpartitioned(bars.filter(~is_invalid), output_path)
    invalid_bars = bars.filter(is_invalid).withColumn("rules", quality.violated_rules())
    return write_unpartitioned(invalid_bars, quarantine_path)
