"""Deduplication that keeps the latest version of each row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, lead, lit, max_by

from pricebars import settings
from pricebars.operators.series import MIN_SAMPLES_PER_PIECE
from pricebars.schema import DAY_KEY, VALUE_COLUMNS

# With more hot symbols than this, all symbols are treated as hot.
MAX_HOT_SYMBOLS = 1_000


def latest_value_aggregates(version_col: str, columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the highest ``version_col`` and that row's ``columns``, including nulls.

    Rows with the same version must be exact duplicates. Using one ``max_by`` per column instead of
    one over a struct lets Spark use hash aggregation for numeric rows.
    """
    values = [max_by(name, version_col).alias(name) for name in columns]
    return [F.max(version_col).alias(version_col), *values]


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    return (
        df.groupBy(*keys)
        .agg(*latest_value_aggregates(version_col, value_cols))
        .select(*df.columns)
    )


def get_latest_bars(
    bars: DataFrame, version_col: str = "bar_id", columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return the latest bar for each symbol and date, excluding rows with a null date."""
    dated_bars = bars.filter(col("date").isNotNull()).select(
        *DAY_KEY, *columns, version_col
    )
    return get_latest_rows(dated_bars, DAY_KEY, version_col)


def get_latest_bars_by_symbol(
    bars: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return ``columns`` of the last loaded bar for each symbol and date.

    The result is partitioned by symbol and sorted by date. Aggregating by day and repartitioning by
    symbol takes two shuffles. Only hot symbols need both, to reduce them to one row per day before
    they reach a single task. All other symbols are shuffled once. Each task gets about
    ``TASK_ROWS`` bars, which also bounds how much data downstream steps pass to Python at once.
    """
    df = bars.filter(col("date").isNotNull()).select(*DAY_KEY, *columns, "bar_id")
    is_hot, estimated_rows = _estimate_skew_and_row_count(bars)
    if is_hot is not None:
        non_hot_df = df.filter(~is_hot.eqNullSafe(True))
        df = non_hot_df.unionByName(
            get_latest_rows(df.filter(is_hot), DAY_KEY, "bar_id")
        )
    return get_last_row_per_day(
        _repartition_by_row_count(df, estimated_rows), "bar_id"
    ).drop("bar_id")


def aggregate_by_symbol_date(bars: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` for each symbol and date, excluding rows with a null date.

    Most days have one bar, so map-side aggregation would buffer every row a task reads in a hash
    table and widen the rows. Only hot symbols are aggregated before the shuffle.
    """
    df = bars.filter(col("date").isNotNull())
    is_hot, estimated_rows = _estimate_skew_and_row_count(bars)
    non_hot_df = df if is_hot is None else df.filter(~is_hot.eqNullSafe(True))
    daily_df = (
        _repartition_by_row_count(non_hot_df, estimated_rows)
        .groupBy(*DAY_KEY)
        .agg(*aggregates)
    )
    if is_hot is None:
        return daily_df
    return daily_df.unionByName(df.filter(is_hot).groupBy(*DAY_KEY).agg(*aggregates))


def get_last_row_per_day(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Return the last row by ``order_by`` for each symbol and date.

    The input must have no null dates or hot symbols. A downstream window partitioned by symbol and
    ordered by date reuses this shuffle and sort.
    """
    window = Window.partitionBy("symbol").orderBy("date", *order_by)
    is_last = ~lead("date").over(window).eqNullSafe(col("date"))
    return df.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")


def _estimate_skew_and_row_count(bars: DataFrame) -> tuple[Column | None, int]:
    """Sample ``bars`` and return a hot-symbol predicate and the estimated row count.

    A symbol is hot if it has too many rows for one task. The predicate is ``None`` if no symbol is
    hot, and the count is 0 if the entire input fits in one task.
    """
    skew_threshold = settings.MIN_PIECE_ROWS.of(bars.sparkSession)
    fraction = min(1.0, MIN_SAMPLES_PER_PIECE / skew_threshold)
    sample_df = bars.select("symbol").sample(fraction, seed=0)
    counts = sample_df.rollup("symbol").agg(
        count("*").alias("n"), grouping("symbol").alias("all")
    )
    large_groups = counts.filter(col("n") > skew_threshold * fraction).orderBy(
        desc("all"), "symbol"
    )
    if not (count_rows := large_groups.take(MAX_HOT_SYMBOLS + 2)):
        return None, 0
    hot_symbols = [row.symbol for row in count_rows[1:]]
    is_hot = (
        col("symbol").isin(hot_symbols)
        if len(hot_symbols) <= MAX_HOT_SYMBOLS
        else lit(True)
    )
    return is_hot if hot_symbols else None, round(count_rows[0].n / fraction)


def _repartition_by_row_count(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition by symbol, scaling the partition count with the input to bound task size."""
    spark = df.sparkSession
    num_partitions = math.ceil(estimated_rows / settings.TASK_ROWS.of(spark))
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), "symbol"
    )
