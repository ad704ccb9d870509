"""Exact window computations over ordered series that may be too large for a single task.

A small sample identifies skewed series and the range boundaries for splitting them into chunks
("pieces" in settings and column names). Windows then partition by key and chunk. Sampling affects
only the boundaries, never the results, and input without skew uses a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from pricebars import settings
from pricebars.functions.names import quote_names
from pricebars.operators.search import with_upper_bound_index
from pricebars.sources.scratch import materialize

# Cap the sizes of the sample and the broadcast boundary table, regardless of input size.
MAX_PIECES = 1 << 15
MAX_SAMPLE_ROWS = 1 << 24

# Larger samples are recursively split into chunks for sorting. The sample shrinks at each level.
MAX_SORTED_SAMPLE_ROWS = 1 << 21

PIECES_PER_TASK = 4
MIN_SAMPLES_PER_PIECE = 50
SAMPLES_PER_OVERLAP_ROW = 20


@dataclass(frozen=True)
class Series:
    """A series definition: partition by ``keys`` and sort ascending by ``order``, nulls first.

    Rows that tie on all sort columns stay in the same chunk, so ``order`` should end in a unique
    column. ``longest`` is an optional upper bound on series length that can avoid sampling.
    """

    keys: Sequence[str] = ("symbol",)
    order: Sequence[str] = ("date",)
    longest: int | None = None

    def window(self, *extra_keys: str | Column) -> WindowSpec:
        return Window.partitionBy(*quote_names(self.keys), *extra_keys).orderBy(
            *quote_names(self.order)
        )

    def key(self) -> Column:
        return struct(*quote_names(self.keys))

    def position(self) -> Column:
        return struct(*quote_names(self.order))


def target_rows_per_piece(
    spark: SparkSession, total_rows: int, max_pieces: int = MAX_PIECES
) -> int:
    """Return the target number of rows per chunk for an input of ``total_rows``."""
    balanced_rows = total_rows // (PIECES_PER_TASK * _shuffle_partitions(spark))
    capped_rows = min(balanced_rows, settings.MAX_PIECE_ROWS.of(spark))
    return max(
        capped_rows,
        settings.MIN_PIECE_ROWS.of(spark),
        total_rows // max(max_pieces, 1),
        1,
    )


def apply_trailing_window(
    df: DataFrame,
    series: Series,
    lookback: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``compute(df, window)``, whose frames span at most ``lookback`` preceding rows.

    Rows just before a boundary are replicated to the next chunk as lookback context, and the
    copies are dropped afterwards. The input is shuffled once.
    """
    indexed_df = _with_boundary_index(df, series, lookback)
    if indexed_df is None:
        return compute(df, series.window())
    primary_chunk = shiftright("_marks_passed", 1)
    last_chunk = shiftright(col("_marks_passed") + 1, 1)
    replicated_df = indexed_df.withColumn(
        "_piece", explode(sequence(primary_chunk, last_chunk))
    )
    result_df = compute(replicated_df, series.window("_piece"))
    return result_df.filter(col("_piece") == primary_chunk).drop(
        "_piece", "_marks_passed"
    )


def with_rank(df: DataFrame, series: Series, rank: str, size: str) -> DataFrame:
    """Add the 1-based row number within each series as ``rank`` and its row count as ``size``.

    ``df`` is scanned several times, so it should be materialized.
    """
    indexed_df = _with_boundary_index(df, series, overlap=0)
    if indexed_df is None:
        full_window = series.window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(series.window()).cast("bigint")
        return df.withColumns({rank: row_number, size: count("*").over(full_window)})

    key = series.key()
    key_window = Window.partitionBy("_key")
    preceding_window = key_window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        indexed_df.groupBy(key.alias("_key"), col("_marks_passed").alias("_piece"))
        .count()
        .select(
            "_key",
            "_piece",
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_offset"),
            F.sum("count").over(key_window).alias(size),
        )
    )
    return (
        indexed_df.withColumn(rank, F.row_number().over(series.window("_marks_passed")))
        .join(offsets, (key == col("_key")) & (col("_marks_passed") == col("_piece")))
        .select(
            *quote_names(df.columns), (col(rank) + col("_offset")).alias(rank), size
        )
    )


def get_last_n_rows(df: DataFrame, series: Series, n: int) -> DataFrame:
    """Return the last ``n`` rows of each series.

    Up to the window group limit threshold (1,000 by default), Spark applies the limit before the
    shuffle. For larger ``n``, a first pass over salted partitions has the same effect.
    """

    def limit_per_group(input_df: DataFrame, *extra_keys: Column) -> DataFrame:
        newest_first = series.window(*extra_keys).orderBy(
            *map(desc, quote_names(series.order))
        )
        ranked_df = input_df.withColumn("_age", F.row_number().over(newest_first))
        return ranked_df.filter(col("_age") <= n).drop("_age")

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, pmod(F.hash(series.position()), lit(_shuffle_partitions(spark)))
        )
    return limit_per_group(df)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _with_boundary_index(
    df: DataFrame, series: Series, overlap: int
) -> DataFrame | None:
    """Add ``_marks_passed``, the number of boundaries at or before each row in its series.

    Boundaries alternate between the start of an overlap and the split point that ends it. An even
    index ``2p`` therefore means chunk ``p``, and an odd index means the next chunk also needs the
    row. Return ``None`` if no series is long enough to split.
    """
    if series.longest is not None and series.longest <= target_rows_per_piece(
        df.sparkSession, 0
    ):
        return None
    boundaries = _sample_boundaries(df, series, overlap)
    if boundaries is None:
        return None
    # Collect the boundaries so that every task and retry uses the same split points.
    arrow_boundaries = boundaries.toArrow()
    if arrow_boundaries.num_rows == 0:
        return None
    lookup_df = df.sparkSession.createDataFrame(arrow_boundaries, boundaries.schema)
    joined_df = df.join(broadcast(lookup_df), series.key() == col("_key"), "left")
    max_boundaries = pc.max(pc.list_value_length(arrow_boundaries["_marks"])).as_py()
    return with_upper_bound_index(
        joined_df, "_marks_passed", col("_marks"), series.position(), max_boundaries
    ).drop("_key", "_marks")


def _sample_boundaries(df: DataFrame, series: Series, overlap: int) -> DataFrame | None:
    """Return the sorted boundaries of each skewed series.

    Boundaries are sampled rows. Each overlap starts ``overlap`` distinct samples before its split
    point, so it contains at least that many rows regardless of which rows are sampled.
    """
    total_rows = df.count()
    stride = max(MIN_SAMPLES_PER_PIECE, SAMPLES_PER_OVERLAP_ROW * overlap)
    max_pieces = min(MAX_PIECES, MAX_SAMPLE_ROWS // stride)
    rows_per_chunk = target_rows_per_piece(df.sparkSession, total_rows, max_pieces)
    stride = max(min(stride, rows_per_chunk), overlap + 1)
    if total_rows <= max(rows_per_chunk, stride):
        return None

    fraction = min(1.0, stride / rows_per_chunk)
    candidates = df.select(
        series.key().alias("_series"), series.position().alias("_mark")
    )
    sample_df = candidates.sample(fraction, seed=0)
    sample_series = Series(("_series",), ("_mark",))
    if total_rows * fraction > MAX_SORTED_SAMPLE_ROWS:
        ranked_df = with_rank(
            materialize(sample_df.distinct(), "sample"), sample_series, "rank", "size"
        )
    else:
        ranked_df = sample_df.withColumn(
            "rank", dense_rank().over(sample_series.window())
        )
    split_index = col("rank") - 1 + col("samples_to_cut")
    return (
        ranked_df.select(
            "*", posexplode(lit([overlap, 0])).alias("is_cut", "samples_to_cut")
        )
        .filter((split_index % stride == 0) & (split_index > 0))
        .distinct()
        .groupBy(col("_series").alias("_key"))
        .agg(sort_array(collect_list("_mark")).alias("_marks"))
        .filter(F.size("_marks") > 1)
    )
