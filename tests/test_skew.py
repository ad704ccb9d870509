"""Tests that hot keys are spread across tasks and results match plain windows and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    lag,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pricebars import settings
from pricebars.operators import series, tiles, versions
from pricebars.operators.indicators import with_previous
from pricebars.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    sparse_join,
)
from pricebars.operators.search import with_upper_bound_index
from pricebars.operators.series import (
    Series,
    get_last_n_rows,
    apply_trailing_window,
    with_rank,
)
from pricebars.queries.inputs import read_raw_bars
from tests.comparing import assert_rows, assert_same_rows

ROWS = 30_000
SERIES_BY_TICK = Series(("key",), ("tick", "id"))


def make_skewed_df(spark, hot_key):
    """Build a DataFrame in which a third of the rows have ``hot_key`` and a null ``tick``."""
    is_hot = col("id") % 3 == 0
    return spark.range(ROWS).select(
        "id",
        when(is_hot, lit(hot_key)).otherwise(col("id") % 200).alias("key"),
        when(~is_hot, F.hash("id") % 50).alias("tick"),
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_skewed_series_is_split_into_small_chunks(spark, scaled_down, hot_key):
    def add_window_columns(df, window):
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rolling_sum = F.sum("id").over(window.rowsBetween(-3, 0))
        return df.withColumns(
            {"total": rolling_sum, "piece_rows": count("*").over(full_window)}
        )

    df = make_skewed_df(spark, hot_key)
    result = apply_trailing_window(df, SERIES_BY_TICK, 3, add_window_columns)
    assert result.agg(F.max("piece_rows")).first()[0] < ROWS / 16
    assert_same_rows(
        result.drop("piece_rows"),
        add_window_columns(df, SERIES_BY_TICK.window()).drop("piece_rows"),
    )


def test_skewed_date_is_split_with_default_ordering(spark, scaled_down, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    hot_key_columns = {"symbol": lit("HOT"), "date": lit("2024-01-02").cast("date")}
    bars = spark.range(ROWS).toDF("bar_id").withColumns(hot_key_columns)
    result = with_previous(bars, "bar_id", "previous")
    assert result.filter(col("previous") == col("bar_id") - 1).count() == ROWS - 1
    partition_counts = (
        result.groupBy(spark_partition_id()).agg(count("previous")).collect()
    )
    assert max(row_count for _, row_count in partition_counts) < ROWS / 2


def test_chunk_size_is_capped_with_few_shuffle_partitions(spark):
    assert (
        series.target_rows_per_piece(spark, 10**10) == settings.MAX_PIECE_ROWS.default
    )


def test_large_sample_is_sorted_in_chunks(spark, configure, monkeypatch):
    configure({settings.MIN_PIECE_ROWS.key: 500})
    monkeypatch.setattr(series, "MAX_SORTED_SAMPLE_ROWS", 3_000)
    rank_calls = []
    monkeypatch.setattr(
        series, "with_rank", lambda *args: rank_calls.append(1) or with_rank(*args)
    )

    def add_lag(df, window):
        return df.withColumn("earlier", lag("id", 15).over(window))

    df = make_skewed_df(spark, -1)
    expected = add_lag(df, SERIES_BY_TICK.window())
    assert_same_rows(apply_trailing_window(df, SERIES_BY_TICK, 15, add_lag), expected)
    assert rank_calls == [1]


def test_last_n_rows_uses_two_shuffles_for_large_n(spark, capsys):
    tail_df = get_last_n_rows(make_skewed_df(spark, -1), SERIES_BY_TICK, 1_100)
    tail_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert_rows(
        tail_df.filter("key = -1").select("id"),
        [(n,) for n in range(ROWS - 3_300, ROWS, 3)],
    )


def test_bucket_spanning_many_blocks_is_tiled(spark):
    bucket_blocks_df = spark.range(200).select(
        lit(0).alias("bucket"), col("id").alias("district")
    )
    tile_rows = tiles._tile_multi_block_buckets(
        bucket_blocks_df, tile_size=10
    ).collect()
    assert max(len(row.districts) for row in tile_rows) < 30
    assert (
        len({(a, b) for row in tile_rows for a in row.districts for b in row.others})
        == 200 * 200
    )


@pytest.mark.parametrize("kind", ["timestamp", "decimal(20, 3)", "float", "string"])
def test_chunk_boundaries_support_different_sort_key_types(spark, scaled_down, kind):
    def add_lag(df, window):
        return df.withColumn("previous", lag("id").over(window))

    # As timestamps, these ticks span the repeated DST hour in the session time zone.
    tick = (1_730_606_400 + col("id") * 7.001).cast(kind)
    df = spark.range(3_000).withColumns({"key": lit(1), "tick": tick})
    assert_same_rows(
        apply_trailing_window(df, SERIES_BY_TICK, 1, add_lag),
        add_lag(df, SERIES_BY_TICK.window()),
    )


@pytest.mark.parametrize("listed_at_most", [5, 0])
def test_latest_bars_are_independent_of_hot_symbol_limit(
    spark, awkward_dir, configure, monkeypatch, listed_at_most
):
    configure({settings.MIN_PIECE_ROWS.key: 700})
    monkeypatch.setattr(versions, "MAX_HOT_SYMBOLS", listed_at_most)
    bars = read_raw_bars(spark, awkward_dir)
    expected = versions.get_latest_bars(bars).drop("bar_id")
    assert_same_rows(versions.get_latest_bars_by_symbol(bars), expected)


def test_rank_matches_row_number(spark, either_limits):
    df = make_skewed_df(spark, None)
    expected = df.withColumns(
        {
            "rank": row_number().over(SERIES_BY_TICK.window()).cast("bigint"),
            "size": count("*").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(with_rank(df, SERIES_BY_TICK, "rank", "size"), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_limits, how):
    facts_df = make_skewed_df(spark, -1)
    entries = [(-1, "a"), (-1, "b"), (5, "c"), (5, "c"), (None, "d"), (999, "e")]
    lookup_df = spark.createDataFrame(entries, "key bigint, label string")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_spread_across_partitions_for_large_lookup(
    spark, scaled_down, configure, hot_key
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = lookup_join(
        make_skewed_df(spark, hot_key), spark.range(-1, 200).toDF("key"), ["key"]
    )
    is_hot = col("key").eqNullSafe(hot_key)
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(is_hot)).collect()
    )
    assert max(hot_count for _, hot_count in partition_counts) < ROWS / 3 / 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(spark, scaled_down, how):
    facts_df = make_skewed_df(spark, -1).union(make_skewed_df(spark, None))
    entries = [(-1, "a"), (-1, "b"), (5, "c"), (5, "c"), (None, "d"), (999, "e")]
    lookup_df = spark.createDataFrame(entries, "key bigint, label string")
    assert_same_rows(
        sparse_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark, configure):
    configure({settings.BROADCAST_BYTES.key: 4_000})
    df = spark.range(ROWS)
    keys_df = spark.range(0, ROWS, 30)
    assert not fits_broadcast(keys_df)
    retained_ids = {row.id for row in prefilter_by_keys(df, keys_df).collect()}
    assert retained_ids >= set(range(0, ROWS, 30)) and len(retained_ids) < ROWS / 10


def test_prefilter_preserves_matches_when_key_types_differ(spark, scaled_down):
    keys_df = spark.range(3).select(col("id").cast("int"))
    assert_rows(
        prefilter_by_keys(spark.range(100), keys_df).filter("id < 3"),
        [(0,), (1,), (2,)],
    )


def test_broadcast_size_estimate_includes_strings_and_arrays(spark, configure):
    configure({settings.BROADCAST_BYTES.key: 5_000})
    small_df = spark.range(10)
    assert fits_broadcast(small_df)
    assert not fits_broadcast(small_df.withColumn("name", repeat(lit("x"), 1_000)))
    assert not fits_broadcast(
        small_df.withColumn("items", array_repeat(struct("id"), 100))
    )


def test_binary_search(spark):
    arrays = [None, [], [3], [1, 3, 3, 5], [0, 1, 2, 3, 4, 5, 6, 7]]
    cases = [
        (values, probe) for values in arrays for probe in (None, -1, 0, 3, 4, 7, 9)
    ]
    df = spark.createDataFrame(
        [(index, *case) for index, case in enumerate(cases)],
        "id int, items array<int>, probe int",
    )
    expected = [
        (index, sum(probe is not None and value <= probe for value in values or []))
        for index, (values, probe) in enumerate(cases)
    ]
    result = with_upper_bound_index(df, "found", col("items"), col("probe"), 8)
    assert_rows(result.select("id", "found"), expected)
