"""Tests that merge results are unaffected by batching, ordering, replays and interruptions."""

import datetime
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, size

from pricebars.plans import merges, refresh
from pricebars.queries import audits, notices, updates
from pricebars.queries.inputs import read_raw_bars
from pricebars.sources.tables import read_table
from pricebars.streaming.live_indicators import LiveIndicators
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tests.samples import (
    bar,
    make_bars_df,
    corrupt_files,
    day,
    make_df,
    make_price_history,
)

BATCH_ORDER = (2, 0, 1, 0)


def test_price_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    table = merges.price_table(spark, str(tmp_path / "prices"))
    updates_df = read_table(spark, awkward_dir, "price_updates")
    for batch_id in BATCH_ORDER:
        merges.initialize_price_table(table, read_raw_bars(spark, awkward_dir))
        batch_df = updates_df.filter(col("update_id") % 3 == batch_id)
        merges.merge_price_updates(
            table, batch_df, str(tmp_path / "aside"), str(batch_id)
        )
    assert_same_rows(
        table.read(), run_sql(updates.UPSERT_PRICE_UPDATES_SQL, awkward_dir)
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "aside")).drop("batch")
    assert_same_rows(quarantined_df, updates_df.filter(col("date").isNull()))


def test_listing_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    table = merges.listing_table(spark, str(tmp_path / "listings"))
    updates_df = read_table(spark, awkward_dir, "listing_updates")
    for batch_id in BATCH_ORDER:
        merges.initialize_listing_table(
            table, read_table(spark, awkward_dir, "listings")
        )
        batch_df = updates_df.filter(col("change_id") % 3 == batch_id)
        merges.merge_listing_notices(
            table, batch_df, str(tmp_path / "aside"), str(batch_id)
        )
    expected = run_sql(notices.UPSERT_LISTINGS_SQL, awkward_dir)
    assert_same_rows(table.read().drop("effective_date"), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "aside")).drop("batch")
    assert_same_rows(
        quarantined_df, updates_df.filter("symbol IS NULL OR effective_date IS NULL")
    )


def test_refresh_resumes_after_last_committed_batch(spark, awkward_dir, tmp_path):
    table = refresh.indicator_table(spark, str(tmp_path))
    refresh.initialize_indicator_table(table, read_raw_bars(spark, awkward_dir))
    updates_df = read_table(spark, awkward_dir, "price_updates")
    until_mid_march_df = updates_df.filter(
        (month("received_at") == 2) | (col("update_id") < 150)
    )

    def refresh_and_get_months(df):
        return [batch_id[:7] for batch_id in refresh.refresh_by_month(table, df)]

    assert refresh_and_get_months(until_mid_march_df) == ["2025-02", "2025-03"]
    assert refresh_and_get_months(updates_df) == ["2025-03"]
    assert refresh_and_get_months(updates_df) == []
    expected = run_sql(updates.REFRESHED_INDICATORS_SQL, awkward_dir)
    assert_same_rows(table.read().select(*expected.schema.names), expected)


def test_correction_rewrites_only_rows_with_affected_windows(spark, tmp_path):
    table = refresh.indicator_table(spark, str(tmp_path))
    bars = make_bars_df(
        spark,
        make_price_history("A", [1.0] * 200) + make_price_history("B", [1.0] * 200),
    )
    refresh.initialize_indicator_table(table, bars)
    correction = (1, datetime.datetime(2025, 1, 1), *bar("A", day(100), 51.0))
    for batch_id in ("fix", "repeat"):
        refresh.refresh_indicators(
            table, make_df(spark, "price_updates", [correction]), batch_id
        )

    written_df = spark.read.parquet(f"{tmp_path}/*-fix").select(
        "symbol", "date", "ma_50"
    )
    assert_rows(written_df, [("A", day(n), 2.0) for n in range(100, 150)])
    assert table.has_batch("repeat") and not list(
        tmp_path.glob("*-repeat/**/*.parquet")
    )


def make_five_symbol_bars(spark):
    return make_bars_df(
        spark,
        [row for symbol in "ABCDE" for row in make_price_history(symbol, [1.0] * 99)],
    )


def make_correction_and_insert_updates(spark):
    received_at = datetime.datetime(2025, 1, 1)
    rows = [
        (1, received_at, *bar("A", day(0), 2.0)),
        (2, received_at, *bar("A", day(99), 3.0)),
    ]
    return make_df(spark, "price_updates", rows)


def test_merge_reads_only_affected_month_partitions(spark, tmp_path, either_limits):
    table = replace(merges.price_table(spark, f"{tmp_path}/prices"), compact_after=0)
    merges.initialize_price_table(table, make_five_symbol_bars(spark))
    affected_partitions = ["month=202301", "month=202305"]
    corrupt_files(tmp_path, "prices/*/month=*", affected_partitions)
    merges.merge_price_updates(
        table, make_correction_and_insert_updates(spark), f"{tmp_path}/aside", "1"
    )
    changed_df = (
        table.read(affected_partitions)
        .filter("action != 'kept'")
        .select("close", "action")
    )
    assert_rows(changed_df, [(2.0, "updated"), (3.0, "inserted")])


def test_indicator_refresh_reads_only_affected_buckets(spark, tmp_path):
    table = refresh.indicator_table(spark, f"{tmp_path}/all")
    live_indicators = LiveIndicators(spark, str(tmp_path))
    refresh.initialize_indicator_table(table, make_five_symbol_bars(spark))
    live_indicators.warm_up(make_five_symbol_bars(spark))
    updates_df = make_correction_and_insert_updates(spark)
    affected_partitions = table.partitions_of(updates_df)
    corrupt_files(tmp_path, "*/*/bucket_of_*", affected_partitions)
    refresh.refresh_indicators(table, updates_df, "1")
    live_indicators.apply(updates_df, "1")
    for target_table in (table, live_indicators.table):
        latest_df = target_table.read(affected_partitions).filter(
            col("date") == day(99)
        )
        assert_rows(latest_df.select("symbol", "return_1d", "ma_20"), [("A", 2.0, 1.1)])


def test_deduplication_accounts_for_every_row(spark, awkward_dir, tmp_path):
    deduplicated_df = audits.dedupe_daily_bars(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    total = deduplicated_df.agg(F.sum("versions")).first()[0] + quarantined_df.count()
    assert total == read_raw_bars(spark, awkward_dir).count()


def test_audit_routes_each_bar_to_exactly_one_table(spark, awkward_dir, tmp_path):
    audits.bar_quality_audit(spark, awkward_dir, str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("bars", "quarantine")
    )
    assert_same_rows(
        valid_df.union(quarantined_df.drop("rules")), read_raw_bars(spark, awkward_dir)
    )
    assert quarantined_df.filter(size("rules") == 0).isEmpty()
