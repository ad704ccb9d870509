"""Tests for published datasets, keyed tables and scratch storage."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricebars.plans.refresh import backfill
from pricebars.sources import datasets, filesystem, scratch
from pricebars.sources.keyed_table import KeyedTable, Partitioning, by_symbol_bucket
from pricebars.validation import InputError
from tests.comparing import assert_rows, assert_same_rows
from tests.samples import (
    bar,
    make_bars_df,
    corrupt_files,
    day,
    make_price_history,
    write_files,
)


def make_one_bar_per_symbol(spark, *symbols):
    return make_bars_df(spark, [bar(symbol, day(0), 1.0) for symbol in symbols])


def test_write_overwrites_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path / "out")
    datasets.write_by_symbol(make_one_bar_per_symbol(spark, "OLD", "0050"), path)
    bars = make_one_bar_per_symbol(spark, "0050", "007")
    datasets.write_by_symbol(bars, path)
    with pytest.raises(InputError):
        datasets.write_by_symbol(bars.limit(0), path)
    assert_same_rows(datasets.read_by_symbol(spark, path).select(*bars.columns), bars)


@pytest.mark.parametrize("external", [True, False])
def test_write_table_overwrites_existing_table(spark, tmp_path, external):
    path = str(tmp_path / "out") if external else None
    name = f"published_{external}"
    for symbols in (["OLD", "0050"], ["0050", "B.B"]):
        datasets.write_table(make_one_bar_per_symbol(spark, *symbols), name, path)
    assert_rows(
        datasets.read_catalog_table(spark, name).select("symbol"), [("0050",), ("B.B",)]
    )
    assert_rows(
        spark.sql(f"SHOW PARTITIONS {name}"), [("symbol=0050",), ("symbol=B.B",)]
    )


def test_registering_and_dropping_external_table_preserves_files(spark, tmp_path):
    bars = make_one_bar_per_symbol(spark, "0050", "007")
    datasets.write_by_symbol(bars, str(tmp_path))
    mtimes = {path: path.stat().st_mtime for path in tmp_path.rglob("*")}
    for _ in range(2):
        datasets.register_table(spark, str(tmp_path), "reopened")
    assert_same_rows(spark.table("reopened").select(*bars.columns), bars)
    spark.sql("DROP TABLE reopened")
    assert {path: path.stat().st_mtime for path in tmp_path.rglob("*")} == mtimes

    datasets.write_table(bars, "owned")
    with pytest.raises(InputError, match="not an external table"):
        datasets.register_table(spark, str(tmp_path), "owned")


def test_write_table_warns_when_catalog_is_not_persistent(spark, caplog):
    datasets.write_table(make_one_bar_per_symbol(spark, "A"), "short_lived")
    assert "short_lived will be forgotten" in caplog.text


def test_symbol_filter_prunes_partitions(spark, tmp_path, either_limits):
    bars = make_one_bar_per_symbol(
        spark, "0", "it's \\ ${env:HOME}", "C#+=/%41 é", "", "B"
    )
    datasets.write_by_symbol(bars, str(tmp_path))
    corrupt_files(tmp_path, "symbol=B", spare=[])
    stored_df = datasets.read_by_symbol(spark, str(tmp_path), bars.schema)
    expected = bars.filter(col("symbol") != "B")
    symbols_df = expected.select("symbol").union(
        spark.range(10_001).select(col("id").cast("string"))
    )
    assert_same_rows(datasets.filter_by_symbols(stored_df, symbols_df), expected)
    assert datasets.filter_by_symbols(stored_df, symbols_df.limit(0)).isEmpty()


def test_backfill_overwrites_only_its_date_range(spark, tmp_path):
    path = str(tmp_path / "out")
    backfill(
        make_bars_df(spark, make_price_history("A", [1.0] * 5)), path, day(0), day(4)
    )
    revised = [bar("A", None, 8.0), bar("A", day(1), 2.0), bar("A", day(3), 5.0)]
    backfilled_df = backfill(
        make_bars_df(spark, [*revised, bar("A", day(4), 9.0)]), path, day(1), day(3)
    )
    assert_rows(backfilled_df.select("date", "ma_20"), [(day(1), 5), (day(3), 5)])
    expected = [(day(0), 1), (day(1), 2), (day(3), 5), (day(4), 1)]
    assert_rows(spark.read.parquet(path).select("date", "close"), expected)


@pytest.fixture
def table(spark, tmp_path):
    partitioning = Partitioning("code", lambda: F.ascii("key"))
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        "key string, value int",
        ["key"],
        partitioning,
        3,
    )


def make_table_df(table, *rows):
    return table.spark.createDataFrame(rows, table.schema)


def test_upsert_replaces_matching_keys_and_writes_only_changes(table, tmp_path):
    assert not table.exists() and table.read().isEmpty()
    table.replace(
        make_table_df(table, ("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4))
    )
    table.upsert(make_table_df(table, ("a", 5), ("c", 6)), "first")
    table.upsert(make_table_df(table, ("c", None)), "second")
    assert_rows(table.read(), [("a", 5), ("b", 3), ("b", 3), (None, 4), ("c", None)])
    assert table.spark.read.parquet(f"{tmp_path}/table/*-second").count() == 1


def test_uncommitted_batch_is_ignored(table, tmp_path):
    table.replace(make_table_df(table, ("a", 1)))
    write_files(
        tmp_path / "table",
        {"00000002-changes-feed/part-0.parquet": "torn for the test"},
    )
    assert not table.has_batch("feed")
    assert_rows(table.read(), [("a", 1)])
    table.upsert(make_table_df(table, ("a", 2)), "feed")
    assert table.has_batch("feed")
    assert_rows(table.read(), [("a", 2)])


def test_compaction_preserves_rows_and_batch_history(table):
    for index in range(4):
        table.upsert(make_table_df(table, ("a", index), (str(index), 0)), f"b{index}")
    assert all("compacted" in path for path in table.read().inputFiles())
    assert_rows(table.read(), [("a", 3), *((str(index), 0) for index in range(4))])
    assert table.has_batch("b0")
    assert [path[-2:] for path in table.obsolete_folders()] == ["b0", "b1", "b2", "b3"]


def test_compaction_rewrites_only_changed_partitions(table, tmp_path):
    table.replace(make_table_df(table, ("a", 1), ("aa", 2), ("b", 3), (None, 4)))
    table.upsert(make_table_df(table, ("a", 5)), "feed")
    table.compact()
    table.upsert(make_table_df(table, ("c", 6)), "later")
    table.compact()
    compacted = sorted(tmp_path.glob("table/*-compacted-*/code=*"))
    assert [path.name for path in compacted] == ["code=97", "code=99"]
    assert_rows(table.read(), [("a", 5), ("aa", 2), ("b", 3), (None, 4), ("c", 6)])
    obsolete = [path.rpartition("-")[2] for path in table.obsolete_folders()]
    assert obsolete == ["initial/code=97", "feed", "later"]


def test_read_raises_on_partitioning_mismatch(table):
    table.replace(make_table_df(table, ("a", 1)))
    with pytest.raises(ValueError, match="not partitioned by bucket_of_4"):
        replace(table, partitioning=by_symbol_bucket(4)).read()


def test_temporary_tables_are_deleted_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.temporary(outer_df, "numbers") as temp_df, scratch.short_lived_tables(
        spark
    ):
        union_df = temp_df.union(scratch.materialize(temp_df, "numbers"))
        assert union_df.count() == 6
    assert not any(filesystem.exists(spark, path) for path in union_df.inputFiles())
    assert outer_df.count() == 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    stored_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )
    assert_same_rows(stored_df, spark.range(3))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
