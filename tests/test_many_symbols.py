"""Tests that symbol-partitioned datasets have low per-symbol overhead. All data is synthetic."""

import math

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, raise_error

from pricebars import cli
from pricebars.operators.listings import conform_listings
from pricebars.plans import compaction
from pricebars.plans.build import build_dataset
from pricebars.plans.downloads import PublishedPrices
from pricebars.sources import datasets
from tests.comparing import assert_rows, assert_same_rows
from tests.samples import (
    HEADER,
    bar,
    make_bars_df,
    corrupt_files,
    day,
    make_df,
    make_price_history,
    listing,
    write_files,
)

PRICE_FILE = f"{HEADER}\n2024-01-02,1,1,1,9,1,1"


def count_files_by_folder(dataset_path):
    """Count the files in each symbol partition directory, including checksum files."""
    return {
        directory.name: len(list(directory.iterdir()))
        for directory in dataset_path.glob("symbol=*")
    }


def test_writes_one_file_per_symbol_using_spark_partition_names(spark, tmp_path):
    special_chars = "".join(
        chr(code) for code in range(1, 128) if not chr(code).isalnum()
    )
    symbols = ["0050", "", None, "é.gz", special_chars]
    bars = make_bars_df(
        spark, [bar(symbol, day(0), 1.0) for symbol in symbols]
    ).coalesce(1)
    bars = bars.withColumn("a.b", lit("1500-03-01").cast("date"))
    bars.write.parquet(f"{tmp_path}/plain", partitionBy="symbol")
    datasets.write_by_symbol(bars, f"{tmp_path}/out")
    expected = dict.fromkeys(count_files_by_folder(tmp_path / "plain"), 1)
    assert count_files_by_folder(tmp_path / "out") == expected
    assert (tmp_path / "out/_SUCCESS").exists()
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("out", "plain"))
    )


def test_write_preserves_rows_and_nan_across_tasks_and_batches(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    bars = make_bars_df(
        spark,
        make_price_history("A", [1.0] * 60 + [math.nan])
        + make_price_history("B", [None]),
    )
    datasets.write_by_symbol(bars.repartition(2), f"{tmp_path}/out")
    stored_df = datasets.read_by_symbol(spark, f"{tmp_path}/out", bars.schema)
    assert_same_rows(stored_df, bars)
    assert_rows(stored_df.filter("close > 5").select("date"), [(day(60),)])


def test_failed_write_preserves_existing_dataset_and_leaves_no_temp_files(
    spark, tmp_path
):
    bars = make_bars_df(spark, make_price_history("A", [1.0, 2.0])).coalesce(1)
    datasets.write_by_symbol(bars, f"{tmp_path}/out")
    failing_df = bars.withColumn(
        "close", raise_error("stopped by the test").cast("double")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        datasets.write_by_symbol(failing_df, f"{tmp_path}/out")
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert_same_rows(
        datasets.read_by_symbol(spark, f"{tmp_path}/out", bars.schema), bars
    )


def test_merge_leaves_one_file_per_symbol(spark, tmp_path):
    files = dict.fromkeys(["stocks/A.csv", "stocks/B.csv"], PRICE_FILE)
    write_files(tmp_path, files | {"inbox/A.csv": f"{HEADER}\n2024-01-02,,1,1,3,1,1"})
    listings = conform_listings(make_df(spark, "listings", [listing("A")]))
    prices = PublishedPrices(f"{tmp_path}/out", f"{tmp_path}/state", listings)
    prices.start(f"{tmp_path}/stocks")
    prices.merge(f"{tmp_path}/inbox")
    assert count_files_by_folder(tmp_path / "out") == {"symbol=A": 1, "symbol=B": 1}
    assert_rows(
        prices.read().select("symbol", "open", "close"), [("A", None, 3), ("B", 1, 9)]
    )


def test_catalog_table_query_uses_fewer_tasks_than_symbols(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_symbols = 40 + 2 * sc.defaultParallelism
    bars = make_bars_df(spark, [bar(f"S{n}", day(0), 1.0) for n in range(num_symbols)])
    datasets.write_table(bars, "many_symbols", f"{tmp_path}/out")
    assert list(count_files_by_folder(tmp_path / "out").values()) == [1] * num_symbols
    previous_job_ids = set(tracker.getJobIdsForGroup())
    stored_df = datasets.read_catalog_table(spark, "many_symbols")
    assert_same_rows(stored_df.select(*bars.columns), bars)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < num_symbols
    )


@pytest.fixture
def inputs(tmp_path):
    files = dict.fromkeys(["stocks/A.csv", "stocks/B.csv"], PRICE_FILE)
    return write_files(tmp_path, files | {"listings.csv": "Symbol,ETF\nA,Y"})


def test_build_dataset_writes_one_file_per_symbol(spark, inputs, tmp_path):
    result = build_dataset(
        spark, f"{inputs}/stocks", f"{inputs}/listings.csv", f"{tmp_path}/out"
    )
    assert count_files_by_folder(tmp_path / "out") == {"symbol=A": 1, "symbol=B": 1}
    assert_rows(
        result.dataset.select("symbol", "ma_20", "is_etf"),
        [("A", 9, "Y"), ("B", 9, None)],
    )


def test_compaction_reads_source_once(spark, tmp_path):
    bars = make_bars_df(spark, make_price_history("A", [1.0] * 3))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    compacted_df = compaction.compact_by_year(
        bars.mapInArrow(count_rows, bars.schema), str(tmp_path)
    )
    assert rows_read.value == 3
    assert_same_rows(compacted_df.drop("year"), bars)
    assert compaction.compact_by_year(bars.limit(0), str(tmp_path)).isEmpty()


def test_compaction_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    def write_with_row_loss(df, path):
        return datasets.write_by_year(df, path).filter("close > 1")

    monkeypatch.setattr(compaction, "write_by_year", write_with_row_loss)
    with pytest.raises(RuntimeError, match="holds 1 rows, but its source holds 2"):
        compaction.compact_by_year(
            make_bars_df(spark, make_price_history("A", [1.0, 2.0])), str(tmp_path)
        )


def test_writes_one_file_per_symbol_to_output_uri(spark, inputs, tmp_path):
    paths = {"prices": "stocks", "metadata": "listings.csv", "output": "new 100%/out"}
    arguments = [f"--{kind}-path=file:{inputs}/{name}" for kind, name in paths.items()]
    result = cli.run(spark, cli.parse_options([*arguments, "--ma-windows=5"]))
    assert count_files_by_folder(tmp_path / paths["output"]) == {
        "symbol=A": 1,
        "symbol=B": 1,
    }
    assert_rows(result.dataset.select("symbol", "ma_5"), [("A", 9), ("B", 9)])


def test_read_prunes_symbols_without_partition_discovery(spark, tmp_path):
    special_chars = "".join(
        chr(code) for code in range(1, 128) if not chr(code).isalnum()
    )
    symbols = [
        "0050",
        "",
        "a+b",
        "a +%41",
        "x/symbol=y",
        "yé\u00a0",
        special_chars,
        "zz",
    ]
    bars = make_bars_df(spark, [bar(symbol, day(0), 1.0) for symbol in symbols])
    dataset_path = tmp_path / "symbol=100% [new]"
    datasets.write_by_symbol(bars, str(dataset_path))
    corrupt_files(dataset_path, "symbol=zz", spare=[])
    stored_df = datasets.read_by_symbol(spark, str(dataset_path), bars.schema)
    scan = stored_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.relation().partitionSchema().isEmpty()
    assert_same_rows(stored_df.filter("symbol < 'z'"), bars.filter("symbol < 'z'"))


def test_read_packs_small_files_into_one_partition_unless_open_cost_is_set(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    bars = make_bars_df(spark, [bar(f"S{n}", day(0), 1.0) for n in range(20)])
    datasets.write_by_symbol(bars, f"{tmp_path}/out")
    original_conf = spark.conf.getAll
    stored_df = datasets.read_by_symbol(spark, f"{tmp_path}/out")
    assert stored_df.rdd.getNumPartitions() == 1
    assert stored_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "scan_*")
    configure({"spark.sql.files.openCostInBytes": "4m"})
    assert (
        datasets.read_by_symbol(spark, f"{tmp_path}/out").rdd.getNumPartitions() == 20
    )


def test_read_supports_session_reconfigured_by_later_builder(spark, tmp_path):
    session = spark.newSession()
    SparkSession(
        session.sparkContext, session._jsparkSession, {"spark.executor.memory": "3g"}
    )
    bars = make_bars_df(spark, make_price_history("A", [1.0]))
    datasets.write_by_symbol(bars, f"{tmp_path}/out")
    assert session.conf.get("spark.executor.memory") == "3g"
    assert_same_rows(
        datasets.read_by_symbol(session, f"{tmp_path}/out", bars.schema), bars
    )


@pytest.mark.parametrize(
    "folders", [["symbol"], ["symbol", "date"], ["date", "symbol"], []]
)
def test_read_preserves_all_columns_of_externally_written_datasets(
    spark, tmp_path, folders
):
    bars = make_bars_df(
        spark, make_price_history("0050", [1.0, 2.0]) + make_price_history("B/1", [3.0])
    )
    bars.write.parquet(f"{tmp_path}/out", partitionBy=folders)
    assert_same_rows(
        datasets.read_by_symbol(spark, f"{tmp_path}/out").select(*bars.columns), bars
    )


@pytest.mark.parametrize(
    "own, expected",
    [
        ({}, str(2**31 - 1)),
        ({"maxBytesPerBatch": 64}, "64"),
        ({"maxRecordsPerBatch": 10**6}, None),
    ],
)
def test_write_disables_arrow_byte_limit_unless_batch_limits_are_set(
    spark, tmp_path, configure, monkeypatch, own, expected
):
    configure(
        {f"spark.sql.execution.arrow.{name}": value for name, value in own.items()}
    )
    bars = make_bars_df(spark, make_price_history("A", [1.0, 2.0, 3.0]))
    original_conf = spark.conf.getAll
    original_collect = type(bars).collect
    byte_limits = []

    def record_limit_and_collect(df):
        byte_limits.append(
            spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
        )
        return original_collect(df)

    monkeypatch.setattr(type(bars), "collect", record_limit_and_collect)
    datasets.write_by_symbol(bars, f"{tmp_path}/out")
    assert byte_limits == [expected] and spark.conf.getAll == original_conf
    assert_same_rows(
        datasets.read_by_symbol(spark, f"{tmp_path}/out", bars.schema), bars
    )
