"""End-to-end tests for the build job, from synthetic input files to the published dataset."""

import logging

import pytest

from pricebars import build_dataset, cli
from pricebars.schema import BAR_COLUMNS, LISTING_COLUMNS, LISTING_HEADERS
from pricebars.validation import InputError
from tests.comparing import assert_rows, assert_same_rows
from tests.samples import HEADER, write_files

INPUTS = {
    "stocks/a.csv": f"{HEADER}\n2024-01-03,1,1,1,6,1,1\n2024-01-02,1,1,1,2,1,1\n",
    "stocks/A.CSV": f"{HEADER}\n2024-01-03,1,1,1,4,1,1\n",
    "stocks/0050.csv": f"{HEADER}\n2024-01-02,1,1,1,9,1,1\n",
    "listings.csv": ",".join(LISTING_HEADERS.values())
    + "\na,One\nA,Two\nUNTRADED,Three\n,Four\n",
}


@pytest.fixture
def run(spark, tmp_path):
    write_files(tmp_path, INPUTS)
    paths = {"prices": "stocks", "metadata": "listings.csv", "output": "out"}
    base_args = [
        f"--{name}-path={(tmp_path / path).as_uri()}" for name, path in paths.items()
    ]
    return lambda *extra_args: cli.run(
        spark, cli.parse_options([*base_args, *extra_args])
    )


def test_computes_indicators_before_listings_join_fans_out(
    spark, run, caplog, either_limits
):
    caplog.set_level(logging.INFO, "pricebars")
    result = run()
    indicators = ["return_1d", "vol_20d", "ma_20", "ma_50"]
    assert result.dataset.columns == [
        "symbol",
        *BAR_COLUMNS,
        *indicators,
        *LISTING_COLUMNS[1:],
    ]
    symbol_a_values = [(2, None, None, 2), (4, 1, 0, 3), (6, 0.5, 0.25, 4)]
    expected = [
        ("A", *values, name) for values in symbol_a_values for name in ("One", "Two")
    ]
    result_df = result.dataset.select(
        "symbol", "close", *indicators[:3], "security_name"
    )
    assert_rows(result_df, [*expected, ("0050", 9, None, None, 9, None)])

    assert (result.ingested, result.enriched) == ((4, 2), (7, 2))
    assert [row.close for row in result.preview.collect()] == [9, 2, 2, 4, 4]
    assert result.summary.collect() == [("0050", 1, 9, None), ("A", 6, 4, 0.125)]
    assert spark.sql("SELECT count(*) FROM prices_enriched").first()[0] == 7
    assert "enriched: 7 rows, 2 symbols" in caplog.text
    assert "|-- vol_20d: double" in caplog.text


def test_spark_job_count_is_bounded(spark, run):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counted")
    try:
        run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("counted")) <= 25


def test_reports_and_table_respect_cli_options(spark, run):
    result = run(
        "--ma-windows=5, 2,,5", "--vol-window=7", "--file-glob=0*", "--table=built"
    )
    assert result.preview.columns == [
        "symbol",
        "date",
        "close",
        "ma_5",
        "ma_2",
        "daily_volatility",
    ]
    assert_rows(
        spark.table("built").select("symbol", "vol_7d", "ma_2"), [("0050", None, 9)]
    )


def test_preserves_extra_columns_when_requested(run, tmp_path, either_limits):
    write_files(
        tmp_path, {"stocks/x.csv": f"{HEADER},Div. Paid\n2024-01-02,1,1,1,1,1,1,0.5\n"}
    )
    dataset = run("--file-glob=x.csv", "--keep-extra-columns").dataset
    assert_rows(dataset.select("symbol", "`Div. Paid`"), [("X", "0.5")])


def test_supports_paths_on_non_default_file_system(
    spark, tmp_path, configure, either_limits
):
    write_files(tmp_path, INPUTS)
    root = "viewfs://cluster/data"
    mount_conf = {"fs.viewfs.mounttable.cluster.link./data": tmp_path.as_uri()}
    configure(mount_conf | {"fs.viewfs.impl.disable.cache": "true"})
    result = build_dataset(
        spark, f"{root}/stocks", f"{root}/listings.csv", f"{root}/out"
    )
    assert result.summary.collect() == [("0050", 1, 9, None), ("A", 6, 4, 0.125)]
    assert (tmp_path / "out" / "symbol=0050").is_dir()


def test_rerun_overwrites_partial_output(run, tmp_path):
    expected = run().dataset.toArrow()
    write_files(
        tmp_path / "out", {"symbol=GONE/part.parquet": "torn", "_temporary/0/x": ""}
    )
    assert_same_rows(run().dataset, expected)


@pytest.mark.parametrize(
    "damage",
    [
        {"stocks/b.csv": f"{HEADER}\n2024-01-02,1,1,1,N/A,1,1\n"},
        {"listings.csv": "Symbol,Round Lot Size\nUNTRADED,many\n"},
        {name: HEADER for name in INPUTS if name.startswith("stocks")},
    ],
    ids=["malformed price", "malformed lot size", "no bars"],
)
def test_validation_failure_preserves_existing_output(run, tmp_path, damage):
    write_files(tmp_path, {"out/earlier.txt": "kept", **damage})
    with pytest.raises(InputError):
        run()
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["earlier.txt"]


def test_rejects_output_path_containing_an_input(run, tmp_path):
    with pytest.raises(InputError, match="would destroy"):
        run(f"--output-path={tmp_path}")


def test_cli_rejects_window_size_below_one(run, capsys):
    with pytest.raises(SystemExit):
        run("--vol-window=0")
    assert "at least 1" in capsys.readouterr().err
