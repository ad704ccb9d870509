"""Tests for reading price files from disk. All files, including corrupt ones, are synthetic."""

import datetime
import gzip

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from pricebars import settings
from pricebars.functions import parsing
from pricebars.operators.daily import get_daily_bars
from pricebars.plans.salvage import load_prices_leniently
from pricebars.sources.price_files import (
    build_header_report,
    load_prices,
    build_manifest,
    price_folder,
    read_fields,
)
from pricebars.validation import InputError
from tests.comparing import assert_rows, assert_same_rows
from tests.samples import EDGE_CASE_PRICE_FILES, HEADER, INF, NAN, write_files

VALID_LINE = "2024-01-02,1,2,0.5,1.5,1.4,10"
VALID_CSV = f"{HEADER}\n{VALID_LINE}\n"
JAN_2 = datetime.date(2024, 1, 2)
JAN_3 = datetime.date(2024, 1, 3)


@pytest.fixture
def downloads(tmp_path):
    return write_files(tmp_path / "raw [2024] {a} é%20", EDGE_CASE_PRICE_FILES)


def test_columns_are_mapped_from_each_file_header(spark, downloads, either_limits):
    loaded = load_prices(spark, f"{downloads}/stocks")
    expected = [
        ("AAA", JAN_3, 1, 2, 0.5, 1.5, 1.4, 10),
        ("AAA", JAN_2, 1, 2, 0.5, 0, 1.4, 11),
        ("AAA", JAN_3, 1, 2, 0.5, 1.25, 1.4, 10),
        ("0050", JAN_2, 2, 3, 4, 5, 6, 7),
        ("0050", *[None] * 7),
        ("B.B", JAN_2, 1, 2, None, NAN, 100, 5_000_000_000),
        ("B.B", JAN_3, 1, *[None] * 5),
        *[("P#Q+R %41=É", JAN_2, 1, 1, 1, 3, 1, 1)] * 60,
    ]
    assert_rows(loaded.bars.drop("bar_id"), expected)
    assert loaded.counts == (len(expected), 4)


def test_large_file_is_split_across_tasks(spark, tmp_path, configure):
    configure(
        {
            settings.WHOLE_FILE_BYTES.key: 1_000,
            "spark.sql.files.maxPartitionBytes": 10_000,
        }
    )
    header = "Volume,Date,Open,High,Low,Close,Adj Close"
    lines = [f"{volume},2024-01-02,1,1,1,1,1" for volume in range(3_000)]
    files = {"big.csv": "\n".join(["", header, *lines, header]), "small.csv": VALID_CSV}
    fields_df = read_fields(price_folder(spark, write_files(tmp_path, files)))
    assert_rows(
        fields_df.select("volume"), [(str(n),) for n in [*range(3_000), "Volume", 10]]
    )
    assert fields_df.select(spark_partition_id()).distinct().count() > 5


def test_rows_and_order_are_independent_of_split_size(spark, tmp_path, configure):
    def make_csv(*closes):
        return "\r\n".join(
            [HEADER, *(f"2024-01-02,1,1,1,{close},1,1" for close in closes)]
        )

    folder = write_files(
        tmp_path, {"A.csv": make_csv(*[7] * 40), "a.csv": make_csv(*[6] * 9, 5)}
    )
    results = []
    for limit in (1 << 20, 500, 67):
        configure({settings.WHOLE_FILE_BYTES.key: limit})
        results.append(load_prices(spark, folder).bars)
        assert_same_rows(results[-1], results[0])
    assert_rows(get_daily_bars(results[-1]), [("A", JAN_2, 5.0)])


def test_bom_is_stripped_only_at_start_of_file(spark, tmp_path, either_limits):
    files = {
        "late.csv": f"\n\ufeff\n{VALID_CSV}",
        "first.csv": f"\ufeff\n{' ' * 9_000}\n{VALID_CSV}",
    }
    fields_df = read_fields(price_folder(spark, write_files(tmp_path, files)))
    assert_rows(fields_df.select("file_path", "close"), [("first.csv", "1.5")])


def test_recursive_listing_includes_hidden_and_nested_folders(spark, tmp_path):
    expected_paths = [
        "A.csv",
        "a/A.csv",
        "_late/B.csv",
        ".x/C.csv",
        "1/_2/3/.4/5.csv/D.csv",
    ]
    write_files(
        tmp_path,
        dict.fromkeys([*expected_paths, "_late/_E.csv", "1/_2/3/.F.csv"], VALID_CSV),
    )
    report = build_header_report(price_folder(spark, str(tmp_path), recursive=True))
    assert_rows(
        report.select("file_path", "passed"), [(name, True) for name in expected_paths]
    )


@pytest.mark.parametrize("text", ["no header", VALID_CSV.replace("1.5", "null")])
def test_error_reports_total_violation_count(spark, tmp_path, text):
    with pytest.raises(InputError, match="20 of 23 named"):
        load_prices(spark, write_files(tmp_path, {f"{n}.csv": text for n in range(23)}))


def test_manifest_includes_empty_files_and_skips_hidden_or_nested_files(
    spark, tmp_path
):
    files = {
        "x.y.CSV": "\ufeffé",
        "p#q+r.csv": "",
        "_a.csv": "",
        "k=1/n.csv": "",
        "b.csv.bak": "",
    }
    folder = price_folder(spark, f"file://{write_files(tmp_path, files)}/")
    assert_rows(
        build_manifest(folder), [("x.y.CSV", "X.Y", 5), ("p#q+r.csv", "P#Q+R", 0)]
    )


def test_header_report_lists_every_invalid_file(spark, downloads, either_limits):
    report = build_header_report(
        price_folder(spark, f"{downloads}/inbox", recursive=True)
    )
    all_columns = "date,open,high,low,close,adj_close,volume"
    expected = [
        ("1/ZERO.csv", all_columns, "", False),
        ("1/BLANK.csv", all_columns, "", False),
        ("1/CAPS.csv", "date", "", False),
        ("2/TWICE.csv", "", "open,adj_close", False),
        ("2/aaa.csv", "", "", True),
    ]
    assert_rows(report.drop("extra_columns"), expected)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (VALID_CSV.replace(",Volume", ""), r"bad.csv \(missing: \[volume\]"),
        (
            VALID_CSV.replace("Volume", "Volume,Adj_Close"),
            r"bad.csv .*doubled: \[adj_close\]",
        ),
        ("", r"bad.csv \(missing: \[date,open"),
        (VALID_CSV.replace("Volume", "Volume,Note"), "differ in their extra columns"),
        (VALID_CSV.replace("1.5", "null"), "bad.csv has close 'null'"),
        (VALID_CSV.replace("2024-01-02", "01/02/2024"), "bad.csv has date"),
        (VALID_CSV.replace(",10", ",100.0"), "bad.csv has volume '100.0'"),
    ],
)
def test_strict_load_raises_on_invalid_file(spark, tmp_path, text, message):
    with pytest.raises(InputError, match=message):
        load_prices(
            spark, write_files(tmp_path, {"good.csv": VALID_CSV, "bad.csv": text})
        )


@pytest.mark.parametrize("name", ["absent", "no_csv", "no_csv/notes.txt"])
def test_error_includes_path_when_no_price_files_are_found(spark, tmp_path, name):
    write_files(
        tmp_path, {"no_csv/notes.txt": VALID_CSV, "no_csv/old/a.csv": VALID_CSV}
    )
    with pytest.raises(InputError, match=name):
        load_prices(spark, str(tmp_path / name))


def test_extra_columns_are_dropped_unless_requested(spark, tmp_path):
    files = {
        "a.csv": f'{HEADER},No.te,symbol\n{VALID_LINE},"x, ""y""",other\n',
        "b.csv": f"symbol,No.te,{HEADER}\nother,z,{VALID_LINE}\n",
    }
    folder = write_files(tmp_path, files)
    assert "No.te" not in load_prices(spark, folder).bars.columns
    bars_with_extras = load_prices(spark, folder, keep_extra_columns=True).bars
    assert_rows(
        bars_with_extras.select("symbol", "`No.te`"), [("A", 'x, "y"'), ("B", "z")]
    )


@pytest.mark.parametrize(
    ("glob", "symbols"),
    [
        ("[A-M]*.csv", "A"),
        ("*.txt", "C"),
        ("*.gz", "E"),
        ("none*", ""),
        ("[^b].{csv,txt}", "AC"),
    ],
)
def test_reads_only_files_matching_glob(spark, tmp_path, glob, symbols):
    files = {
        "A.csv": VALID_CSV,
        "b.csv": "broken",
        "C.txt": VALID_CSV,
        "D.CSV": "broken",
        "_F=.txt": "",
    }
    (tmp_path / "e.gz").write_bytes(gzip.compress(VALID_CSV.encode()))
    bars = load_prices(spark, write_files(tmp_path, files), glob).bars
    assert_rows(bars.select("symbol"), [(symbol,) for symbol in symbols])


def test_lenient_load_keeps_malformed_rows_and_writes_quarantine(
    spark, downloads, tmp_path, either_limits
):
    bars = load_prices_leniently(spark, f"{downloads}/inbox", str(tmp_path / "aside"))
    expected = [
        (None, None, None, None, -INF, None, 100),
        (None,) * 7,
        (None, 1, 1, 1, 1, 1, None),
        (None, 0.5, 5, None, 1, 1, -1000),
    ]
    assert_rows(bars, [("2/aaa.csv", "AAA", *row) for row in expected])

    files_df, lines_df = (
        spark.read.parquet(str(tmp_path / "aside" / x)) for x in ("files", "lines")
    )
    assert (files_df.count(), lines_df.count()) == (4, 4)
    quarantined_row = lines_df.filter(col("line").startswith("x")).first()
    assert quarantined_row.malformed == {"date": "2024", "low": "12d"}


PARSED_VALUES = {
    parsing.parse_date: {
        "2024-1-2": JAN_2,
        "2024-01-02T23:59:00Z": JAN_2,
        "2024-01-02 09:30:00.125-05:00": JAN_2,
        "2024-01-02 4:00 PM EST": JAN_2,
        **dict.fromkeys(["2024-01-02 N/A", "2024-01-03Total", "2024-01-04 99:99"]),
        "2024-01-02 09:30x": None,
        **dict.fromkeys(
            ["2024", "2024-01", "2023-02-29", "24-01-02", "2024-01-02x", "0000-1-1"]
        ),
    },
    parsing.parse_number: {
        "-1.5e2": -150.0,
        "Infinity": INF,
        "nan": NAN,
        **dict.fromkeys(["1f", "0x1p3", "1,5", "1_000", "-", "."]),
    },
    parsing.parse_integer: {
        "+7": 7,
        **dict.fromkeys(["7.", "100.0", "1e3", str(1 << 63)]),
    },
    parsing.parse_whole_part: {
        "-2.9": -2,
        "0." + "9" * 30: 0,
        "1.5e3": 1500,
        "9223372036854775807.5": (1 << 63) - 1,
        **dict.fromkeys(["1e19", "NaN", "Infinity", "1,000"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSED_VALUES, ids=lambda parse: parse.__name__)
def test_value_parsing(spark, configure, parse, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    text_df = spark.range(1).select(
        explode(lit(list(PARSED_VALUES[parse]))).alias("text")
    )
    assert_rows(
        text_df.withColumn("value", parse(col("text"))),
        list(PARSED_VALUES[parse].items()),
    )
