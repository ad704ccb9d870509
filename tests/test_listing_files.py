"""Tests for reading listing files from disk. All listings are synthetic."""

import csv
import io
from itertools import product

import pytest

from pricebars.plans.salvage import load_listing_extracts
from pricebars.sources.listing_files import load_listings
from pricebars.validation import InputError
from tests.comparing import assert_rows
from tests.samples import EDGE_CASE_LISTING_FILES, write_files


def load(spark, directory, text, multi_line=False):
    path = write_files(directory, {"listings.csv": text}) + "/listings.csv"
    return load_listings(spark, path, multi_line)


def test_preserves_text_of_known_columns_and_omits_missing_columns(spark, tmp_path):
    text = (
        "\ufeffETF,Desk,Symbol,Round Lot Size,CQS Symbol,Security Name\r\n"
        'Y,1,abc ,100.0,abc," A, ""B"" \\ 電 "\r\n'
        ' ,2,,,"",#x\r\n'
    )
    listings = load(spark, tmp_path, text)
    assert listings.columns == [
        "symbol",
        "security_name",
        "is_etf",
        "round_lot_size",
        "cqs_symbol",
    ]
    expected = [
        ("ABC ", ' A, "B" \\ 電 ', "Y", 100, "abc"),
        (None, "#x", " ", None, None),
    ]
    assert_rows(listings, expected)


def test_quotes_in_dropped_column_do_not_shift_other_columns(spark, tmp_path):
    values = [
        "".join(chars) for size in range(3) for chars in product('A,"', repeat=size)
    ]
    rows = list(product(values, repeat=3))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
        [("Note", "Symbol", "ETF"), *rows]
    )
    expected = [(symbol or None, etf or None) for _, symbol, etf in rows]
    assert_rows(load(spark, tmp_path, buffer.getvalue()), expected)


def test_multi_line_mode_allows_newlines_in_quoted_fields(spark, tmp_path):
    listings = load(
        spark, tmp_path, 'Symbol,Security Name\nA,"two\nlines"\nB,6" pipe', True
    )
    assert_rows(listings, [("A", "two\nlines"), ("B", '6" pipe')])


@pytest.mark.parametrize("last", ["Three", '"Three'])
def test_unclosed_quote_does_not_silently_drop_rows(spark, tmp_path, last):
    text = f'Symbol,Security Name,ETF\nA,"Broken name,N\nB,Two,N\nC,{last},Y\n'
    assert_rows(load(spark, tmp_path, text).select("symbol"), [("A",), ("B",), ("C",)])
    with pytest.raises(InputError, match="quote that is not closed"):
        load(spark, tmp_path, text, multi_line=True)


@pytest.mark.parametrize("text", ["Symbol,ETF,etf\nA,Y,x", "symbol,Symbol,ETF\nx,A,Y"])
def test_header_matching_is_case_sensitive(spark, tmp_path, text):
    assert_rows(load(spark, tmp_path, text).select("symbol", "is_etf"), [("A", "Y")])


def test_reads_extracts_from_hidden_files(spark, tmp_path):
    files = {"_b.csv": "Symbol\nB", ".x/.c.csv": "Symbol\nC", "_empty": ""}
    listings = load_listing_extracts(
        spark, write_files(tmp_path / "raw", files), f"{tmp_path}/aside"
    )
    assert_rows(
        listings.select("file_path", "symbol"), [("_b.csv", "B"), (".x/.c.csv", "C")]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/aside"), [("_empty", 0, "empty")])


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "has no rows"),
        ("Ticker\n", "has no rows"),
        ("symbol\nA\n", "no column Symbol"),
        ("Symbol,Round Lot Size\nA,100\nB,many\n", "lot size 'many'"),
    ],
)
def test_rejects_invalid_listing_file(spark, tmp_path, text, message):
    with pytest.raises(InputError, match=message):
        load(spark, tmp_path, text)


def test_missing_listing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="absent.csv"):
        load_listings(spark, str(tmp_path / "absent.csv"))


def test_unions_extracts_with_different_schemas(spark, tmp_path, either_limits):
    input_dir = write_files(tmp_path / "raw", EDGE_CASE_LISTING_FILES)
    listings = load_listing_extracts(spark, input_dir, str(tmp_path / "aside"))
    columns = [
        "file_path",
        "symbol",
        "security_name",
        "market_category",
        "is_etf",
        "round_lot_size",
    ]
    expected = [
        ("meta/a.csv", "ABC ", ' A, "B" 電 ', None, "Y", None),
        ("meta/a.csv", None, None, None, "N", None),
        ("meta/b.csv", "X", None, " ", None, 100),
        ("meta/b.csv", "X", None, None, None, None),
        ("meta/b.csv", "SYMBOL", None, None, None, None),
    ]
    assert_rows(listings.select(*columns), expected)
    expected_quarantined = [
        ("meta/2020/no_key.csv", 1, "no_symbol"),
        ("meta/2020/header_only.csv", 0, "empty"),
        ("meta/2020/zero.csv", 0, "empty"),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "aside")), expected_quarantined)
