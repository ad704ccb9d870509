"""Readers for the main listing CSV and for directories of smaller listing extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, concat, count, lit, when

from pricebars.functions.csv_text import first_line, split_fields
from pricebars.functions.parsing import parse_number
from pricebars.operators.listings import conform_listings
from pricebars.schema import LISTING_HEADERS
from pricebars.sources import filesystem
from pricebars.sources.csv_files import CsvFiles, CsvLayout
from pricebars.validation import InputError, require_rows

KEY_HEADER = LISTING_HEADERS["symbol"]


def _has_key_column(header: Column) -> Column:
    return array_contains(header, KEY_HEADER)


EXTRACT_LAYOUT = CsvLayout(
    {name: (header,) for name, header in LISTING_HEADERS.items()}, _has_key_column
)
_PERMISSIVE_LAYOUT = CsvLayout({"symbol": (KEY_HEADER,)}, lambda header: lit(True))

# Matches an entire file in which every field that starts with a quote ends with its closing quote.
_VALID_QUOTING_PATTERN = (
    r'\A\uFEFF?+(?:(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)[,\r\n])*+\z'
)


def scan_listings(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the known listing columns as strings. Whitespace is preserved; empty fields are null.

    Columns are matched by exact header name, and missing ones are omitted. Each line is one record,
    so an unbalanced quote corrupts only that record. With ``multi_line``, quoted fields may span
    lines; the file is then read by a single task, and invalid quoting raises ``InputError``.
    """
    if not filesystem.exists(spark, path):
        raise InputError(f"no such listing file: {path}")
    escaped_path = filesystem.escape_glob(path)
    line = first_line(col("value"))
    if multi_line:
        has_valid_quoting = concat("value", lit("\n")).rlike(_VALID_QUOTING_PATTERN)
        if (
            not spark.read.text(escaped_path, wholetext=True)
            .filter(~has_valid_quoting)
            .isEmpty()
        ):
            raise InputError(
                f"listing file {path} has a quote that is not closed properly"
            )
    header_row = (
        spark.read.text(escaped_path)
        .filter(line != "")
        .select(split_fields(line))
        .first()
    )
    header = header_row[0] if header_row else [""]

    # Disable column pruning: skipping a quoted field can break quote tracking and shift later fields.
    reader = spark.read.option("columnPruning", False)
    # Map columns by position, since Spark would rename headers that differ only in case.
    schema = ", ".join(f"_{position} string" for position in range(len(header)))
    raw_df = reader.csv(
        escaped_path, schema, header=True, escape='"', multiLine=multi_line
    )
    positions = {
        name: header.index(alias)
        for name, alias in LISTING_HEADERS.items()
        if alias in header
    }
    return raw_df.select(
        *(raw_df[position].alias(name) for name, position in positions.items())
    )


def load_listings(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read and conform the listing CSV.

    Raises ``InputError`` if it has no rows, no ``Symbol`` column, or a non-numeric lot size.
    """
    listings = scan_listings(spark, path, multi_line)
    require_rows(listings, f"listing file {path}")
    if "symbol" not in listings.columns:
        raise InputError(f"listing file {path} has no column {KEY_HEADER}")
    if "round_lot_size" in listings.columns:
        lot_size = col("round_lot_size")
        invalid_row = listings.filter(
            lot_size.isNotNull() & parse_number(lot_size).isNull()
        ).first()
        if invalid_row:
            raise InputError(
                f"listing file {path} has the lot size {invalid_row.round_lot_size!r}"
            )
    return conform_listings(listings)


def build_extract_report(files: CsvFiles) -> DataFrame:
    """Report each extract's ``data_rows`` count and ``verdict`` (empty, no_symbol or ok)."""
    counts = (
        files.records(_PERMISSIVE_LAYOUT)
        .groupBy("file_path")
        .agg(count("*").alias("data_rows"))
    )
    verdict = (
        when(col("data_rows") == 0, "empty")
        .when(~_has_key_column(col("header")), "no_symbol")
        .otherwise("ok")
    )
    file_stats = (
        files.headers().join(counts, "file_path", "left").fillna(0, ["data_rows"])
    )
    return file_stats.select("file_path", "data_rows", verdict.alias("verdict"))


def read_extracts(files: CsvFiles) -> DataFrame:
    """Read and conform all extracts that have the key column. Missing columns are null."""
    listings = EXTRACT_LAYOUT.bind(
        files.records(EXTRACT_LAYOUT), split_fields(col("line"))
    )
    return conform_listings(listings, keep=("file_path",))
