"""Read and validate price files: one CSV of daily bars per ticker, named after the ticker."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    count,
    get,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    upper,
    when,
)

from pricebars.functions import csv_text, parsing
from pricebars.operators.reports import Counts, log_counts
from pricebars.schema import BAR_COLUMNS, PRICE_COLUMNS, PRICE_HEADERS
from pricebars.sources.csv_files import (
    CsvFiles,
    CsvFolder,
    CsvTexts,
    CsvLayout,
    count_header_matches,
)
from pricebars.sources.scratch import materialize
from pricebars.sources.text_files import FileNameFilter
from pricebars.validation import InputError

PRICE_FILE_FILTER = FileNameFilter("*.[cC][sS][vV]", skip_prefixes=("_", "."))
MAX_REPORTED_FINDINGS = 20


def _has_each_column_once(header: Column) -> Column:
    return reduce(
        and_,
        (
            count_header_matches(header, aliases) == 1
            for aliases in PRICE_HEADERS.values()
        ),
    )


PRICE_LAYOUT = CsvLayout(PRICE_HEADERS, _has_each_column_once)


@dataclass(frozen=True)
class LoadedPrices:
    """Validated bars, their counts, and the maximum number of bars per symbol.

    ``bar_id`` increases by file path, then by position within the file.
    """

    bars: DataFrame
    counts: Counts
    longest: int


def price_folder(
    spark: SparkSession,
    path: str,
    name_glob: str | None = None,
    recursive: bool = False,
) -> CsvFolder:
    """List the ``.csv`` files (case-insensitive) in ``path``, raising if there are none.

    ``name_glob`` overrides the default pattern; it is case-sensitive and may match no files.
    Files whose base name starts with a dot or an underscore are always skipped.
    """
    name_filter = (
        PRICE_FILE_FILTER._replace(glob=name_glob) if name_glob else PRICE_FILE_FILTER
    )
    folder = CsvFolder(spark, path, name_filter, recursive)
    if name_glob is None and folder.count == 0:
        raise InputError(f"no CSV file in {path}")
    return folder


def price_texts(files: DataFrame) -> CsvTexts:
    """Filter rows of ``file_path`` and ``file_text`` to non-hidden ``.csv`` files."""
    is_price_file = col("file_path").rlike(r"(^|/)[^/_.][^/]*\.[cC][sS][vV]\z")
    return CsvTexts(
        files.filter(is_price_file), files.sparkSession.sparkContext.defaultParallelism
    )


def symbol_from_path(file_path: Column) -> Column:
    """Derive the symbol from the upper-cased file stem: ``brk.b.csv`` becomes ``BRK.B``."""
    return upper(regexp_replace(substring_index(file_path, "/", -1), r"\.[^.]*\z", ""))


def build_manifest(folder: CsvFolder) -> DataFrame:
    """Return ``file_path``, ``symbol`` and ``size_bytes`` for each file that would be loaded."""
    symbol = symbol_from_path(col("file_path")).alias("symbol")
    return folder.files.select("file_path", symbol, "size_bytes")


def build_header_report(files: CsvFiles) -> DataFrame:
    """Report each file's missing or duplicate required columns, and any extra columns."""
    header = col("header")
    known_headers = lit(
        [alias for aliases in PRICE_HEADERS.values() for alias in aliases]
    )
    match_counts = files.headers().select(
        "file_path",
        sort_array(array_except(header, known_headers)).alias("extra_columns"),
        *(
            count_header_matches(header, aliases).alias(name)
            for name, aliases in PRICE_HEADERS.items()
        ),
    )
    missing = concat_ws(",", *(when(col(name) == 0, name) for name in BAR_COLUMNS))
    duplicated = concat_ws(",", *(when(col(name) > 1, name) for name in BAR_COLUMNS))
    return match_counts.select(
        "file_path",
        missing.alias("missing_columns"),
        duplicated.alias("doubled_columns"),
        ((missing == "") & (duplicated == "")).alias("passed"),
        "extra_columns",
    )


def read_fields(files: CsvFiles, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Read ``file_path``, ``line`` and the bar columns as strings from files with a valid header.

    Values are unquoted and trimmed, and empty strings become null. ``is_plain`` flags the common
    case of a purely numeric line, which skips unquoting and trimming. Values of ``extra_columns``
    are returned in the ``extra`` array.
    """
    extras = {f"extra_{index}": (name,) for index, name in enumerate(extra_columns)}
    layout = replace(PRICE_LAYOUT, spellings={**PRICE_HEADERS, **extras})
    line = col("line")
    records = files.records(layout).withColumn("is_plain", line.rlike(r"^[0-9.,-]*+$"))
    cleaned = csv_text.split_fields(line, strip=True)
    df = layout.bind(
        records, when(col("is_plain"), split(line, ",")).otherwise(cleaned)
    )
    return df.withColumn("extra", array(*extras)).drop(*extras) if extras else df


def parse_bars(raw_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse the output of ``read_fields`` into typed columns and add ``symbol``.

    Malformed values become null. Only the affected rows retain ``line`` and get a ``malformed``
    map from column name to raw value. With ``lenient``, volume accepts any number rather than only
    integers.
    """
    parsers = {
        "date": parsing.parse_date,
        **dict.fromkeys(
            PRICE_COLUMNS, partial(parsing.parse_number, no_letters=col("is_plain"))
        ),
        "volume": parsing.parse_whole_part if lenient else parsing.parse_integer,
    }
    raw_cols = {name: f"{name}_text" for name in parsers}
    parsed_df = raw_df.withColumnsRenamed(raw_cols).withColumns(
        {name: parse(col(raw_cols[name])) for name, parse in parsers.items()}
    )
    malformed_values = [
        when(col(name).isNull(), col(raw_col)) for name, raw_col in raw_cols.items()
    ]
    is_malformed = reduce(or_, (value.isNotNull() for value in malformed_values))
    by_column = map_from_arrays(lit(list(parsers)), array(*malformed_values))
    malformed = map_filter(by_column, lambda name, value: value.isNotNull())
    return parsed_df.withColumns(
        {
            "symbol": symbol_from_path(col("file_path")),
            "line": when(is_malformed, col("line")),
            "malformed": when(is_malformed, malformed),
        }
    ).drop("is_plain", *raw_cols.values())


def summarize_malformed_values(parsed_df: DataFrame) -> DataFrame:
    """Count malformed values in ``parse_bars`` output per file and column, with an example."""
    return (
        parsed_df.select("file_path", inline(map_entries("malformed")))
        .groupBy("file_path", col("key").alias("column_name"))
        .agg(count("*").alias("bad_values"), F.min("value").alias("example"))
    )


def load_prices(
    spark: SparkSession,
    path: str,
    name_glob: str | None = None,
    keep_extra_columns: bool = False,
) -> LoadedPrices:
    """Load the price files directly under ``path``, raising ``InputError`` if validation fails.

    The CSV text is parsed once and materialized, so validation completes before this returns and
    downstream steps read Parquet. Extra columns must match across all files; they are dropped
    unless ``keep_extra_columns`` is set, which keeps them as strings.
    """
    folder = price_folder(spark, path, name_glob)
    extra_columns = _check_headers(folder)
    retained_columns = [
        name
        for name in extra_columns
        if keep_extra_columns and _is_unreserved_name(name)
    ]
    parsed_df = materialize(parse_bars(read_fields(folder, retained_columns)), "bars")
    symbol_counts = parsed_df.groupBy("symbol").agg(
        count("*").alias("n"), count("line").alias("bad")
    )
    totals = symbol_counts.agg(F.sum("n"), count("*"), F.max("n"), F.sum("bad")).first()
    num_rows, num_symbols, max_symbol_rows, num_malformed = (
        total or 0 for total in totals
    )
    if num_malformed:
        findings = summarize_malformed_values(parsed_df.filter(col("line").isNotNull()))
        raise _build_input_error(
            f"malformed values in {path}",
            findings.orderBy("file_path", "column_name"),
            lambda row: f"{row.file_path} has {row.column_name} {row.example!r}",
        )

    extras = [
        get("extra", index).alias(name) for index, name in enumerate(retained_columns)
    ]
    bars = parsed_df.select(
        col("line_id").alias("bar_id"), "symbol", *BAR_COLUMNS, *extras
    )
    return LoadedPrices(
        bars, log_counts("ingested", Counts(num_rows, num_symbols)), max_symbol_rows
    )


def _is_unreserved_name(name: str) -> bool:
    return name.lower() not in ("", "bar_id", "symbol", *BAR_COLUMNS)


def _check_headers(folder: CsvFolder) -> list[str]:
    """Return the extra columns shared by all files, raising on invalid or inconsistent headers."""
    report = build_header_report(folder)
    variants = report.groupBy("passed", "extra_columns").agg(
        F.min("file_path").alias("file_path")
    )
    sample = variants.orderBy("passed").take(2)
    if sample and not sample[0].passed:
        raise _build_input_error(
            f"bad headers in {folder.path}",
            report.filter(~col("passed")).orderBy("file_path"),
            "{0.file_path} (missing: [{0.missing_columns}], doubled: [{0.doubled_columns}])".format,
        )
    if len(sample) > 1:
        raise _build_input_error(
            f"files in {folder.path} differ in their extra columns",
            variants.orderBy("file_path"),
            lambda row: f"{row.file_path} has {row.extra_columns}",
        )
    return sample[0].extra_columns if sample else []


def _build_input_error(
    reason: str, findings: DataFrame, format_row: Callable[[Row], str]
) -> InputError:
    """Build an ``InputError`` listing the first ``findings`` and their total count."""
    messages = [format_row(row) for row in findings.take(MAX_REPORTED_FINDINGS)]
    return InputError(
        f"{reason} ({len(messages)} of {findings.count()} named): {'; '.join(messages)}"
    )
