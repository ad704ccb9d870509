"""Queries on raw price files that are archived as rows of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricebars.functions.parsing import TIME_SUFFIX
from pricebars.schema import BAR_COLUMNS
from pricebars.sources import price_files
from pricebars.sources.csv_files import CsvTexts
from pricebars.sources.tables import read_table


def _read_archived_price_files(spark: SparkSession, data_dir: str) -> CsvTexts:
    return price_files.price_texts(read_table(spark, data_dir, "price_files"))


def csv_lines_sql(files_table: str) -> str:
    """Build SQL for each non-blank line's ``file_path``, ``line_number`` and unquoted ``fields``."""
    return rf"""
SELECT file_path, line_number,
       [CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
      FROM (SELECT file_path, [x FOR x IN regexp_split_to_array(
                ltrim(file_text, chr(65279)), '\r\n|\r|\n') IF regexp_matches(x, '\S')] AS lines
            FROM {files_table}))"""


PRICE_FILES_SQL = r"""
SELECT *, upper(regexp_extract(file_path, '([^/]*)\.[^./]*$', 1)) AS symbol FROM price_files
WHERE regexp_matches(lower(file_path), '(^|/)[^/_.][^/]*\.csv$')"""

HEADER_NAMES_SQL = f"""
SELECT file_path, symbol, [
    CASE WHEN x IN ('Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Adj_Close', 'Volume')
         THEN replace(lower(x), ' ', '_') ELSE x END FOR x IN coalesce(fields, [])] AS names
FROM ({PRICE_FILES_SQL}) LEFT JOIN (
    SELECT * FROM ({csv_lines_sql("price_files")}) WHERE line_number = 1) USING (file_path)"""

HEADER_REPORT_SQL = f"""
SELECT file_path, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(doubled, ','), '') AS doubled_columns,
       len(missing) + len(doubled) = 0 AS passed
FROM (SELECT file_path, [x FOR x IN {list(BAR_COLUMNS)} IF NOT list_contains(names, x)] AS missing,
             [x FOR x IN {list(BAR_COLUMNS)} IF len([y FOR y IN names IF y = x]) > 1] AS doubled
      FROM ({HEADER_NAMES_SQL}))"""


def file_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the symbol from each price file's path."""
    symbol = price_files.symbol_from_path(col("file_path")).alias("symbol")
    return _read_archived_price_files(spark, data_dir).files.select("file_path", symbol)


FILE_SYMBOLS_SQL = f"SELECT file_path, symbol FROM ({PRICE_FILES_SQL})"


def price_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's fields as strings, with headers mapped to the standard column names."""
    fields = price_files.read_fields(_read_archived_price_files(spark, data_dir))
    return fields.select("file_path", *BAR_COLUMNS)


NUMBERED_FIELDS_SQL = f"""
SELECT file_path, line_number, {", ".join(
    f"nullif(trim(fields[list_position(names, '{name}')]), '') AS {name}" for name in BAR_COLUMNS
)}
FROM ({csv_lines_sql("price_files")}) JOIN ({HEADER_NAMES_SQL}) USING (file_path)
WHERE line_number > 1 AND file_path IN (SELECT file_path FROM ({HEADER_REPORT_SQL}) WHERE passed)"""

PRICE_FIELDS_SQL = f"SELECT * EXCLUDE (line_number) FROM ({NUMBERED_FIELDS_SQL})"


def typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed bar, replacing malformed values with null."""
    fields = price_files.read_fields(_read_archived_price_files(spark, data_dir))
    return price_files.parse_bars(fields, lenient=True).select(
        "file_path", "symbol", *BAR_COLUMNS
    )


DATE_VALUE_SQL = rf"""
TRY_CAST(regexp_extract(date, '^(\d{{4}}-\d\d?-\d\d?)({TIME_SUFFIX})?$', 1) AS DATE)"""

NUMBERED_PRICES_SQL = f"""
SELECT file_path, line_number, symbol, {DATE_VALUE_SQL} AS date,
       TRY_CAST(COLUMNS('^(open|high|low|close|adj_close)$') AS DOUBLE),
       TRY_CAST(trunc(TRY_CAST(volume AS DECIMAL(38, 18))) AS BIGINT) AS volume
FROM ({NUMBERED_FIELDS_SQL}) JOIN ({FILE_SYMBOLS_SQL}) USING (file_path)"""

TYPED_PRICES_SQL = f"SELECT * EXCLUDE (line_number) FROM ({NUMBERED_PRICES_SQL})"


def malformed_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed values that would fail a strict load, by file and column."""
    fields = price_files.read_fields(_read_archived_price_files(spark, data_dir))
    return price_files.summarize_malformed_values(price_files.parse_bars(fields))


MALFORMED_VALUE_REPORT_SQL = rf"""
SELECT file_path, column_name, count(*) AS bad_values, min(text) AS example
FROM (SELECT *, text AS date FROM ({PRICE_FIELDS_SQL})
      UNPIVOT (text FOR column_name IN ({", ".join(BAR_COLUMNS)})))
WHERE CASE column_name
    WHEN 'date' THEN {DATE_VALUE_SQL} IS NULL
    WHEN 'volume' THEN TRY_CAST(regexp_extract(text, '^[+-]?\d+$') AS BIGINT) IS NULL
    ELSE TRY_CAST(text AS DOUBLE) IS NULL END
GROUP BY file_path, column_name"""
