"""Read multiple CSV files in a single scan, resolving columns from each file's own header.

Spark's CSV source maps columns by position across all files in a scan, so a file with reordered
columns would silently swap values, and one scan per file does not scale. Instead, each line
carries the positions of the requested columns in its file's header.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    get,
    shiftleft,
    size,
    transform,
    when,
)

from pricebars.functions import csv_text
from pricebars.operators.series import Series, with_rank
from pricebars.sources import text_files
from pricebars.sources.scratch import materialize
from pricebars.sources.text_files import FileNameFilter

_MAX_SLICE_LENGTH = 1 << 30


@dataclass(frozen=True)
class CsvLayout:
    """Header aliases for each requested column, and a predicate that validates the header."""

    spellings: Mapping[str, Sequence[str]]
    accepts: Callable[[Column], Column]

    def positions(self, header: Column) -> Column:
        """Return each column's index in ``header`` (-1 if missing), or null for an invalid header."""
        indices = [
            array_position(transform(header, _is_one_of(aliases)), True).cast("int") - 1
            for aliases in self.spellings.values()
        ]
        return when(self.accepts(header), array(*indices))

    def bind(self, records: DataFrame, fields: Column) -> DataFrame:
        """Extract each column from a record's ``fields``. Empty or missing values become null."""
        columns = {
            name: csv_text.empty_as_null(get("fields", get("positions", index)))
            for index, name in enumerate(self.spellings)
        }
        return (
            records.withColumn("fields", fields)
            .withColumns(columns)
            .drop("fields", "positions")
        )


class CsvFiles(Protocol):
    """A set of CSV files with one record per line. The header is the first non-blank line."""

    def headers(self) -> DataFrame:
        """Return ``file_path`` and ``header`` (an array of column names) for each file."""

    def records(self, layout: CsvLayout) -> DataFrame:
        """Return ``file_path``, ``line`` and ``positions`` for each line after a valid header."""


@dataclass(frozen=True)
class CsvTexts:
    """CSV files stored as rows of ``file_path`` and ``file_text``.

    A table of compressed text can hold a lot of data in few partitions. If it has fewer than
    ``min_tasks`` partitions, the lines are repartitioned to that number before parsing.
    """

    files: DataFrame
    min_tasks: int = 0

    def headers(self) -> DataFrame:
        return self.files.select("file_path", self._header())

    def records(self, layout: CsvLayout) -> DataFrame:
        body = F.slice(csv_text.non_blank_lines(col("file_text")), 2, _MAX_SLICE_LENGTH)
        records = (
            self.files.select("file_path", "file_text", self._header())
            .withColumn("positions", layout.positions(col("header")))
            .withColumn("line", explode(when(col("positions").isNotNull(), body)))
            .select("file_path", "line", "positions")
        )
        if self.min_tasks and self.files.rdd.getNumPartitions() < self.min_tasks:
            return records.repartition(self.min_tasks)
        return records

    @staticmethod
    def _header() -> Column:
        return csv_text.split_fields(csv_text.first_line(col("file_text"))).alias(
            "header"
        )


class ListedCsv:
    """CSV files in storage, identified by a file listing from ``text_files.list_files``.

    The listing is materialized once and each header is read once from the start of its file. File
    bodies are read only when records are needed. Records also include a ``line_id`` that increases
    by file path, then by position within the file.
    """

    def __init__(self, files: DataFrame) -> None:
        observation = Observation()
        metrics = count("*").alias("count"), F.sum("size_bytes").alias("bytes")
        self.files = materialize(files.observe(observation, *metrics), "files")
        self.count = observation.get["count"]
        self._bytes = observation.get["bytes"] or 0

    def headers(self) -> DataFrame:
        return self._manifest.select("file_path", "header")

    def records(self, layout: CsvLayout) -> DataFrame:
        positions = layout.positions(col("header")).alias("positions")
        manifest = self._manifest.select(
            *self.files.columns, "body_start", "rank", positions
        )
        lines = text_files.read_lines(manifest.dropna(), self.count, self._bytes)
        line_id = shiftleft("rank", 63 - self.count.bit_length()) + col("offset")
        return lines.select("file_path", "line", "positions", line_id.alias("line_id"))

    @cached_property
    def _manifest(self) -> DataFrame:
        by_path = Series(("folder",), ("file_path",), longest=self.count)
        ranked = with_rank(self.files, by_path, "rank", "files").drop("files")
        header = csv_text.split_fields(col("first_line"))
        with_headers = text_files.with_first_line(ranked, self.count).withColumn(
            "header", header
        )
        return materialize(with_headers.drop("first_line"), "headers")


class CsvFolder(ListedCsv):
    """Files in the directory ``path`` that match ``name_filter``, with paths relative to it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name_filter: FileNameFilter = FileNameFilter(),
        recursive: bool = False,
    ) -> None:
        self.path = path
        super().__init__(text_files.list_folder(spark, path, name_filter, recursive))


def count_header_matches(header: Column, aliases: Sequence[str]) -> Column:
    """Count the columns in ``header`` that match any of ``aliases``."""
    return size(F.filter(header, _is_one_of(aliases)))


def _is_one_of(aliases: Sequence[str]) -> Callable[[Column], Column]:
    return lambda name: name.isin(*aliases)
