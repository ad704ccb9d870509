"""Cross-document line deduplication, using an LSM-style index of sorted runs of line hashes.

Documents are processed in batches. Each batch's hashes are sort-merge anti-joined against earlier
runs, and the unseen hashes are written as a new run. Runs are bucketed and sorted by hash, so each
batch is shuffled once and history is never reshuffled. When a level is full, its runs are
compacted into one run at the next level, which keeps the number of runs logarithmic.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are identified by
128-bit hashes. Everything here is Spark SQL; no Python runs on the executors.
"""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from pricebars.functions.names import column, sql_text
from pricebars.llm.rows import digest, pack_rows, row_digest, unpack_rows
from pricebars.operators.joins import lookup_join
from pricebars.sources import filesystem
from pricebars.sources.datasets import SUCCESS_MARKER_KEY
from pricebars.sources.scratch import materialize, temporary, working_folder

_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-[0-9a-f]+")
_RUN_SCHEMA = "hash binary, holder bigint"
_NULL_ID = -(1 << 63)


@dataclass(frozen=True)
class Run:
    """A sorted run of the line hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    buckets: int
    path: str

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


class LineIndex:
    """Index from each line's ``hash`` to the id of the first document containing it (``holder``).

    The index is persisted in ``folder`` and can be reopened. It supports one writer at a time. Runs
    are visible only once complete, and adding a batch is idempotent, so an interrupted job can be
    restarted. Superseded runs are ignored but not deleted. A level is compacted at ``fanout`` runs.
    The bucket count is fixed by the session's shuffle partitions when the first batch is added.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, not {fanout}")
        self._spark = spark
        self._folder = filesystem.qualify_path(spark, folder)
        self._fanout = fanout
        self._opened: dict[Run, DataFrame] = {}

    def runs(self) -> list[Run]:
        """Return the complete runs not superseded by compaction, oldest first."""
        complete_runs = []
        for name in filesystem.list_child_names(self._spark, self._folder):
            path = filesystem.join(self._folder, name)
            match = _RUN_NAME.fullmatch(name)
            if match and filesystem.exists(
                self._spark, filesystem.join(path, "_SUCCESS")
            ):
                complete_runs.append(Run(*map(int, match.groups()), path))
        active_runs: list[Run] = []
        for run in sorted(complete_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame) -> None:
        """Index a batch's unseen lines, assigning each to the largest document id containing it."""
        runs = self.runs()
        batch_id = runs[-1].last + 1 if runs else 0
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = runs[0].buckets if runs else shuffle_partitions
        new_lines = lines.groupBy("hash").agg(F.max("holder").alias("holder"))
        new_lines = new_lines.repartition(buckets, "hash")
        for run in runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "hash", "left_anti"
            )
        runs.append(self._write(new_lines, batch_id, batch_id, buckets))

        while (
            len(runs) >= self._fanout
            and runs[-self._fanout].batches == runs[-1].batches
        ):
            level = runs[-self._fanout :]
            merged = self._union(level).repartition(buckets, "hash")
            runs[-self._fanout :] = [
                self._write(merged, level[0].first, batch_id, buckets)
            ]

    def first_holders(self, lines: DataFrame | None = None) -> DataFrame:
        """Return all entries, or those for already indexed ``lines``, without shuffling runs."""
        if lines is None:
            return self._union(self.runs())
        runs = self.runs()
        lookup_keys = (
            lines.select("hash")
            .distinct()
            .repartition(runs[0].buckets, "hash")
            .hint("merge")
        )
        matches = (
            self._read(run).join(lookup_keys, "hash", "left_semi") for run in runs
        )
        return reduce(DataFrame.union, matches)

    def _union(self, runs: list[Run]) -> DataFrame:
        paths = (filesystem.escape_glob(run.path) for run in runs)
        return self._spark.read.schema(_RUN_SCHEMA).parquet(*paths)

    def _write(
        self, rows: DataFrame, first_batch: int, last_batch: int, buckets: int
    ) -> Run:
        name = (
            f"batches-{first_batch}-{last_batch}-buckets-{buckets}-{uuid.uuid4().hex}"
        )
        run = Run(first_batch, last_batch, buckets, filesystem.join(self._folder, name))
        writer = rows.write.bucketBy(buckets, "hash").sortBy("hash")
        writer = writer.option(SUCCESS_MARKER_KEY, True)
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=run.path)
        return run

    def _read(self, run: Run) -> DataFrame:
        if run not in self._opened:
            with self._table_name() as table:
                self._spark.sql(
                    f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash) "
                    f"SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {sql_text(run.path)}"
                )
                self._opened[run] = self._spark.table(table)
        return self._opened[run]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Files survive the drop."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_common_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    A line whose key has at least ``min_length`` characters and occurs in at least ``min_documents``
    documents is removed from all but the one with the largest id. The corpus is indexed in
    ``batches`` batches by descending id; the batch count does not affect the result.

    All rows and columns are preserved, but columns with the same name as an output are overwritten.
    Null or empty text counts as one empty line and is left unchanged. Rows with the same id count
    as one document, as do all rows with a null id, which sorts lowest.
    """
    if min_documents < 2 or batches < 1:
        raise ValueError("min_documents must be at least 2, and batches at least 1")
    spark = docs.sparkSession
    rows = _pack_with_row_digest(docs, doc_id, text)
    with (
        temporary(_hash_lines(rows, min_length), "line-hashes") as lines,
        working_folder(spark, "line-runs") as folder,
    ):
        index = LineIndex(spark, folder)
        for batch in _split_by_descending_id(lines, batches):
            index.add(batch)
        duplicates = _find_duplicate_lines(lines, index.first_holders())

    other_doc_counts = duplicates.groupBy("hash").agg(
        count_distinct("holder").alias("count")
    )
    common_hashes = other_doc_counts.filter(col("count") >= min_documents - 1).select(
        "hash"
    )
    lines_to_drop = lookup_join(
        duplicates, materialize(common_hashes, "common-lines"), ["hash"], "left_semi"
    )
    return _remove_lines(rows, lines_to_drop, text)


def drop_seen_lines(
    batch: DataFrame,
    index: LineIndex,
    *,
    min_length: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a batch to a persistent ``index`` and remove lines first seen in other documents.

    Earlier batches take precedence, then the largest id within a batch. Otherwise equivalent to
    ``drop_common_lines`` with ``min_documents=2``.
    """
    rows = _pack_with_row_digest(batch, doc_id, text)
    with temporary(_hash_lines(rows, min_length), "line-hashes") as lines:
        index.add(lines)
        return _remove_lines(
            rows, _find_duplicate_lines(lines, index.first_holders(lines)), text
        )


def line_key(line: Column) -> Column:
    """Return a line's deduplication key by trimming ASCII whitespace and lowercasing A-Z."""
    stripped = btrim(line, lit(string.whitespace))
    # ASCII fast path: lower() gives the same result as translate() and is much faster.
    return when(octet_length(line) == length(line), lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


def _pack_with_row_digest(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return pack_rows(
        docs,
        identity=row_digest(column(text), column(doc_id)),
        holder=coalesce(column(doc_id).cast("bigint"), lit(_NULL_ID)),
        text=column(text),
    )


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    lines = posexplode(split(coalesce("text", lit("")), "\n")).alias("position", "line")
    return (
        rows.select("identity", "holder", lines)
        .filter(length(btrim("line", lit(string.whitespace))) >= min_length)
        .select(
            "identity",
            "holder",
            "position",
            digest(line_key(col("line"))).alias("hash"),
        )
    )


def _split_by_descending_id(lines: DataFrame, batches: int) -> list[DataFrame]:
    quantiles = [step / batches for step in range(1, batches + 1)]
    upper_bounds = lines.agg(percentile_approx("holder", quantiles)).first()[0] or []
    is_above = [
        col("holder") > bound for bound in sorted(set(upper_bounds[:-1]), reverse=True)
    ]
    ranges = zip([lit(False), *is_above], [*is_above, lit(True)])
    return [
        lines.filter(above_lower & ~above_upper) for above_upper, above_lower in ranges
    ]


def _find_duplicate_lines(lines: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Return lines first seen in another document. ``holder`` in the join key avoids skew."""
    return materialize(
        lines.join(first_seen, ["hash", "holder"], "left_anti"), "repeated-lines"
    )


def _remove_lines(rows: DataFrame, lines_to_drop: DataFrame, text: str) -> DataFrame:
    positions = lines_to_drop.groupBy("identity").agg(
        collect_set("position").alias("dropped")
    )
    original_text = col("row").getField(text)
    # Use a hash join to avoid sorting the texts. The position lists are small by comparison.
    joined = (
        rows.select("identity", "row")
        .join(
            materialize(positions, "dropped-lines").hint("shuffle_hash"),
            "identity",
            "left",
        )
        .withColumn("lines", split(coalesce(original_text, lit("")), "\n"))
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    output_columns = {
        text: when(isnull("dropped"), original_text).otherwise(deduped_text),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    }
    return unpack_rows(joined, output_columns)
