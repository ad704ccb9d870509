"""A partitioned, merge-on-read Parquet table whose upsert cost scales with the affected data.

The table consists of a snapshot directory followed by one directory of changed rows per batch, each
containing standard Parquet partitions. A directory is committed once Spark writes its ``_SUCCESS``
marker, so batches are atomic and partial output from interrupted runs is ignored. Compaction writes
a directory that supersedes only the changed partitions. Files are never modified or deleted, so
concurrent reads are safe. Only one writer may run at a time.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, month, pmod, year

from pricebars.operators.versions import get_latest_rows
from pricebars.sources import filesystem
from pricebars.sources.datasets import (
    SUCCESS_MARKER_KEY,
    NULL_PARTITION,
    rebalance_by,
    with_write_parallelism,
)

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(snapshot|compacted|changes)-([\w.-]+)")


class Partitioning(NamedTuple):
    """A partition column name and the expression that derives its value from a row's key."""

    name: str
    value: Callable[[], Column]


def by_month(date_col: str) -> Partitioning:
    """Partition by calendar month. Suited to batches that touch few dates."""
    return Partitioning("month", lambda: year(date_col) * 100 + month(date_col))


def by_symbol_bucket(num_buckets: int = 16) -> Partitioning:
    """Partition by symbol hash. Suited to batches that need the full history of a few symbols."""
    return Partitioning(
        f"bucket_of_{num_buckets}", lambda: pmod(F.hash("symbol"), lit(num_buckets))
    )


class _BatchFolder(NamedTuple):
    path: str
    number: int
    kind: str
    batch: str


class _FolderPartition(NamedTuple):
    """A single partition within a batch directory."""

    path: str
    partition: str
    is_change: bool


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table at ``path``, compacted when pending change batches exceed ``compact_after``."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partitioning: Partitioning
    compact_after: int = 64

    def exists(self) -> bool:
        return bool(self._live_folders())

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(
            self._is_complete(folder)
            for folder in self._folders()
            if folder.batch == batch
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partitions that ``df`` maps to, bounded by the number of months or buckets."""
        value = coalesce(self.partitioning.value().cast("string"), lit(NULL_PARTITION))
        partition_rows = df.select(value).distinct().collect()
        return {f"{self.partitioning.name}={row[0]}" for row in partition_rows}

    def replace(self, df: DataFrame, batch: str = "initial") -> None:
        """Replace the table contents with ``df``. Duplicate and null keys are allowed."""
        self._write(df, "snapshot", batch)

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Upsert ``df``, replacing all rows with matching keys. Expects one row per key."""
        self._write(df, "changes", batch)
        if (
            sum(folder.kind == "changes" for folder in self._live_folders())
            > self.compact_after
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite partitions with pending changes so that reads no longer need to merge them."""
        changed_partitions = {
            part.partition for part in self._live_parts() if part.is_change
        }
        self._write(self.read(changed_partitions), "compacted", "partitions")

    def obsolete_folders(self) -> list[str]:
        """List batch and partition directories that are no longer read, for a retention job.

        Deleting them also removes the record of their batches, so merges must tolerate replays.
        """
        live = self._live_folders()
        live_paths = {part.path for part in self._live_parts()}
        latest_version = max((folder.number for folder in live), default=0)
        obsolete = [
            folder.path
            for folder in self._folders()
            if folder.number < latest_version and folder not in live
        ]
        partition_paths = (part.path for folder in live for part in self._parts(folder))
        return sorted(
            [*obsolete, *(path for path in partition_paths if path not in live_paths)]
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read current rows from ``partitions`` (default: all), joining only changed partitions."""
        parts = self._live_parts(partitions)
        changed_partitions = {part.partition for part in parts if part.is_change}
        df = self._scan(
            [part for part in parts if part.partition not in changed_partitions]
        )
        if changed_partitions:
            change_parts = [part for part in parts if part.is_change]
            base_parts = [
                part
                for part in parts
                if part.partition in changed_partitions and not part.is_change
            ]
            changes = latest_changes = self._scan(change_parts)
            if len(change_parts) > len(changed_partitions):
                latest_changes = get_latest_rows(changes, self.keys, "_folder")
            unchanged = self._scan(base_parts).join(
                changes, list(self.keys), "left_anti"
            )
            df = df.unionByName(latest_changes).unionByName(unchanged)
        return df.drop("_folder")

    def versions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows plus any superseded versions not yet removed by compaction.

        This is a plain scan, which is sufficient for merges that select the latest version per key.
        """
        return self._scan(self._live_parts(partitions)).drop("_folder")

    def _scan(self, parts: list[_FolderPartition]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _folder int")
        with filesystem.batched_listing(self.spark):
            return reader.parquet(
                *(filesystem.escape_glob(part.path) for part in parts)
            )

    def _write(self, df: DataFrame, kind: str, batch: str) -> None:
        version = 1 + max((folder.number for folder in self._folders()), default=0)
        folder_name = f"{version:08d}-{kind}-{batch}"
        if not _FOLDER_NAME_PATTERN.fullmatch(folder_name):
            raise ValueError(
                f"a batch name holds only letters, digits and . _ -, unlike {batch!r}"
            )
        partition_col, partition_fn = self.partitioning
        df = df.withColumn("_folder", lit(version)).select(*self._scan([]).columns)
        writer = rebalance_by(
            df.withColumn(partition_col, partition_fn()), partition_col
        ).write
        writer = writer.option(SUCCESS_MARKER_KEY, True)
        with with_write_parallelism(df.sparkSession):
            writer.parquet(
                filesystem.join(self.path, folder_name), partitionBy=partition_col
            )

    def _folders(self) -> list[_BatchFolder]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        return [
            _BatchFolder(
                filesystem.join(self.path, match[0]), int(match[1]), match[2], match[3]
            )
            for match in matches
            if match
        ]

    def _is_complete(self, folder: _BatchFolder) -> bool:
        return filesystem.exists(self.spark, filesystem.join(folder.path, "_SUCCESS"))

    def _live_folders(self) -> list[_BatchFolder]:
        """List committed batches from newest to the latest snapshot, skipping compacted changes."""
        live, is_compacted = [], False
        for folder in reversed(self._folders()):
            if not (is_compacted and folder.kind == "changes") and self._is_complete(
                folder
            ):
                live.append(folder)
                is_compacted |= folder.kind == "compacted"
                if folder.kind == "snapshot":
                    break
        return live

    def _parts(self, folder: _BatchFolder) -> list[_FolderPartition]:
        children = filesystem.list_child_names(self.spark, folder.path)
        names = [name for name in children if not name.startswith((".", "_"))]
        if not all(name.startswith(f"{self.partitioning.name}=") for name in names):
            raise ValueError(
                f"{folder.path} is not partitioned by {self.partitioning.name}"
            )
        is_change = folder.kind == "changes"
        return [
            _FolderPartition(filesystem.join(folder.path, name), name, is_change)
            for name in names
        ]

    def _live_parts(
        self, partitions: Collection[str] | None = None
    ) -> list[_FolderPartition]:
        """List each partition's pending changes and its latest base (snapshot or compacted)."""
        live, partitions_with_base = [], set()
        for part in (
            part for folder in self._live_folders() for part in self._parts(folder)
        ):
            if part.partition not in partitions_with_base:
                live.append(part)
                if not part.is_change:
                    partitions_with_base.add(part.partition)
        return [
            part for part in live if partitions is None or part.partition in partitions
        ]
