"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pricebars.settings import session_default
from pricebars.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TEMP_TABLE_PATHS: ContextVar[list[str]] = ContextVar("short-lived tables")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session, whose tasks all share one disk, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricebars-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return filesystem.join(
        get_scratch_root(spark), "pricebars", f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a Parquet table under the scratch root and read it back.

    Unlike caching, this truncates the lineage, survives executor loss and allows column pruning
    downstream. The table is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    _TEMP_TABLE_PATHS.get([]).append(path)
    return _write_and_read_back(rows, path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this context."""
    table_paths: list[str] = []
    token = _TEMP_TABLE_PATHS.set(table_paths)
    try:
        yield
    finally:
        _TEMP_TABLE_PATHS.reset(token)
        for path in table_paths:
            _delete_path(spark, path)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it recursively on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _delete_path(spark, path)


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit. Intended for large tables."""
    with working_folder(rows.sparkSession, purpose) as path:
        yield _write_and_read_back(rows, path)


def _write_and_read_back(rows: DataFrame, scratch_path: str) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files are no longer needed once the table is written.
    with session_default(spark, _SHUFFLE_CLEANUP_SETTING, True):
        rows.write.parquet(scratch_path, mode="errorifexists")
    hadoop_fs, hadoop_path = filesystem.resolve(spark, scratch_path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(scratch_path))


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    hadoop_fs, hadoop_path = filesystem.resolve(spark, scratch_path)
    hadoop_fs.cancelDeleteOnExit(hadoop_path)
    hadoop_fs.delete(hadoop_path, True)
