"""Tuning settings read from the Spark session. They affect performance, not results."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables whose measured size exceeds this threshold are shuffled instead of broadcast.
BROADCAST_BYTES = Setting("spark.pricebars.broadcastBytes", 64 << 20)

# Minimum chunk size when splitting the rows of a single key.
MIN_PIECE_ROWS = Setting("spark.pricebars.minPieceRows", 50_000)

# Maximum chunk size for a single key, regardless of the number of shuffle partitions.
MAX_PIECE_ROWS = Setting("spark.pricebars.maxPieceRows", 2_000_000)

# Approximate number of bars a task processes at once when it holds full histories or all their days.
TASK_ROWS = Setting("spark.pricebars.taskRows", 250_000)

# Input split size for CSV files. Larger files are read by multiple tasks.
WHOLE_FILE_BYTES = Setting("spark.pricebars.wholeFileBytes", 8 << 20)

# Items per tile in pairwise comparisons, such as between full histories.
TILE_SIZE = Setting("spark.pricebars.tileSize", 512)


@contextmanager
def session_default(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the caller has already set it."""
    is_configured = spark.conf.get(key, None) is not None
    if not is_configured:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(key)


def scan_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Like ``session_default``, but for a lazy file scan that runs after its caller returns.

    A scan uses the config of the session that opened its files, so ``read_fn`` receives a clone of
    ``spark`` with ``defaults`` applied. The result is returned as a DataFrame bound to ``spark``.
    """
    scan_session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - scan_session.conf.getAll.items():
        # A builder can leave application-level configs on a session, which the clone rejects.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    view_name = f"scan_{uuid.uuid4().hex}"
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
