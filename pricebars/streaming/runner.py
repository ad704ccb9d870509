"""Run a job's micro-batch handler on a stream with ``foreachBatch``."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricebars.sources import filesystem
from pricebars.sources.scratch import short_lived_tables


class StreamJob(Protocol):
    """A streaming job that stores its tables and checkpoint under ``path``."""

    path: str

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one micro-batch. Implementations must be idempotent."""


def start(
    job: StreamJob, stream_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start ``job`` on ``stream_df``, triggered every ``interval``, or ``availableNow`` if unset."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(batch_df.sparkSession):
            job.apply(batch_df, str(batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", filesystem.join(job.path, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


def catch_up(job: StreamJob, stream_df: DataFrame) -> None:
    """Run ``job`` on all unprocessed data in ``stream_df`` and block until it finishes."""
    start(job, stream_df).awaitTermination()
