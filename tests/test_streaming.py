"""Streams give the same tables across shuffled batches, restarts and replayed batches."""

import datetime
import os
import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricebars import settings
from pricebars.queries import streams
from pricebars.queries.inputs import listings
from pricebars.streaming.feed_monitor import FeedMonitor
from pricebars.streaming.file_ingest import FileIngest, watch_folder
from pricebars.streaming.runner import catch_up
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tests.samples import HEADER, bar, corrupt_files, day, make_df, write_files

CASES = {
    streams.stream_price_files: ("price_files", streams.INGESTED_SYMBOLS_SQL),
    streams.stream_upsert_bars: ("price_updates", streams.LATEST_FEED_BARS_SQL),
    streams.stream_indicators: ("price_updates", streams.LIVE_INDICATORS_SQL),
    streams.stream_exchange_activity: ("price_updates", streams.EXCHANGE_ACTIVITY_SQL),
}


def stop_before_the_checkpoint(job, stream):
    """Apply a batch and then fail, so that the next run gets the same batch again."""

    def apply(rows, batch):
        job.apply(rows, batch)
        raise RuntimeError("stopped by the test")

    catch_up(SimpleNamespace(path=job.path, apply=apply), stream)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_batches_restarts_and_replays_do_not_matter(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    feed_name, sql = CASES[query]
    landing = tmp_path / "data"
    output = str(tmp_path / "out")
    (landing / f"{feed_name}.parquet").mkdir(parents=True)
    for name in ("price_bars.parquet", "listings.parquet"):
        pq.write_table(pq.read_table(f"{awkward_dir}/{name}"), landing / name)
    feed = pq.read_table(f"{awkward_dir}/{feed_name}.parquet")
    order = random.Random(0).sample(range(len(feed)), len(feed))

    def deliver(part):
        """Land a third of the feed, in a file that looks a year older than the one before."""
        path = landing / f"{feed_name}.parquet/{part}.parquet"
        pq.write_table(feed.take(order[part::3]), path)
        os.utime(path, (0, path.stat().st_mtime - part * 365 * 86_400))

    deliver(0)
    query(spark, str(landing), output)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(streams, "catch_up", stop_before_the_checkpoint)
        query(spark, str(landing), output)
    deliver(2)
    assert_same_rows(query(spark, str(landing), output), run_sql(sql, awkward_dir))


def test_a_watched_folder_gives_each_file_once(spark, tmp_path):
    text = f"{HEADER}\n2024-01-02,1,1,1,1,1,1\n"
    job = FileIngest(spark, str(tmp_path / "out"))
    for files in (
        {"a#+.csv": text, "bad.csv": "no header"},
        {"_later/b.CSV": text},
        {},
    ):
        catch_up(job, watch_folder(spark, write_files(tmp_path / "inbox", files)))
    expected = [("a#+.csv", "A#+"), ("_later/b.CSV", "B")]
    assert_rows(job.bars().select("file_path", "symbol"), expected)
    set_aside = spark.read.parquet(str(tmp_path / "out/quarantine/files"))
    assert_rows(set_aside.select("file_path"), [("bad.csv",)])


def test_a_large_landed_file_is_split_and_survives_a_stop(spark, tmp_path, configure):
    configure({settings.WHOLE_FILE_BYTES.key: 1_000})
    lines = "\n2024-01-02,1,1,1,1,1,1" * 2_000
    job = FileIngest(spark, str(tmp_path / "out"))
    inbox = write_files(tmp_path / "inbox", {"big.csv": HEADER + lines})
    with pytest.raises(StreamingQueryException, match="stopped by"):
        stop_before_the_checkpoint(job, watch_folder(spark, inbox))
    assert len(job.bars().inputFiles()) >= spark.sparkContext.defaultParallelism
    for name in ("second.csv", "third.csv"):
        catch_up(
            job,
            watch_folder(
                spark, write_files(tmp_path / "inbox", {name: HEADER + lines})
            ),
        )
    expected = [(symbol, 2_000) for symbol in ("BIG", "SECOND", "THIRD")]
    assert_rows(job.bars().groupBy("symbol").count(), expected)


def test_the_monitor_reads_only_the_hours_that_a_batch_touches(
    spark, awkward_dir, tmp_path
):
    def received_at(hour, update_id):
        update = (
            update_id,
            datetime.datetime(2025, 1, 1, hour),
            *bar("A", day(0), 1.0),
        )
        return make_df(spark, "price_updates", [update])

    job = FeedMonitor(spark, str(tmp_path), listings(spark, awkward_dir))
    job.apply(received_at(8, 1).union(received_at(9, 2)), "0")
    corrupt_files(tmp_path, "ledger/day=*/hour=*", ["hour=9"])
    job.apply(received_at(9, 3), "1")
    assert_rows(
        job.counts().selectExpr("hour(hour_start)", "num_updates"), [(8, 1), (9, 2)]
    )
