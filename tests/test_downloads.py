"""Tests for merging downloads into a published dataset, using synthetic files."""

import pytest

from pricebars.operators.listings import conform_listings
from pricebars.plans.downloads import PublishedPrices
from pricebars.sources import datasets
from tests.comparing import assert_rows
from tests.samples import HEADER, make_df, listing, write_files


def make_price_csv(*daily_closes):
    return "\n".join(
        [HEADER, *(f"2024-01-{day},1,1,1,{close},1,1" for day, close in daily_closes)]
    )


STOCKS = {
    "stocks/A.csv": make_price_csv((2, 2), (3, 9), (4, 9)),
    "stocks/0050.csv": make_price_csv((2, 7)),
}
EARLY = {
    "inbox/1/A.csv": make_price_csv((3, 5), (3, 4), (4, 5), (2, "N/A"), (5, "")),
    "inbox/1/B.csv": "?",
}
LATE = {
    "inbox/2/a.csv": make_price_csv((4, 6)),
    "inbox/2/NEW.csv": make_price_csv((2, 1)),
}
EXPECTED = [
    ("0050", 7, 7, "stocks/0050.csv"),
    *[
        ("A", 2, 2, "stocks/A.csv"),
        ("A", 4, 3, "inbox/1/A.csv"),
        ("A", 6, 4, "inbox/2/a.csv"),
    ]
    * 2,
    ("NEW", 1, 1, "inbox/2/NEW.csv"),
]


@pytest.fixture
def prices(spark, tmp_path):
    dual_listings_df = conform_listings(
        make_df(spark, "listings", [listing("a"), listing("A", "Q")])
    )
    published = PublishedPrices(
        f"{tmp_path}/out", f"{tmp_path}/state", dual_listings_df
    )
    published.start(write_files(tmp_path, STOCKS) + "/stocks")
    return published


def read_published_columns(prices):
    return prices.read().select("symbol", "close", "ma_20", "file_path")


def test_out_of_order_merges_rewrite_only_affected_partitions(spark, prices, tmp_path):
    unaffected_files = set(tmp_path.glob("out/symbol=0050/*"))
    already_merged = {"inbox/2/a.csv": make_price_csv((4, 99))}
    for files, new_file_count in [(LATE, 2), (EARLY, 2), (already_merged, 0)]:
        prices.start(f"{tmp_path}/stocks")
        assert prices.merge(write_files(tmp_path, files) + "/inbox") == new_file_count
    assert_rows(read_published_columns(prices), EXPECTED)
    assert set(tmp_path.glob("out/symbol=0050/*")) == unaffected_files

    quarantine_path = f"{tmp_path}/state/quarantine"
    files, lines = (
        spark.read.parquet(f"{quarantine_path}/{name}") for name in ("files", "lines")
    )
    assert_rows(files.select("file_path"), [("inbox/1/B.csv",)])
    expected_rejections = [("N/A", "no close"), (None, "no close")]
    assert_rows(lines.select("malformed.close", "rejected"), expected_rejections)


def test_recovers_from_failed_partition_overwrite_without_data_loss(
    prices, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(df, path):
        df.drop("symbol").limit(0).write.parquet(f"{path}/symbol=A", mode="overwrite")
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by"
    ):
        patch.setattr(datasets, "replace_symbols", truncate_partition_and_fail)
        prices.merge(write_files(tmp_path, EARLY) + "/inbox")
    assert prices.merge(write_files(tmp_path, LATE) + "/inbox") == 4
    assert_rows(read_published_columns(prices), EXPECTED)
