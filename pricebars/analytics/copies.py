"""Detect symbols that refer to the same security by matching identical bars."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
)

from pricebars.functions.ragged import flat, align_to_calendar
from pricebars.operators.components import with_component
from pricebars.operators.daily import get_daily_bars
from pricebars.operators.joins import lookup_join
from pricebars.operators.tiles import compare_in_tiles, summarize_links
from pricebars.sources.scratch import materialize

_BAR_CONTENT_COLUMNS = ["date", "open", "high", "low", "close", "volume"]


def find_duplicate_symbol_groups(bars: DataFrame, min_shared: int = 10) -> DataFrame:
    """Find connected components of symbols linked by at least ``min_shared`` identical traded bars.

    Returns one row per linked symbol, with its group's smallest symbol, the group size and its
    number of direct links. The result is exact without materializing symbol pairs as rows: symbols
    with the same set of shared bars are collapsed into one item, and items are compared in tiles.
    """
    symbols = materialize(_collect_shared_bars(bars, min_shared), "shared-bars")
    items = symbols.groupBy("item").agg(
        count("*").alias("copies"),
        F.min("symbol").alias("least_symbol"),
        *(any_value(name).alias(name) for name in ("date", "bar")),
    )
    items = materialize(items, "items")

    # Prefix filtering: linked items must share a bar outside their min_shared - 1 most frequent
    # bars, so those need no bucket.
    prefix_bars = F.slice("bar", 1, size("bar") - (min_shared - 1))
    links = compare_in_tiles(
        items.drop("least_symbol"),
        items.select("item", explode(prefix_bars).alias("bucket")),
        partial(_link_tiles, min_shared=min_shared),
        "item string, root string, links bigint",
    )
    links = materialize(links, "links")

    intra_item_links = items.select("item", (col("copies") - 1).alias("links"))
    degrees = (
        links.select("item", "links")
        .union(intra_item_links)
        .groupBy("item")
        .agg(F.sum("links").alias("num_links"))
        .filter(col("num_links") > 0)
    )
    linked = items.drop("date", "bar").join(degrees, "item")
    members = materialize(
        with_component(linked, "item", links.select("item", "root")), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("least_symbol").alias("group_symbol"), F.sum("copies").alias("group_size")
    )
    assignments = lookup_join(
        symbols.select("symbol", "item"), members, ["item"], "inner", ["symbol"]
    )
    symbol_groups = lookup_join(assignments, groups, ["component"], "inner", ["symbol"])
    return symbol_groups.select("symbol", "group_symbol", "group_size", "num_links")


def _collect_shared_bars(bars: DataFrame, min_shared: int) -> DataFrame:
    """Collect the ``date`` and ``bar`` id of every bar that a symbol shares with another symbol.

    Bars are sorted by ascending frequency. Symbols with identical lists get the same ``item`` hash.
    """
    traded = get_daily_bars(bars, "open", "high", "low", "volume").filter(
        col("volume") > 0
    )
    is_complete = (
        col("open").isNotNull() & col("high").isNotNull() & col("low").isNotNull()
    )
    traded = materialize(traded.filter(is_complete), "traded-bars")
    shared = (
        traded.groupBy(*_BAR_CONTENT_COLUMNS)
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
        .withColumn("bar", monotonically_increasing_id())
    )
    return (
        lookup_join(
            traded,
            materialize(shared, "bar-numbers"),
            _BAR_CONTENT_COLUMNS,
            "inner",
            ["symbol"],
        )
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct("holders", "bar", "date"))).alias("held"))
        .filter(size("held") >= min_shared)
        .select("symbol", "held.date", "held.bar")
        .withColumn("item", sha2(col("bar").cast("string"), 256))
    )


def _link_tiles(left: pa.Table, right: pa.Table, min_shared: int) -> pa.Table:
    """Return each item's count of linked symbols in the other tile and its component ``root``."""
    calendar = np.intersect1d(flat(left["date"]), flat(right["date"]))
    left_bars = align_to_calendar(left["date"], left["bar"], calendar, fill=-1)
    right_bars = align_to_calendar(right["date"], right["bar"], calendar, fill=-2)
    adjacency = np.zeros((len(left), len(right)), dtype=bool)
    for index, row in enumerate(left_bars):
        adjacency[index] = np.count_nonzero(right_bars == row, axis=1) >= min_shared
    return summarize_links(left, right, adjacency)
