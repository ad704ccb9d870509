"""Tiled pairwise comparison of items that share a bucket, without materializing the pairs.

A bucket may contain a third of all items, so its pairs cannot be exploded into rows or sent to a
single task. Items that share buckets are grouped into blocks (the ``district`` column), which are
split into tiles of bounded size. Each task compares two tiles at a time as matrices.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from pricebars import settings
from pricebars.operators.joins import lookup_join
from pricebars.sources.scratch import materialize


def compare_in_tiles(
    items: DataFrame,
    memberships: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    places: Column | float = 1,
) -> DataFrame:
    """Call ``compare(left, right)`` on pairs of tiles of ``items`` and combine the results.

    ``items`` has a unique ``item`` column, and ``memberships`` has ``item`` and ``bucket``; both
    are scanned several times. Each pair of items is compared at most once, and exactly once if they
    share a bucket. A tile may be empty. When a tile is compared with itself, ``left is right``.
    For items of unequal size, ``places`` gives each item's weight toward the tile size.
    """
    tile_size = settings.TILE_SIZE.of(items.sparkSession)
    blocks = _assign_blocks(memberships)
    assigned_df = items.join(blocks, "item")
    num_tiles = ceil(F.sum(lit(places)) / tile_size)
    tile_counts = assigned_df.groupBy("district").agg(num_tiles.alias("tiles"))
    block_pairs = _find_adjacent_blocks(memberships, blocks, tile_counts, tile_size)
    replicated_df = lookup_join(
        assigned_df, block_pairs, ["district"], "inner", ["item"]
    )
    replicated_df = replicated_df.withColumn(
        "tile", explode(sequence(lit(0), col("other_tiles") - 1))
    )

    own_tile = array("district", pmod(F.hash("item"), "tiles"))
    other_tile = array("other_district", "tile")
    paired_df = replicated_df.select(
        *items.columns,
        concat(least(own_tile, other_tile), greatest(own_tile, other_tile)).alias(
            "meeting"
        ),
        (own_tile <= other_tile).alias("is_left"),
        (own_tile == other_tile).alias("meets_itself"),
    )

    def compare_tile_pair(group: pa.Table) -> pa.Table:
        if group["meets_itself"][0].as_py():
            return compare(group, group)
        return compare(
            group.filter(group["is_left"]), group.filter(pc.invert(group["is_left"]))
        )

    return paired_df.groupBy("meeting").applyInArrow(compare_tile_pair, schema)


def summarize_links(left: pa.Table, right: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Reduce the adjacency matrix between two tiles to one row per linked item.

    The tiles have ``item`` and ``copies`` columns. The result has ``item``, the ``root`` of its
    connected component, and ``links``, the sum of ``copies`` over its neighbours in the other tile.
    """
    if left is right:
        np.fill_diagonal(adjacency, False)
        items = left["item"]
        links = adjacency @ left["copies"].to_numpy()
    else:
        items = pa.concat_tables([left, right])["item"]
        links = np.append(
            adjacency @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ adjacency,
        )
    left_indices, right_indices = np.nonzero(adjacency)
    roots = _find_component_roots(
        len(items), left_indices, right_indices + len(items) - len(right)
    )
    return pa.table({"item": items, "root": items.take(roots), "links": links}).filter(
        links > 0
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(
            roots, np.append(roots[src], roots[dst]), np.append(min_roots, min_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_blocks(memberships: DataFrame) -> DataFrame:
    """Assign each item a block ID (``district``): the minimum item hash across all its buckets.

    Larger buckets are more likely to contain that minimum, so a bucket spans only a few blocks.
    """
    min_hashes = memberships.groupBy("bucket").agg(
        F.min(xxhash64("item")).alias("least")
    )
    candidates = lookup_join(
        memberships, materialize(min_hashes, "buckets"), ["bucket"], "inner", ["item"]
    )
    return materialize(
        candidates.groupBy("item").agg(F.min("least").alias("district")), "districts"
    )


def _find_adjacent_blocks(
    memberships: DataFrame, blocks: DataFrame, tile_counts: DataFrame, tile_size: int
) -> DataFrame:
    """Return pairs of blocks that share a bucket, including self-pairs, with their tile counts."""
    neighbours = (
        _tile_multi_block_buckets(memberships.join(blocks, "item"), tile_size)
        .select(explode("districts").alias("district"), "others")
        .select("district", explode("others").alias("other_district"))
    )
    block_pairs = (
        neighbours.union(tile_counts.select("district", "district"))
        .distinct()
        .join(tile_counts, "district")
        .join(tile_counts.toDF("other_district", "other_tiles"), "other_district")
    )
    return materialize(block_pairs, "borders")


def _tile_multi_block_buckets(
    block_memberships: DataFrame, tile_size: int
) -> DataFrame:
    """Return array pairs (``districts``, ``others``) covering each bucket with multiple blocks.

    A bucket's blocks are tiled like items, so the tile size bounds the data per row and per task,
    regardless of how many blocks the bucket spans.
    """
    bucket_blocks = materialize(
        block_memberships.select("bucket", "district").distinct(), "spans"
    )
    multi_block_df = bucket_blocks.groupBy("bucket").count().filter(col("count") > 1)
    multi_block_df = multi_block_df.select(
        "bucket", ceil(col("count") / tile_size).alias("parts")
    )
    left_tiles = (
        lookup_join(
            bucket_blocks,
            materialize(multi_block_df, "wide-buckets"),
            ["bucket"],
            "inner",
            ["district"],
        )
        .groupBy("bucket", "parts", pmod(F.hash("district"), "parts").alias("part"))
        .agg(sort_array(collect_list("district")).alias("districts"))
        .withColumn("other_part", explode(sequence(lit(0), col("parts") - 1)))
        .select("bucket", "part", "other_part", "districts")
    )
    right_tiles = left_tiles.toDF("bucket", "other_part", "part", "others")
    pairs = left_tiles.join(right_tiles, ["bucket", "part", "other_part"])
    return pairs.select("districts", "others").distinct()
