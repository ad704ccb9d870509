"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from pricebars.operators.joins import lookup_join
from pricebars.sources.scratch import materialize


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each node's connected component.

    ``edges`` must have two columns. Each iteration merges every node into the lowest-hash node
    among itself and its neighbours. This removes a constant fraction of the nodes, so a chain of n
    takes about log(n) iterations. Each iteration is materialised to truncate lineage and tolerate
    executor loss.
    """
    is_not_self_loop = col("a") != col("b")
    edges = edges.toDF("a", "b").filter(is_not_self_loop)
    merge_stack = []
    while not edges.isEmpty():
        merges = materialize(
            _find_min_neighbours(edges, seed=len(merge_stack)), "merges"
        )
        merge_stack.append(merges)
        contracted_edges = _apply_merges(_apply_merges(edges, "a", merges), "b", merges)
        edges = materialize(
            contracted_edges.filter(is_not_self_loop).distinct(), "edges"
        )

    # Compose the merge tables in reverse order, since later ones are smaller.
    while len(merge_stack) > 1:
        later_merges = merge_stack.pop()
        merge_stack[-1] = materialize(
            _apply_merges(merge_stack[-1], "target", later_merges), "merges"
        )
    labelled = nodes.withColumn("component", col(node_col))
    return (
        _apply_merges(labelled, "component", merge_stack[0])
        if merge_stack
        else labelled
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(c, lit(seed)), col(c).alias("end")) for c in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
        )
        .groupBy("node")
        .agg(F.min("offer").end.alias("target"))
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = lookup_join(df, merges.toDF(column, "_target"), [column])
    return joined.withColumn(column, coalesce("_target", column)).select(*df.columns)
