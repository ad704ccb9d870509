"""Distributed top-k vector search over corpus shards and query blocks."""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from pricebars.functions.names import column
from pricebars.functions.ragged import flat
from pricebars.settings import Setting
from pricebars.sources.scratch import materialize

# Target size of both the corpus shard and the query block processed by a task.
SHARD_BYTES = Setting("spark.pricebars.llm.shardBytes", 64 << 20)

# Memory estimates: bytes per vector component, and index overhead per vector.
_VALUE_BYTES = 8
_INDEX_BYTES = 1024

# Blocks shrink to use all cores, but need this many queries to amortise building an index.
_MIN_BLOCK_QUERIES = 512


class VectorIndex(Protocol):
    """An index over the rows of a matrix."""

    def search(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``allowed`` candidate rows, including the top ``k`` found, with exact scores."""


def filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, allow_zero: bool = True
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid for search.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Ids are
    deduplicated by keeping the vector that sorts first. Float arrays keep their type to halve the
    shuffle size; all other numeric types are cast to double.
    """
    values = column(vector_col)
    if df.select(values).dtypes[0][1] != "array<float>":
        values = values.cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    is_allowed = lit(allow_zero) | exists(values, lambda value: value != 0)
    return (
        df.filter(column(id_col).isNotNull() & is_finite & is_allowed)
        .groupBy(column(id_col).cast("bigint").alias("vec_id"))
        .agg(F.min(values).alias("vector"))
    )


def search_in_blocks(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray], VectorIndex],
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a unique ``vec_id`` and a ``vector``. They are hash-partitioned by id, so
    duplicate vectors do not cause skew. Each query block is searched against every shard, and each
    shard emits at most ``k`` rows per query. Queries only match vectors of the same dimension,
    excluding their own id. Ties are broken by ascending id. The index receives 64-bit integers or
    doubles and returns scores of the same type.

    Sharding depends only on the data, so approximate results are independent of cluster size.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    corpus = materialize(corpus, "vectors")
    queries = materialize(queries, "query-vectors")
    num_partitions = dict(
        zip(("shard", "block"), choose_partition_counts(corpus, queries))
    )
    is_integer = dict(corpus.dtypes)["vector"] == "array<bigint>"
    score_type, dtype = ("bigint", np.int64) if is_integer else ("double", np.float64)

    def replicate_and_group(df: DataFrame, hash_col: str, fanout_col: str):
        return (
            df.select("vec_id", "vector", size("vector").alias("length"))
            .withColumn(hash_col, pmod(F.hash("vec_id"), lit(num_partitions[hash_col])))
            .withColumn(
                fanout_col,
                explode(sequence(lit(0), lit(num_partitions[fanout_col] - 1))),
            )
            .groupBy("length", "shard", "block")
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        matches = [(ids[:0], ids[:0], np.zeros(0, dtype))]
        if len(shard) and len(block):
            index = build_index(_to_matrix(shard, dtype))
            for query_id, query in zip(query_ids, _to_matrix(block, dtype)):
                rows, scores = index.search(query, k, ids != query_id)
                top_k = np.flatnonzero(scores >= kth_best_score(scores, k))
                top_k = top_k[np.lexsort((ids[rows[top_k]], -scores[top_k]))[:k]]
                matches.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        replicate_and_group(corpus, "shard", "block")
        .cogroup(replicate_and_group(queries, "block", "shard"))
        .applyInArrow(
            search_shard, f"query_id bigint, vec_id bigint, score {score_type}"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def choose_partition_counts(corpus: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the number of corpus shards and query blocks.

    Each side is replicated once per partition of the other, so partitions are as large as task
    memory allows.
    """
    spark = corpus.sparkSession
    total_bytes = F.sum(size("vector").cast("bigint") * _VALUE_BYTES + _INDEX_BYTES)
    parts = ceil(coalesce(total_bytes, lit(1)) / SHARD_BYTES.of(spark))
    (shards,), (blocks, count) = (
        corpus.agg(parts).first(),
        queries.agg(parts, F.count("*")).first(),
    )
    cores_per_shard = spark.sparkContext.defaultParallelism // shards
    return shards, max(blocks, min(cores_per_shard, count // _MIN_BLOCK_QUERIES))


def kth_best_score(scores: np.ndarray, k: int) -> float:
    """Return the k-th highest score, or ``-inf`` if there are fewer than ``k`` scores."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each row with ``query``.

    Unlike matrix multiplication, rounding is independent of row position, so duplicates tie.
    """
    return np.einsum("ij,j->i", vectors, query)


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    values = flat(table["vector"]).astype(dtype, copy=False)
    return values.reshape(len(table), len(values) // len(table))
