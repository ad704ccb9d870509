"""Exact top-k search over integer vectors by pivot-table elimination (Micó et al., 1994).

The table stores the distance from every vector to a few dozen pivots. By the triangle inequality,
each pivot gives a lower bound on a vector's distance to a query, and the largest of these gives an
upper bound on their inner product. Vectors are scored in descending order of that upper bound,
until it falls below the k-th best score.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from pricebars.llm.vectors import filter_valid_vectors, kth_best_score, search_in_blocks

# Bounds are relaxed by this fraction of the vector norms to absorb all rounding error.
_TOLERANCE = 1e-5

# Distances are quantized to this many levels over the shard's diameter, so each fits in two bytes.
_QUANTIZATION_LEVELS = np.iinfo(np.int16).max

# Each search iteration multiplies the number of scored rows by this factor.
_GROWTH_FACTOR = 3


def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: float = 64,
    pivots: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id, rank, vec_id, score``.

    Each component x is quantized to ``floor(scale * x)``. The result matches a brute-force search
    for any number of ``pivots``. Ties go to the smaller id. The job fails if a vector's norm is so
    large that its scores could overflow 64 bits.

    A query never matches its own id and is only compared with vectors of the same dimension. Rows
    with a null id, a null vector, or a null or non-finite component are dropped; zero vectors are
    kept. Rows are deduplicated by id, keeping the vector that sorts first. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if pivots < 1:
        raise ValueError(f"pivots must be at least 1, not {pivots}")
    quantized = transform("vector", lambda value: floor(value.cast("double") * scale))
    corpus, queries = (
        filter_valid_vectors(df, vec_id, vector).withColumn("vector", quantized)
        for df in (corpus, queries)
    )
    return search_in_blocks(corpus, queries, k, partial(PivotTable, pivots=pivots))


class PivotTable:
    """Pivot distance index for one shard. Pivots are selected by farthest-first traversal."""

    def __init__(self, vectors: np.ndarray, pivots: int):
        points = vectors.astype(float)
        self._squares = _squared_norms(points)
        self._vectors = vectors.astype(
            np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
        )
        self._longest = np.sqrt(self._squares.max())
        selected = []
        distances = []
        min_distances = np.sqrt(self._squares)
        for _ in range(pivots):
            selected.append(points[min_distances.argmax()])
            distances.append(np.linalg.norm(points - selected[-1], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._unit = (2 * self._longest + 1) / _QUANTIZATION_LEVELS
        self._pivots, self._distances = np.array(selected), self._in_units(
            np.array(distances)
        )

    def search(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and inner products of the ``allowed`` rows that were not pruned.

        Rows are scored in growing batches, so at most three times as many are scored as in a
        row-by-row search.
        """
        candidates = np.flatnonzero(allowed)
        upper_bounds = self._caps(query.astype(float))[candidates]
        order = np.argsort(-upper_bounds)
        candidates = candidates[order]
        upper_bounds = upper_bounds[order]
        # Single precision is much faster, and exact as long as no sum can reach 2 ** 24.
        fits_float32 = (self._longest + 1) * (np.linalg.norm(query) + 1) < 2**24
        dtype = np.float32 if fits_float32 else np.int64
        query = query.astype(dtype)
        scores = np.zeros(0, dtype)
        while (num_scored := len(scores)) < len(candidates) and upper_bounds[
            num_scored
        ] >= kth_best_score(scores, k):
            batch = self._vectors.take(
                candidates[num_scored : max(_GROWTH_FACTOR * num_scored, k)], axis=0
            )
            scores = np.append(scores, batch.astype(dtype) @ query)
        return candidates[:num_scored], scores.astype(np.int64)

    def _caps(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with ``query``."""
        query_sq_norm = _squared_norms(query)
        slack = _TOLERANCE * (self._longest + np.sqrt(query_sq_norm))
        query_distances = self._in_units(np.linalg.norm(self._pivots - query, axis=1))
        diffs = self._distances - query_distances[:, None]
        # Both distances were rounded down, which can inflate their difference by under one unit.
        max_diff = np.abs(diffs, out=diffs).max(axis=0) - 1
        min_distance = np.maximum(max_diff * self._unit - slack, 0)
        return (self._squares + query_sq_norm - min_distance**2) / 2 + slack**2

    def _in_units(self, distances: np.ndarray) -> np.ndarray:
        """Quantize distances. Those beyond the diameter are clipped, which only loosens bounds."""
        return np.minimum(distances / self._unit, _QUANTIZATION_LEVELS).astype(np.int16)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    sq_norms = np.square(points).sum(axis=-1)
    if np.max(sq_norms) >= 2.0**63:
        raise OverflowError(
            "a quantized vector is too long for 64-bit scores; lower the scale"
        )
    return sq_norms
