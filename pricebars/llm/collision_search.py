"""Approximate nearest neighbour search by query-aware LSH collision counting (Huang et al., 2015).

Each hash function is one random projection, stored as a sorted array. A vector collides with a
query if it lies in a window centred on the query's projection. Widening the windows acts as virtual
rehashing at a larger radius: newly covered entries are added to the counts, with no new tables.
Vectors that reach the collision threshold are scored exactly, and the search ends once the top k
candidates lie within the radius.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from pricebars.functions.ragged import Ragged
from pricebars.llm.vectors import (
    filter_valid_vectors,
    inner_products,
    kth_best_score,
    search_in_blocks,
)

# Window half-width as a multiple of the radius, and the maximum radius growth per iteration.
_HALF_WIDTH = 1.5
_GROWTH_FACTOR = 1.5

# The initial radius is the median k-th neighbour distance over a sample of the indexed vectors.
_TRIAL_QUERIES = 16
_MIN_RADIUS = 1e-3

# Maximum number of pages per sorted array, chosen so that a page number fits in one byte.
_PAGES = 255

# If the windows expand by more than this fraction of all pages in one step, it is cheaper to test
# every vector's page numbers than to read the new pages. Both paths give the same counts.
_WIDE_STEP = 0.06


def approximate_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    projections: int = 128,
    recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` by inner product: ``query_id, rank, vec_id, score``.

    Every vector is indexed, and each true neighbour is found with a probability of at least
    ``recall``. More ``projections`` leave fewer candidates to score; candidates are never capped.
    Scores are exact, in double precision, and ties are broken by the smaller id.

    A query excludes its own id and is compared only with vectors of the same dimension. Rows with a
    null id, or a vector that is null, zero, or has a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if projections < 1 or not 0 < recall < 1:
        raise ValueError("projections must be at least 1, and recall between 0 and 1")
    corpus, queries = (
        filter_valid_vectors(df, vec_id, vector, allow_zero=False)
        for df in (corpus, queries)
    )
    build_index = partial(
        CollisionIndex, k=k, projections=projections, recall=recall, seed=seed
    )
    return search_in_blocks(corpus, queries, k, build_index)


def compute_collision_threshold(projections: int, recall: float) -> int:
    """Return the highest collision count a vector at the radius reaches with chance ``recall``."""
    collision_prob = math.erf(_HALF_WIDTH / math.sqrt(2))
    pmf = np.ones(1)
    for _ in range(projections):
        pmf = np.convolve(pmf, [1 - collision_prob, collision_prob])
    return int(np.searchsorted(np.cumsum(pmf), 1 - recall, "right"))


class CollisionIndex:
    """An index of sorted random projections for one shard.

    Vectors are scaled into the unit ball and augmented with one coordinate to put them on the unit
    sphere. The nearest neighbour of a unit query then has the largest inner product with it.
    """

    def __init__(
        self, vectors: np.ndarray, k: int, projections: int, recall: float, seed: int
    ):
        self._vectors = vectors
        self._threshold = compute_collision_threshold(projections, recall)
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        directions = np.random.default_rng(seed).standard_normal(
            (projections, augmented.shape[1])
        )
        self._directions = directions[:, :-1]

        projected = directions @ augmented.T
        page_size = len(vectors) // _PAGES + 1
        order = np.argsort(projected)
        # Pad the last page of each array with an out-of-range sentinel row index.
        padding = [(0, 0), (0, -len(vectors) % page_size)]
        entries = np.pad(order, padding, constant_values=len(vectors)).reshape(
            -1, page_size
        )
        self._entries = entries.astype(np.min_scalar_type(len(vectors)))
        self._pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(vectors)) // page_size, axis=1
        )
        # Shift the arrays into disjoint value ranges so that one binary search covers them all.
        self._limit = np.abs(projected).max() + 1
        self._shifts = 2 * self._limit * np.arange(projections)[:, None]
        self._page_starts = (
            np.take_along_axis(projected, order[:, ::page_size], 1) + self._shifts
        )

        samples = vectors[order[0, :: len(vectors) // _TRIAL_QUERIES + 1]]
        kth_distances = [
            self._distance(sample, kth_best_score(vectors @ sample, k + 1))
            for sample in samples
        ]
        self._first_radius = max(np.median(kth_distances), _MIN_RADIUS)

    def search(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and inner products of the ``allowed`` rows scored for ``query``."""
        centres = (self._directions @ (query / np.linalg.norm(query)))[:, None]
        unscored = allowed.copy()
        row_indices = np.zeros(0, int)
        scores = np.zeros(0)
        counts = np.zeros(len(allowed), np.min_scalar_type(len(centres)))
        radius = self._first_radius
        windows = self._windows(centres, radius)
        prev_windows = windows[[0, 0]]
        while unscored.any():
            counts = self._expanded(counts, prev_windows, windows)
            candidates = np.flatnonzero(unscored & (counts >= self._threshold))
            unscored[candidates] = False
            row_indices = np.append(row_indices, candidates)
            scores = np.append(
                scores, inner_products(self._vectors.take(candidates, axis=0), query)
            )
            kth_distance = self._distance(query, kth_best_score(scores, k))
            if not kth_distance > radius:
                break
            radius = min(_GROWTH_FACTOR * radius, kth_distance)
            prev_windows = windows
            windows = self._windows(centres, radius)
        return row_indices, scores

    def _windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return the half-open range of pages that each sorted array's window overlaps."""
        num_arrays, num_pages = self._page_starts.shape
        half_width = _HALF_WIDTH * radius
        edges = (
            np.clip(centres + [-half_width, half_width], -self._limit, self._limit)
            + self._shifts
        )
        edge_pages = np.searchsorted(
            self._page_starts.ravel(), edges
        ).T - num_pages * np.arange(num_arrays)
        return np.maximum(edge_pages - [[1], [0]], 0)

    def _expanded(
        self, counts: np.ndarray, prev_windows: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Count each vector's collisions in ``windows``, given ``counts`` for ``prev_windows``."""
        starts = np.append(windows[0], prev_windows[1])
        ends = np.append(prev_windows[0], windows[1])
        new_pages = Ragged(ends - starts)
        if new_pages.lengths.sum() > _WIDE_STEP * len(self._entries):
            start_page, end_page = windows.astype(np.uint8)[:, :, None]
            # Page numbers are unsigned, so those before a window wrap around and fail the test too.
            in_window = self._pages - start_page < end_page - start_page
            return in_window.view(np.uint8).sum(axis=0, dtype=counts.dtype)
        num_arrays, num_pages = self._page_starts.shape
        starts += num_pages * (np.arange(2 * num_arrays) % num_arrays)
        entries = self._entries.take(
            np.repeat(starts, new_pages.lengths) + new_pages.positions, axis=0
        )
        new_collisions = np.bincount(entries.ravel(), minlength=len(counts) + 1)
        return counts + new_collisions[:-1].astype(counts.dtype)

    def _distance(self, query: np.ndarray, score: float) -> float:
        """Convert an inner product to the Euclidean distance from the query on the unit sphere."""
        return math.sqrt(max(2 - 2 * score / (self._scale * np.linalg.norm(query)), 0))
