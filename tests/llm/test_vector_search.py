"""Tests for exact and approximate vector search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_repeat, lit

from pricebars.llm import collision_search, queries, vectors
from pricebars.llm.collision_search import CollisionIndex, approximate_neighbours
from pricebars.llm.pivot_search import PivotTable, exact_top_k
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tests.llm.samples import make_df, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"
NAN, INF = float("nan"), float("inf")


@pytest.fixture
def small_cells(configure):
    configure({vectors.SHARD_BYTES.key: 60_000})


def brute_force(ids, matrix, is_query, k):
    rows = []
    for query_id, query in zip(ids[is_query], matrix[is_query]):
        scores = (matrix * query).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        rows += [
            (query_id, rank + 1, ids[row], scores[row])
            for rank, row in enumerate(top_k)
        ]
    return rows


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(num_vectors, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((40, 24))
    points = centres[rng.integers(40, size=num_vectors)] + 0.1 * rng.standard_normal(
        (num_vectors, 24)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_skewed_vectors(spark):
    """Build vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(1)
    matrix = (rng.standard_normal((600, 12)) * rng.lognormal(0, 1, (600, 1))).astype(
        np.float32
    )
    matrix[::3] = 4 * matrix[0]
    ids = rng.permutation(600) - 100
    corpus_df = make_df(spark, zip(ids.tolist(), matrix.tolist()), SCHEMA)
    return ids, matrix.astype(float), corpus_df, corpus_df.filter("vec_id % 10 = 0")


@pytest.mark.parametrize("scale", [1, 64, 10**6])
def test_pivot_search_matches_brute_force(spark, small_cells, scale):
    ids, matrix, corpus_df, query_df = make_skewed_vectors(spark)
    expected = brute_force(
        ids, np.floor(scale * matrix).astype(np.int64), ids % 10 == 0, 7
    )
    assert_rows(exact_top_k(corpus_df, query_df, 7, scale=scale, pivots=5), expected)


def test_collision_search_has_high_recall_and_exact_scores(spark, small_cells):
    ids, matrix, corpus_df, query_df = make_skewed_vectors(spark)
    actual = (
        approximate_neighbours(corpus_df, query_df, 7)
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = brute_force(ids, matrix, ids % 10 == 0, 7)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    vectors_by_id = dict(zip(ids, matrix))
    expected_scores = [
        vectors_by_id[row.query_id] @ vectors_by_id[row.vec_id] for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-12)


def test_both_indexes_prune_most_candidates_on_clustered_data():
    points = make_clustered_vectors(3_000)
    allowed_mask = np.ones(3_000, bool)
    quantised = np.floor(1_000 * points).astype(np.int64)
    for index, matrix in [
        (PivotTable(quantised, 32), quantised),
        (CollisionIndex(points, 10, 128, 0.95, 0), points),
    ]:
        candidates = [index.search(query, 10, allowed_mask)[0] for query in matrix[:50]]
        top_k = [np.argsort(-matrix @ query)[:10] for query in matrix[:50]]
        assert np.mean([len(indices) for indices in candidates]) < 150
        assert (
            np.mean([np.isin(*pair).mean() for pair in zip(top_k, candidates)]) >= 0.95
        )


@pytest.mark.parametrize("rows", [1, 30, 255, 1_001])
def test_incremental_collision_counting_matches_full_recount(monkeypatch, rows):
    points = make_clustered_vectors(rows)
    allowed_mask = np.ones(rows, bool)
    index = CollisionIndex(points, 10, 40, 0.95, 0)
    query_vectors = [*points[:10], *make_clustered_vectors(10, seed=1)]
    candidates = []
    for wide_step in (-1, 1):
        monkeypatch.setattr(collision_search, "_WIDE_STEP", wide_step)
        candidates.append(
            [
                index.search(query, 10, allowed_mask)[0].tolist()
                for query in query_vectors
            ]
        )
    assert candidates[0] == candidates[1]


def test_shards_are_sized_by_bytes_rather_than_rows(spark, configure):
    configure({vectors.SHARD_BYTES.key: 1_000_000})
    low_dim_df, high_dim_df = (
        spark.range(400).select(array_repeat(lit(1.0), dim).alias("vector"))
        for dim in (8, 1_000)
    )
    assert vectors.choose_partition_counts(low_dim_df, low_dim_df) == (1, 1)
    assert vectors.choose_partition_counts(high_dim_df, high_dim_df.limit(200)) == (
        4,
        2,
    )


@pytest.mark.parametrize("stretch", [0, 1, 10_000])
def test_pivot_bounds_hold_for_any_query_norm(stretch):
    collinear_points = np.arange(-500, 500)[:, None] * [97, 0] + [0, 1]
    table = PivotTable(collinear_points, 4)
    for query in stretch * collinear_points[::37]:
        indices, scores = table.search(query, 5, np.ones(len(collinear_points), bool))
        assert sorted(scores)[-5:] == sorted(collinear_points @ query)[-5:]
        assert scores.tolist() == (collinear_points[indices] @ query).tolist()


EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [2.0, 5.0]),
    (2, [2.0, -5.0]),
    (3, [-1.0, 0.0]),
    (3, [9.0, 9.0]),
    (4, [0.0, -0.0]),
    (5, None),
    (6, [1.0, None]),
    (7, [NAN, 1.0]),
    (8, [-INF, 1.0]),
    (9, [7.0, 7.0, 7.0]),
    (10, []),
    (None, [8.0, 8.0]),
]


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (approximate_neighbours, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]),
        (
            exact_top_k,
            [(0, 1, 1, 8192), (0, 2, 2, 8192), (0, 3, 4, 0), (0, 4, 3, -4096)]
            + [(4, vec_id + 1, vec_id, 0) for vec_id in range(4)],
        ),
    ],
)
def test_handles_edge_case_rows_and_ties(spark, search, expected):
    corpus_df = with_conflicting_columns(
        make_df(spark, EDGE_CASE_VECTORS, SCHEMA), "vector", "shard", "score", "rank"
    )
    query_df = corpus_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    assert_rows(search(corpus_df, query_df), expected)
    assert (
        search(corpus_df.limit(0), query_df).isEmpty()
        and search(corpus_df, query_df.limit(0)).isEmpty()
    )


def test_zero_vector_does_not_shadow_valid_vector_with_same_id(spark):
    corpus_df = make_df(spark, [(0, [1.0]), (1, [0.0]), (1, [2.0])], SCHEMA)
    assert_rows(
        approximate_neighbours(corpus_df, corpus_df), [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]
    )


def test_raises_when_scores_could_overflow():
    with pytest.raises(OverflowError):
        PivotTable(np.array([[1 << 32, 1]]), 2)


def test_exact_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.PIVOT_TOP_K_SQL, sample_dir)
    assert_same_rows(queries.pivot_top_k(spark, sample_dir), expected)


def test_approximate_query_has_high_recall(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    actual = queries.collision_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert recall(actual, brute_force(ids, matrix, ids % 20 == 0, 20)) >= 0.95
