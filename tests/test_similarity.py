"""Tests for symbol similarity search and its connected-component and tiling operators."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from pricebars.analytics.copies import find_duplicate_symbol_groups
from pricebars.analytics.correlation import compute_correlation_matrix
from pricebars.operators.components import with_component
from pricebars.operators.tiles import compare_in_tiles
from pricebars.queries import cross_section
from tests import brute_force
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tests.samples import (
    make_bars_df,
    closes_from_returns,
    make_price_history,
    write_tables,
)


def write_bars_folder(bars, folder) -> str:
    return write_tables(
        {"price_bars": [(index, *row) for index, row in enumerate(bars)]}, folder
    )


def test_connected_components_of_chain_star_and_isolated_node(spark, either_limits):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 160)]
        + [(7, 7), (1, 0)]
    )
    nodes_df = spark.createDataFrame(
        [(n,) for n in [*range(41), *range(100, 160), 999]], "node int"
    )
    labelled_df = with_component(
        nodes_df, "node", spark.createDataFrame(edges, "x int, y int")
    )
    components = labelled_df.toPandas().groupby("component").node.apply(sorted)
    assert sorted(components) == [list(range(41)), list(range(100, 160)), [999]]


def test_pairs_sharing_a_bucket_are_compared_exactly_once_in_bounded_tiles(
    spark, scaled_down
):
    rng = random.Random(1)
    memberships = {(item, rng.randrange(1, 40)) for item in range(60) for _ in range(2)}
    memberships |= {(item, 0) for item in range(25)}

    def generate_pairs(left, right):
        item_ids = left["item"].to_pylist(), right["item"].to_pylist()
        pairs = combinations(item_ids[0], 2) if left is right else product(*item_ids)
        rows = [
            {"pair": sorted(pair), "tile": max(map(len, item_ids))} for pair in pairs
        ]
        schema = pa.schema({"pair": pa.list_(pa.int64()), "tile": pa.int64()})
        return pa.Table.from_pylist(rows, schema)

    comparisons = compare_in_tiles(
        spark.range(60).toDF("item"),
        spark.createDataFrame(sorted(memberships), "item bigint, bucket bigint"),
        generate_pairs,
        "pair array<bigint>, tile bigint",
    ).collect()
    pair_counts = Counter(tuple(row.pair) for row in comparisons)
    expected = {
        (a, b)
        for (a, x), (b, y) in product(memberships, memberships)
        if x == y and a < b
    }
    assert expected <= set(pair_counts)
    assert set(pair_counts.values()) == {1}
    assert max(row.tile for row in comparisons) < 10


def test_duplicate_groups_are_transitive_and_require_ten_matching_bars(spark):
    closes = [float(n) for n in range(1, 61)]
    spans = {
        "D": (0, 20),
        "C": (10, 30),
        "B": (20, 40),
        "TWIN": (20, 40),
        "NINE": (31, 60),
    }
    bars = [
        row
        for symbol, (a, b) in spans.items()
        for row in make_price_history(symbol, closes[a:b], a)
    ]
    expected = [
        ("D", "B", 4, 1),
        ("C", "B", 4, 3),
        ("B", "B", 4, 2),
        ("TWIN", "B", 4, 2),
    ]
    assert_rows(find_duplicate_symbol_groups(make_bars_df(spark, bars)), expected)


def test_duplicate_groups_match_sql_with_many_partial_overlaps(
    spark, tmp_path, scaled_down
):
    rng = random.Random(2)
    originals = [[rng.uniform(1, 9) for _ in range(120)] for _ in range(3)]
    bars = []
    for index in range(60):
        start = rng.randrange(100)
        closes = originals[rng.choice([0, 0, 0, 1, 2])]
        rows = make_price_history(f"S{index}", closes[start : start + 20], start)
        bars += rng.sample(rows, 17) + make_price_history(f"S{index}", [1.0] * 3, 200)
    folder = write_bars_folder(bars, tmp_path)
    expected = run_sql(cross_section.COPIED_HISTORY_GROUPS_SQL, folder)
    assert len(set(expected["group_symbol"].to_pylist())) > 2
    assert_same_rows(cross_section.copied_history_groups(spark, folder), expected)


def assert_finds_similar_pairs(spark, folder: str) -> int:
    matrix = brute_force.return_matrix(folder).fillna(0)
    matrix = matrix[(matrix != 0).sum(axis=1) >= 60]
    normalized = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    cosines = (normalized @ normalized.T).stack()
    expected = {
        (a, b): cosine for (a, b), cosine in cosines.items() if a < b and cosine >= 0.9
    }

    actual = cross_section.approx_correlated_pairs(spark, folder).collect()
    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.98 * len(expected)
    for a, b, similarity in actual:
        assert similarity == pytest.approx(expected[a, b], abs=1e-12)
    return len(expected)


def test_similar_pairs(spark, data_dir):
    assert assert_finds_similar_pairs(spark, data_dir) > 0


def test_similar_pairs_near_threshold_and_in_dense_cluster(
    spark, tmp_path, either_limits
):
    rng = np.random.default_rng(3)
    base_returns = rng.normal(0, 0.02, (40, 150))
    bars = []
    for index, cluster_id in enumerate([*range(40), *range(40), *[0] * 30]):
        returns = base_returns[cluster_id] + rng.normal(0, 0.0065, 150)
        bars += make_price_history(f"S{index}", closes_from_returns(returns))
    assert assert_finds_similar_pairs(spark, write_bars_folder(bars, tmp_path)) > 100


def test_liquidity_ties_are_broken_by_ascending_symbol(spark):
    closes = closes_from_returns(np.random.default_rng(4).normal(0, 0.02, 70))
    bars = make_bars_df(
        spark, [row for symbol in "CBA" for row in make_price_history(symbol, closes)]
    )
    assert_rows(
        compute_correlation_matrix(bars, size=2).drop("covariance"),
        [("A", "B", 70, 1.0)],
    )
