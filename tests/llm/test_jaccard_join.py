"""Test the grouped prefix join against a brute-force all-pairs comparison on synthetic texts."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from pricebars import settings
from pricebars.llm import jaccard_join as module
from pricebars.llm import queries
from pricebars.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    documents,
    random_words,
    sorted_tuples,
    with_conflicting_columns,
)


def brute_force(rows, similarity):
    def get_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            *similarity.ratio
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for member in (
                (merged := components[i] | components[j])
                if j not in components[i]
                else ()
            ):
                components[member] = merged
    component_ids = [
        min({rows[m][0] for m in component} - {None}, default=None)
        for component in components
    ]
    return sorted_tuples(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 2), "de"
        )
    return words


def make_near_duplicate_corpus():
    """Build near-threshold clusters, a long edit chain, a dense cluster and short two-letter texts."""
    rng = random.Random(1)
    texts, passage = [], random_words(rng, 40)
    for size in (12, 30, 60, 150):
        original = random_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(12)
        ]
    revision = random_words(rng, 80)
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(30)]
    texts += [passage + random_words(rng, rng.randint(0, 15)) for _ in range(50)]
    texts += [rng.choices("ab", k=rng.randint(1, 9)) for _ in range(40)]
    return list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(1, 0.3), SimilarityConfig(3, 1)]
)
def test_finds_all_similar_pairs(spark, similarity):
    rows = make_near_duplicate_corpus()
    assert sorted_tuples(
        jaccard_join(documents(spark, rows), similarity)
    ) == brute_force(rows, similarity)


def test_small_tiles_and_salted_joins_match_brute_force(spark, scaled_down):
    rows = make_near_duplicate_corpus()
    similarity = SimilarityConfig(4, 0.85)
    assert sorted_tuples(
        jaccard_join(documents(spark, rows), similarity)
    ) == brute_force(rows, similarity)


def test_groups_dense_cluster_without_materializing_all_pairs(
    spark, configure, monkeypatch
):
    configure({settings.TILE_SIZE.key: 256})
    row_counts = {}
    compare_in_tiles = module.compare_in_tiles

    def spy(groups_df, *args, **kwargs):
        edges_df = compare_in_tiles(groups_df, *args, **kwargs)
        row_counts.update(groups=groups_df.count(), links=edges_df.count())
        return edges_df

    monkeypatch.setattr(module, "compare_in_tiles", spy)
    passage = " ".join(random_words(random.Random(2), 100))
    cluster_df = documents(
        spark, [(doc_id, f"{passage} {doc_id}") for doc_id in range(1_500)]
    )
    assert set(sorted_tuples(jaccard_join(cluster_df).drop("doc_id"))) == {
        (97, 0, 1_499)
    }
    assert row_counts["groups"] < 60 and 1_500 < row_counts["links"] <= 5 * 1_500


def make_edge_case_rows():
    words = [f"w{index}" for index in range(150_000)]
    return [
        *enumerate(
            [
                None,
                "",
                " \n",
                "",
                "A  b",
                "a\tB\n",
                "a b c",
                "\xc9 b",
                "\xe9 b",
                "a\xa0b",
            ]
        ),
        (20, " ".join(words[:24])),
        (21, " ".join(words[:20])),
        (22, " ".join(words[5:24])),
        (31, " ".join(words)),
        (30, " ".join(["changed", *words[1_000:]])),
        (32, " ".join(words[:100_000])),
        *[(40, "always the very same row")] * 30,
        (40, "another text under that id"),
        (None, "a B c"),
        *[(None, "no id at all")] * 2,
    ]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "size",
        "item",
        "digest",
        "component_id",
    )
    actual = sorted_tuples(jaccard_join(docs_df))
    assert actual == brute_force(make_edge_case_rows(), SimilarityConfig())
    assert {
        (21, 16, 20, 1),
        (22, 15, 22, 0),
        (31, 149_996, 30, 1),
        (None, 1, 6, 1),
    } <= set(actual)


def test_drop_near_duplicates_keeps_one_row_per_component(spark, scaled_down):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "digest", "keeper", "stays"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [0, 1, 2, 3, 4, 6, 7, 8, 9, 20, 22, 30, 32, 40, 40, None]
    assert sorted_tuples(deduplicated_df.select("doc_id", "digest")) == sorted_tuples(
        (doc_id, "mine") for doc_id in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_jaccard_components_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.JACCARD_COMPONENTS_SQL, sample_dir)
    assert_same_rows(queries.jaccard_components(spark, sample_dir), expected)
