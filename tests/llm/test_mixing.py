"""Tests that a mix of synthetic texts meets its targets and its blocks, documents and report agree."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from pricebars.llm import queries
from pricebars.llm.mixing import DatasetMix, MixConfig, permute_index, list_sources
from tests.llm.samples import make_df, sorted_tuples, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(
    {"big": 1, "mid": 2, "tiny": 5, None: 1}, block_words=16, shard_blocks=40
)


def make_corpus():
    """Build documents whose words have the form ``doc_id:position``."""
    rng = random.Random(1)
    sources = (
        ["big"] * 200 + ["mid"] * 60 + ["tiny"] * 5 + [None] * 40 + ["unwanted"] * 10
    )
    return [
        (
            doc_id,
            " ".join(
                f"{doc_id}:{position}"
                for position in range(rng.choice([0, 1, 9, 40, 150]))
            ),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark):
    return DatasetMix(make_df(spark, make_corpus(), SCHEMA), RECIPE)


@pytest.fixture(scope="module")
def blocks(mix):
    return mix.blocks().collect()


def test_redistributes_excess_from_capped_sources():
    config = MixConfig({"a": 5, "b": 2, "c": 1, "d": 2})
    assert config.targets({"a": 10, "b": 100, "c": 600, "d": 290}) == pytest.approx(
        {"a": 30, "b": 300, "c": 670 / 3, "d": 1340 / 3}
    )
    assert MixConfig({"a": 1}, share=9).targets({"a": 10, "b": 5}) == {"a": 30, "b": 0}


def test_permute_index_returns_a_permutation_for_any_size(spark):
    sizes_df = spark.range(1).select(explode(lit([1, 2, 3, 64, 1_001])).alias("size"))
    indices_df = sizes_df.withColumn(
        "index", explode(sequence(lit(0), col("size") - 1))
    )
    permuted_cols = [
        permute_index(col("index"), col("size"), lit(key)).alias(key) for key in "ab"
    ]
    for size, group in (
        indices_df.select("*", *permuted_cols).toPandas().groupby("size")
    ):
        assert sorted(group.a) == sorted(group.b) == list(range(size))
    assert (
        np.abs(np.corrcoef([group["index"], group.a, group.b]) - np.eye(3)).max() < 0.1
    )


def test_each_source_meets_target_with_evenly_repeated_documents(mix):
    report = mix.report().toPandas()
    assert sorted(report.doc_id) == list(range(len(make_corpus())))
    for _, group in report.groupby("source", dropna=False):
        target = group.target.iloc[0]
        size = group["size"].sum()
        assert group.taken.sum() == round(target) and set(group.source_size) == {size}
        epochs = target / size
        assert group.taken.between(
            int(epochs) * group["size"], np.ceil(epochs) * group["size"]
        ).all()
    assert (report.taken == 3 * report["size"])[report.source == "tiny"].all()
    assert not report.taken[report.source == "unwanted"].any()


def test_word_counts_match_across_blocks_documents_and_report(mix, blocks):
    word_counts = Counter(word for block in blocks for word in block.words)
    rows = mix.documents().collect()
    assert Counter(word for row in rows for word in row.text.split()) == word_counts
    assert max(Counter(row.doc_id for row in rows).values()) == 3
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.report().collect()}
    )


def test_blocks_are_packed_across_document_boundaries(blocks):
    assert max(len(block.words) for block in blocks) == 16
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.words) < 16
    )
    assert set(partial_block_counts.values()) == {1}
    for block in blocks:
        positions = [int(word.split(":")[1]) for word in block.words]
        assert all(
            current in (0, previous + 1)
            for previous, current in zip(positions, positions[1:])
        )


def test_shards_sample_sources_randomly(blocks):
    shard_sizes = Counter(block.shard for block in blocks)
    assert {(block.shard, block.slot) for block in blocks} == {
        (shard, slot) for shard, count in shard_sizes.items() for slot in range(count)
    }
    mid_fraction = np.mean([block.source == "mid" for block in blocks])
    mid_counts = Counter(block.shard for block in blocks if block.source == "mid")
    last_shard = max(shard_sizes)
    counts = [
        mid_counts[shard]
        for shard, count in shard_sizes.items()
        if count == 40 and shard != last_shard
    ]
    assert (
        len(counts) > 10
        and 0.3 < np.var(counts) / (40 * mid_fraction * (1 - mid_fraction)) < 2.5
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, blocks, scaled_down):
    repartitioned_mix = DatasetMix(
        make_df(spark, make_corpus()[::-1], SCHEMA).repartition(5), RECIPE
    )
    assert sorted_tuples(repartitioned_mix.blocks()) == sorted_tuples(blocks)


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (0, None, "a"),
            (1, "", "a"),
            (2, " \n", "empty"),
            (None, " x\ty\x0bz\xa0z\n", None),
        ],
        *[(3, "the same row", "a")] * 3_000,
        (4, "long " * 300_000, "b"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "size", "words", "copy", "taken", "spans"
    )
    assert list_sources(docs) == ["a", "b", "empty", None]
    dataset_mix = DatasetMix(
        docs, MixConfig({"a": 1, "b": 1, "empty": 1, None: 1}, share=0.5)
    )

    remaining_words = round(309_003 / 2 - 27_009)
    expected = [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (None, 3, 9),
        (4, 300_000, remaining_words),
    ]
    report = dataset_mix.report().select("doc_id", "size", "taken")
    assert sorted_tuples(report) == sorted_tuples(expected + [(3, 3, 9)] * 3_000)
    assert dataset_mix.documents().dtypes == docs.dtypes
    text_counts = Counter(row.text for row in dataset_mix.documents().collect())
    assert text_counts == {
        "the same row": 9_000,
        rows[3][1]: 3,
        "long " * remaining_words: 1,
    }


def test_empty_input_returns_empty_mix(spark):
    dataset_mix = DatasetMix(make_df(spark, [], SCHEMA), RECIPE)
    assert (
        dataset_mix.report().collect()
        == dataset_mix.blocks().collect()
        == dataset_mix.documents().collect()
        == []
    )


def test_query_assigns_source_weights_round_robin(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).toPandas()
    sources = report.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "sum"}
    )
    assert sources.target.sum() == pytest.approx(report["size"].sum())
    assert (sources.taken == sources.target.round()).all()
    target_per_weight = sources.target / np.resize([5, 2, 1], len(sources))
    assert np.allclose(
        target_per_weight[sources.target < 3 * sources["size"]], target_per_weight.max()
    )
    assert (report.taken <= 3 * report["size"]).all()
