"""Tests for language identification on held-out texts, using synthetic vocabularies."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pricebars.llm import language_id, queries
from pricebars.llm.language_id import fit_language_model, identify_language
from pricebars.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_df,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


def make_corpus(spark, seed, docs_per_language, extra_rows=()):
    rng = random.Random(seed)
    rows = [
        (random_text(rng, rng.randint(8, 80), language), language)
        for language in SYLLABLES
        for _ in range(docs_per_language)
    ]
    return make_df(spark, [*rows, *extra_rows], "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (None, "en"),
        ("123", "digits"),
        ("thing", None),
        *[("thing", "en")] * 500,
    ]
    return fit_language_model(
        with_conflicting_columns(make_corpus(spark, 1, 60, unusable_rows)),
        max_examples=40,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == [["de", "en", "nl"], ["es", "fr"], ["xx"]]
    assert len(model.weights) == 3 + 3 + 1
    rows = identify_language(make_corpus(spark, 2, 50), model).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.99


def test_predicts_family_before_language():
    families = [["a", "b"], ["c", "d"]]
    margins = np.array([[0.2, -0.8, 5.0], [-2.0, 5.0, 0.6], [0.0, 0.0, 0.0]])
    languages, scores = language_id.predict_from_margins(families, margins)
    assert list(zip(languages, scores)) == [("b", 0.6), ("c", 0.8), ("a", 0.5)]


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(3)
    features = rng.standard_normal((80, 6)) / 3
    labels = np.sign(features[:, 0] + 0.1 * rng.standard_normal(80))
    weights = language_id.fit_svm(features, labels)

    def loss(w):
        return w @ w / 2 + 4 * (np.maximum(1 - labels * (features @ w), 0) ** 2).sum()

    assert all(
        loss(weights) < loss(weights + delta)
        for delta in 0.05 * rng.standard_normal((50, 6))
    )


def test_features_are_independent_of_adjacent_rows_and_chunk_size(monkeypatch):
    texts = pa.array(["Abcdefghijk d\xc9", "", "xy-z", "12"])
    batch_features = language_id.extract_ngram_features(texts)
    monkeypatch.setattr(language_id, "STEP_BYTES", 5)
    assert np.array_equal(batch_features, language_id.extract_ngram_features(texts))
    assert np.array_equal(
        batch_features[2], language_id.extract_ngram_features(pa.array(["XY, z!"]))[0]
    )
    assert np.allclose(np.linalg.norm(batch_features, axis=1), [1, 0, 1, 0])


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    french_with_german_prefix = (
        random_text(rng, 2_000, "de") + " " + random_text(rng, 2_000, "fr") * 100
    )
    texts = [None, "", " 12 -- 3.4 €", french_with_german_prefix, "thing whow"]
    docs = documents(spark, [*enumerate(texts), (4, texts[4]), (None, texts[4])])
    docs = with_conflicting_columns(docs, "lang_pred", "score", "lang")
    result_df = identify_language(docs, model)
    assert result_df.columns == docs.columns
    expected = [*((n, "und", False) for n in range(3)), (3, "fr", True)]
    expected += [(4, "en", True), (4, "en", True), (None, "en", True)]
    assert sorted_tuples(
        result_df.select("doc_id", "lang_pred", col("score") > 0)
    ) == sorted_tuples(expected)
    assert identify_language(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("known", "expected"), [("none", ("und", 0.0)), ("fr", ("fr", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, known, expected):
    docs = make_corpus(spark, 5, 2)
    result_df = identify_language(
        docs, fit_language_model(docs.filter(col("lang") == known))
    )
    assert set(sorted_tuples(result_df.select("lang_pred", "score"))) == {expected}


def test_query_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    result_df = queries.document_languages(spark, sample_dir)
    held_out = result_df.join(docs, "doc_id").filter("held_out").collect()
    assert (
        len(held_out) > 150
        and np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97
    )

    masked_label = when(queries.is_held_out(), "zz").otherwise(col("lang"))
    docs = docs.withColumn("lang", masked_label).repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), result_df)
