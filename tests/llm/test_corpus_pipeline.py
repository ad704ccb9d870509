"""Per-stage and end-to-end tests of the corpus pipeline. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from pricebars.llm.queries import ENCODING_TOKENIZER
from pricebars.llm.vocabulary import encode_each, get_tokenizer_path
from pricebars.sources.scratch import materialize
from tests.llm.samples import (
    make_df,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "thing whowly edshea thowing"
STAGES = dict(corpus_pipeline.STAGES)


def make_corpus_with_defects():
    rng = random.Random(1)
    languages = ["en", "de", "fr", "es"] * 10
    texts = [random_text(rng, 120, language) for language in languages]
    for doc_id in (0, 4, 8):
        texts[doc_id] += f"\n{FOOTER}"
    clean_rows = [
        (n, text, languages[n], f"s{n % 3}", len(text)) for n, text in enumerate(texts)
    ]
    return clean_rows + [
        (-1, FOOTER, "en", "s0", None),
        (50, texts[1], "de", "s0", 0),
        (51, f"{texts[2]} oique", "fr", "s0", 0),
        (52, "12 + 34", "en", "s0", 7),
        (53, None, "en", "s0", None),
        (54, random_text(rng, 50, "de"), None, None, None),
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = make_df(spark, make_corpus_with_defects(), SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    outputs = {}
    for name, stage in STAGES.items():
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        outputs[name] = docs_df.collect()

    lang_by_doc_id = {row.doc_id: row.lang for row in outputs["language_id"]}
    assert (
        set(lang_by_doc_id) == {*range(-1, 40), 50, 51, 54}
        and lang_by_doc_id[54] == "de"
    )
    assert [row.doc_id for row in outputs["line_dedup"] if FOOTER in row.text] == [8]
    assert {row.doc_id for row in outputs["line_dedup"]} == {*range(40), 50, 51, 54}
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == [*range(40), 54]

    word_counts = Counter()
    for row in outputs["source_mix"]:
        assert row.n_chars == len(row.text)
        word_counts[row.source] += len(row.text.split())
    assert word_counts == {"s0": 2_940, "s1": 1_176, "s2": 588, None: 150}

    tokenizer = Tokenizer.from_file(get_tokenizer_path(ENCODING_TOKENIZER))
    expected = [
        (row.doc_id, *encode_each(tokenizer, [row.text]))
        for row in outputs["source_mix"]
    ]
    assert sorted_tuples(
        (row.doc_id, row.ids) for row in outputs["bpe_encoding"]
    ) == sorted_tuples(expected)
    assert sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == sorted_tuples(
        outputs["bpe_encoding"]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [2, 2, 3, None]),
        ("line_dedup", [0, 1, 2, 2, 3, None]),
        ("near_duplicates", [0, 1, 2, 3, None]),
        ("source_mix", [*[2] * 6, 3, *[None] * 3]),
        ("bpe_encoding", [0, 1, 2, 2, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, expected):
    rng = random.Random(2)
    rows = [
        (0, None, None, None, None),
        (1, "", "en", "a", 0),
        *[(2, random_text(rng, 30, "fr"), "fr", "a", None)] * 2,
        (3, random_text(rng, 200_000), "en", "b", 1),
        (None, random_text(rng, 30), None, None, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "score", "n_dropped", "n_links", "words"
    )
    result_df = STAGES[name](spark, docs_df, "unused")
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
    actual_df = materialize(result_df, name).select(
        "doc_id", "score", "n_dropped", "row"
    )
    assert sorted_tuples(actual_df) == sorted_tuples(
        (doc_id, *["mine"] * 3) for doc_id in expected
    )


def test_language_id_without_labels_drops_only_texts_without_letters(spark):
    docs_df = make_df(spark, make_corpus_with_defects(), SCHEMA).withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        STAGES["language_id"](spark, docs_df, "unused").count()
        == len(make_corpus_with_defects()) - 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
