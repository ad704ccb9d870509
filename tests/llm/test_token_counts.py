"""Tests that prefix token counts match encoding each prefix separately, using synthetic text."""

import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pricebars.llm import queries, token_counts
from pricebars.llm.vocabulary import (
    WordCache,
    encode_each,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from tests.llm.samples import (
    random_edge_case_text,
    documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: list(map(len, encode_each(tokenizer, texts)))


@pytest.fixture(scope="module")
def check(path, count):
    counter = token_counts.PrefixCounter(read_tokenizer_definition(path))
    word_cache = WordCache(lambda uncached_words: map(counter.steps, uncached_words))

    def assert_prefix_counts(texts):
        for text, actual in zip(
            texts, token_counts.compute_prefix_counts(pa.array(texts), word_cache)
        ):
            assert actual.as_py() == count(
                [text[: end + 1] for end in range(len(text))]
            ), text

    return assert_prefix_counts


def test_prefix_counts_for_edge_case_texts(check):
    rng = random.Random(1)
    check([random_edge_case_text(rng, rng.randrange(15)) for _ in range(1_500)])
    check(
        [
            random_text(rng, 60, "fr").replace(" ", ""),
            "=" * 200,
            " " * 40 + "x",
            "\n" * 9 + "x",
        ]
    )


def test_whitespace_handling_matches_tokenizer(check):
    whitespace_chars = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    check(
        [
            f"a{char}\n\n{char} {char}b"
            for char in [*whitespace_chars, "\u180e", "\ufeff"]
        ]
    )


@settings(deadline=None, database=None)
@given(st.text(max_size=40))
def test_prefix_counts_for_arbitrary_text(check, text):
    check([text])


def test_prefix_counts_support_lookup_and_truncation(spark, path, count):
    text = "An unbelievably long caf\xe9 \U0001f600 story"
    prefixes = [text[:end] for end in range(len(text) + 1)]
    expected_counts = count(prefixes)
    assert expected_counts != sorted(expected_counts)

    counts_col = col("prefix_tokens")
    limit_col = col("doc_id")
    docs = documents(spark, [(limit, text) for limit in range(len(text) + 3)])
    result_df = token_counts.with_prefix_counts(docs, path).select(
        limit_col,
        token_counts.tokens_in_prefix(counts_col, limit_col),
        token_counts.truncate_to_tokens(col("text"), counts_col, limit_col),
    )
    for limit, num_tokens, truncated_text in result_df.collect():
        assert num_tokens == expected_counts[min(limit, len(text))]
        assert truncated_text == max(
            prefix for prefix, size in zip(prefixes, expected_counts) if size <= limit
        )


def test_handles_edge_case_rows(spark, path, count):
    long_text = random_text(random.Random(2), 2_000) * 100
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, "x" * 50_000),
        (4, "a b"),
        (4, "a b"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "prefix_tokens")
    counts_df = token_counts.with_prefix_counts(docs, path)
    assert counts_df.columns == docs.columns
    counts_col = col("prefix_tokens")
    expected = [
        (doc_id, len(text or ""), *count([text or ""])) for doc_id, text in rows
    ]
    result_df = counts_df.select(
        "doc_id", F.size(counts_col), token_counts.total_tokens(counts_col)
    )
    assert sorted_tuples(result_df) == sorted_tuples(expected)
    assert token_counts.with_prefix_counts(docs.limit(0), path).collect() == []


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        docs = documents(spark, [])
        token_counts.with_prefix_counts(
            docs, get_tokenizer_path(queries.ENCODING_TOKENIZER)
        )


def test_query_matches_reference_tokenizer(spark, sample_dir, count):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    expected = [
        (doc_id, len(text.encode()), num_tokens, num_tokens > 1024)
        for (doc_id, text), num_tokens in zip(texts.items(), count(docs["text"]))
    ]
    rows = queries.document_token_counts(spark, sample_dir).collect()
    assert sorted_tuples(row[:4] for row in rows) == sorted_tuples(expected)
    truncations = [
        (texts[row.doc_id], row.chars_within_limit) for row in rows if row.over_limit
    ]
    assert max(count([text[:end] for text, end in truncations])) == 1024
    assert min(count([text[: end + 1] for text, end in truncations])) > 1024
