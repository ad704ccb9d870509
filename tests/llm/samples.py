"""Helpers for building small test corpora. All texts, languages and chat turns are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Fragments that get special handling in tokenizers and line keys.
EDGE_CASE_FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b"],
    *["\xa0", "\u3000", "\x85", "\x1c", "\u200b"],
    *[
        "'",
        "'ll",
        "'re",
        "'s",
        "l",
        "the",
        "ing",
        "a",
        "The",
        "12",
        "3",
        ".",
        ",",
        "!!",
        "====",
    ],
    *["\xe9", "e\u0301", "\u0130", "\u03a3", "日本", "\U0001f600", "\0", "aaaa"],
    *["<|endoftext|>", "<|startoftext|>", "<|", "|>"],
]

SYLLABLES = {
    "en": ["th", "ing", "wh", "ly", "ed", "sh", "ow", "ea"],
    "de": ["sch", "ung", "\xfc", "pf", "ei", "tz", "ver", "ch"],
    "nl": ["sch", "ij", "aa", "oe", "ei", "tje", "ver", "ui"],
    "fr": ["eau", "\xe9", "oi", "que", "\xe7", "ier", "ou", "ai"],
    "es": ["ci\xf3n", "\xf1", "os", "que", "ar", "ez", "ll", "ad"],
    "xx": ["жа", "ко", "ни", "ст", "ы"],
}


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with operators' internal names, plus a map with a dotted name."""
    common_names = [
        "row",
        "count",
        "id",
        "key",
        "label",
        "_result",
        "_salt",
        "identity",
    ]
    conflicting_columns = dict.fromkeys([*common_names, *extra_names], lit("mine"))
    return df.withColumns(conflicting_columns | {"a.b": create_map(lit("k"), lit(1))})


def random_text(rng: random.Random, words: int, language: str = "en") -> str:
    return " ".join(random_words(rng, words, language))


def random_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_edge_case_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def sorted_tuples(rows: DataFrame | Sequence) -> list[tuple]:
    """Return rows as plain tuples, sorted by ``repr`` for a null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
