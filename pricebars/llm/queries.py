"""Queries that run the corpus operators on a data directory, with DuckDB SQL where expressible.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from pricebars.llm import bpe, token_counts
from pricebars.llm.collision_search import approximate_neighbours
from pricebars.llm.jaccard_join import SimilarityConfig, jaccard_join
from pricebars.llm.language_id import fit_language_model, identify_language
from pricebars.llm.line_dedup import drop_common_lines
from pricebars.llm.mixing import DatasetMix, MixConfig, list_sources
from pricebars.llm.pivot_search import exact_top_k
from pricebars.llm.quality import fit_quality_model, score_quality
from pricebars.llm.vocabulary import get_tokenizer_path
from pricebars.sources.tables import read_table

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
NEIGHBOURS = 20
QUERY_STRIDE = 20


def build_default_mix_config(docs: DataFrame) -> MixConfig:
    """Build a config for a corpus-sized mix that weights the sorted sources 5, 2, 1, 5, ..."""
    return MixConfig(dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS))))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which no model is trained on."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def collision_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 20 inner products for every 20th vector by collision counting."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors, _select_query_vectors(vectors), NEIGHBOURS)


def pivot_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 inner products after quantization for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, _select_query_vectors(vectors), NEIGHBOURS, scale=64)


PIVOT_TOP_K_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(min(embedding), lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding) GROUP BY vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
      FROM quantized q JOIN quantized c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
      WHERE q.vec_id % 20 = 0)
QUALIFY rank <= 20"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document under the default source weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return DatasetMix(docs, build_default_mix_config(docs)).report()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, get_tokenizer_path(ENCODING_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, 0.85)
    )


ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({ASCII_LOWER_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 3, 1) + 1),
                                                  lambda i: array_to_string(w[i:i + 3], ' '))) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id <> y.doc_id GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many of its characters fit in 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = col("prefix_tokens")
    total = token_counts.total_tokens(counts)
    return token_counts.with_prefix_counts(
        docs, get_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        total.cast("bigint").alias("n_tokens"),
        (total > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix_within(counts, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped per document, with a digest of the remaining text."""
    text_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    docs = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select("doc_id", "n_lines", "n_dropped", text_digest)


DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents),
lines AS (SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({ASCII_LOWER_SQL.format("line")},
                             '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
