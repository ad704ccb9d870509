"""Five-stage pipeline from raw documents to token ids, materializing the output of each stage.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from pricebars.llm import bpe
from pricebars.llm.jaccard_join import drop_near_duplicates
from pricebars.llm.language_id import fit_language_model, identify_language
from pricebars.llm.line_dedup import drop_common_lines
from pricebars.llm.mixing import DatasetMix
from pricebars.llm.queries import ENCODING_TOKENIZER, build_default_mix_config
from pricebars.llm.rows import pack_rows, unpack_rows
from pricebars.llm.vocabulary import get_tokenizer_path
from pricebars.sources.scratch import materialize
from pricebars.sources.tables import read_table

# Below this score, the top two languages are about equally likely, as in mixed-language text.
MIN_LANGUAGE_SCORE = 0.55


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents with low-confidence predictions.

    The model is trained on the documents' existing labels, and null ``lang`` values are filled in.
    Documents whose text is null or has no letters are dropped. If there are no labels to train on,
    the remaining documents are returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_language(pack_rows(docs, text=col("text")), model)
    accepted = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return unpack_rows(accepted, {"lang": col("lang_pred")})


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the one with the largest id.

    A document is dropped only if the removal leaves it blank. Texts that were already null or
    empty are kept.
    """
    packed_row = struct("*").withField("text", lit("")).alias("row")
    stripped = drop_common_lines(docs.select("doc_id", "text", packed_row))
    became_blank = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    return _with_char_count(
        unpack_rows(stripped.filter(~became_blank), {"text": col("text")})
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (Jaccard 0.8 on 5-word shingles), keeping each group's smallest id.

    Duplicate rows are reduced to one. Documents without words are never grouped and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to the default weights, with one row per document and epoch.

    A null source is treated as a separate source. Documents without words contribute to no block
    and are dropped.
    """
    return _with_char_count(
        DatasetMix(docs, build_default_mix_config(docs)).documents()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    encoded = bpe.encode(docs, get_tokenizer_path(ENCODING_TOKENIZER))
    return encoded.withColumn("n_tokens", size("ids").cast("bigint")).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
