"""Score document quality from the labels of each document's k nearest neighbours.

Each text is represented as a bag of hashed terms: words, word shapes, and features for newlines and
repetition. Latent semantic analysis (LSA), fitted on the labelled examples, projects this to a
low-dimensional vector. The example vectors are broadcast, documents are compared with all of them
in batches, and the nearest examples vote with weights that rise steeply with cosine similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricebars.functions.names import column
from pricebars.functions.ragged import Ragged, flat
from pricebars.llm.rows import row_digest, sample_per_label
from pricebars.llm.texts import (
    buffers,
    hash_shingles,
    hash_words,
    split_words,
    with_text_columns,
)
from pricebars.sources.scratch import materialize

# Term matrix columns: hashed words, hashed word shapes, then three newline and repetition features.
WORD_TERMS = 1024
SHAPE_TERMS = 1021
TERMS = WORD_TERMS + SHAPE_TERMS + 3

# Votes are weighted by cosine similarity raised to this power. Otherwise a rare type of low-quality
# text, with only a few close examples, would be outvoted by many distant ones.
SHARPNESS = 8

_PHRASE_WORDS = 3
_POWER_ITERATIONS = 6

# Similarities are compared to this many decimals, so floating-point error cannot break a tie.
_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms to the latent space, and the labelled unit vectors in it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 2048,
    dimensions: int = 64,
) -> QualityModel:
    """Fit a quality model on at most ``max_examples`` documents per label (0 and 1).

    This limits the model size to ``(2 * max_examples + TERMS) * dimensions`` values. Null ids,
    labels other than 0 and 1, and labels without a matching document are ignored. Duplicate rows
    count once, and a document with both labels is used as an example of each.
    """
    join_key = column(doc_id).alias("id")
    texts = docs.select(
        join_key, row_digest(column(text), column(doc_id)).alias("row"), column(text)
    )
    doc_labels = labels.select(join_key, column(label).cast("double").alias("label"))
    # Sample on digests to avoid shuffling the text.
    labelled = texts.select("id", "row").join(
        doc_labels.filter("label IN (0, 1)").distinct(), "id"
    )
    sampled_keys = sample_per_label(
        materialize(labelled.drop("id"), "labelled"), "row", max_examples
    )
    sample = texts.toDF("id", "row", "text").join(
        broadcast(materialize(sampled_keys, "chosen")), "row"
    )

    def featurize_batch(batch: pa.StringArray) -> list[pa.Array]:
        values = compute_term_weights(batch).astype(np.float32).ravel()
        return [Ragged(np.full(len(batch), TERMS)).lists(values)]

    sample = sample.select("label", "place", "text").distinct()
    table = with_text_columns(
        sample, "text", lambda: featurize_batch, "terms array<float>"
    ).drop("text")
    table = table.toArrow().sort_by([("label", "ascending"), ("place", "ascending")])
    terms = flat(table["terms"]).reshape(len(table), TERMS)
    projection = _fit_lsa_projection(terms, dimensions)
    examples = _unit((terms @ projection).astype(float))
    return QualityModel(projection.astype(float), examples, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text", neighbours: int = 15
) -> DataFrame:
    """Add ``score``, the weighted fraction (0 to 1) of each text's ``neighbours`` with label 1.

    Examples tied with the last neighbour also vote. A text that is null or has no words scores 0.
    A text with no similar example scores 0.5, including when the model has no examples.

    All rows are kept, including duplicates. Other columns are not read, and an existing ``score``
    column is replaced.
    """
    if neighbours < 1:
        raise ValueError(f"neighbours must be at least 1, not {neighbours}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
        local_model = QualityModel(**broadcast_model.value)
        terms = compute_term_weights(texts)
        similarities = _unit(terms @ local_model.projection) @ local_model.examples.T
        return [
            knn_vote(similarities, local_model.labels, neighbours) * terms.any(axis=1)
        ]

    return with_text_columns(docs, text, lambda: score_batch, "score double")


def knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return each row's mean nearest-neighbour label, weighted by positive cosine similarity."""
    threshold = np.zeros((len(similarities), 1))
    if len(labels) > neighbours:
        threshold = (
            np.partition(similarities, -neighbours)[:, [-neighbours]] - 10.0**-_DECIMALS
        )
    rows, cols = np.nonzero(similarities > np.maximum(threshold, 0))
    weights = similarities[rows, cols] ** SHARPNESS
    total, positive = (
        np.bincount(rows, w, len(similarities))
        for w in (weights, weights * labels[cols])
    )
    return np.divide(
        positive, total, out=np.full(len(similarities), 0.5), where=total > 0
    ).round(_DECIMALS)


def compute_term_weights(texts: pa.StringArray) -> np.ndarray:
    """Return ``sqrt(term count / word count)`` for each text and term."""
    words, shape = split_words(texts)
    hashes = hash_words(pc.ascii_lower(words))
    doc_indices = shape.owners

    def histogram(values: np.ndarray, bins: int) -> np.ndarray:
        flat_indices = doc_indices * bins + (values % bins).astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * bins).reshape(
            len(texts), bins
        )

    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    counts = np.column_stack(
        [
            histogram(hashes, WORD_TERMS),
            histogram(_extract_word_shapes(words), SHAPE_TERMS),
            pc.count_substring(texts, "\n").to_numpy().clip(max=shape.lengths),
            np.bincount(doc_indices[1:][repeats_previous], minlength=len(texts)),
            _count_duplicate_hashes(*hash_shingles(hashes, shape, _PHRASE_WORDS)),
        ]
    )
    return np.sqrt(counts / np.maximum(shape.lengths, 1)[:, None])


def _extract_word_shapes(words: pa.StringArray) -> np.ndarray:
    """Encode each word's first two and last two bytes, mapping letters and digits to a class."""
    char_classes = np.arange(256)
    for char_range in ("AZ", "az", "09"):
        char_classes[ord(char_range[0]) : ord(char_range[1]) + 1] = ord(char_range[0])
    char_classes[0x80:] = ord("a")
    data, offsets = buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1
    positions = (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last)
    return sum(
        char_classes[data[pos]] << 8 * index for index, pos in enumerate(positions)
    )


def _count_duplicate_hashes(hashes: np.ndarray, shape: Ragged) -> np.ndarray:
    """Count the hashes in each text that duplicate an earlier hash in the same text."""
    keys = np.sort(shape.owners << 44 | (hashes >> 20).astype(np.int64))
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=len(shape.lengths)
    )


def _fit_lsa_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the IDF-weighted leading singular vectors by subspace iteration."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    idf = idf.astype(terms.dtype)[:, None]
    size = (TERMS, min(dimensions, len(terms)))
    basis = np.random.default_rng(0).standard_normal(size, terms.dtype)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(idf * (terms.T @ (terms @ (idf * basis)))).Q
    return idf * basis


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
