"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over the hashed byte
n-grams of a text's words. A classifier for two related languages is trained only on those two, so
all its weights go toward distinguishing them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from pricebars.functions.names import column
from pricebars.functions.ragged import Ragged, flat
from pricebars.llm.rows import sample_per_label
from pricebars.llm.texts import buffers, with_text_columns
from pricebars.sources.scratch import temporary

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. Each unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS

# Count n-grams in chunks of this many bytes to bound memory use on very long texts.
STEP_BYTES = 2 << 20

# With FEATURES four-byte weights per classifier, this caps the broadcast model at 128 MB.
MAX_CLASSIFIERS = 4096

# One odd multiplier per n-gram length, from 1 to 4 bytes.
_NGRAM_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)

_PENALTY = 4.0
_TOLERANCE = 0.01
_SPARSE_SCHEMA = "grams array<int>, values array<float>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one ``weights`` row per pair from ``build_class_pairs``."""

    families: list[list[str]]
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 1000,
) -> LanguageModel:
    """Train on a sample of at most ``max_examples`` texts per language.

    Each classifier is trained in its own task on at most ``max_examples`` texts per class. When a
    class is a family, that limit is split among its languages. Rows with a null language or no
    letters are ignored. If no rows remain, the model is empty.
    """
    rows = labelled.select(
        column(text).alias("text"), column(lang).cast("string").alias("label")
    )
    sample = sample_per_label(
        rows.filter(col("text").rlike(r"\p{L}")), "text", max_examples
    )
    examples = with_text_columns(
        sample, "text", lambda: _extract_sparse_features, _SPARSE_SCHEMA
    )
    with temporary(examples.drop("text"), "language-examples") as stored:
        label_rows = (
            stored.select("label").distinct().limit(MAX_CLASSIFIERS + 2).collect()
        )
        grouped = _group_by_family([row.label for row in label_rows], families)
        return LanguageModel(
            grouped,
            _train_classifiers(stored, build_class_pairs(grouped), max_examples),
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the predicted language of each full text, and a ``score`` from 0 to 1.

    The score estimates the probability that the prediction's lowest-margin pairwise decision is
    correct, so 0.5 is chance level. Vote ties are broken by larger margin, then alphabetically.
    Null texts and texts with no letters get ``und`` with score 0, as do all if the model is empty.

    All rows are preserved, including duplicates. Other columns are not read, and existing columns
    with the same name as an output column are overwritten.
    """
    families = model.families
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict_batch(texts: pa.StringArray) -> list:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if families:
            margins = extract_ngram_features(texts)[rows] @ weights.value.T
            languages[rows], scores[rows] = predict_from_margins(families, margins)
        return [pa.array(languages, pa.string()), scores]

    return with_text_columns(
        docs, text, lambda: predict_batch, "lang_pred string, score double"
    )


def build_class_pairs(families: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """Return each classifier's classes: all family pairs, then language pairs within a family."""
    language_pairs = [
        ([a], [b]) for members in families for a, b in combinations(members, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def predict_from_margins(
    families: list[list[str]], margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's language and score. Margin columns follow ``build_class_pairs`` order."""
    sizes = np.array([len(families), *map(len, families)])
    family_margins, *language_margins = np.split(
        margins, np.cumsum(sizes * (sizes - 1) // 2)[:-1], axis=1
    )
    family_indices, min_margins = _vote_one_vs_one(family_margins, len(families))
    languages = np.empty(len(margins), object)
    for index, members in enumerate(families):
        in_family = family_indices == index
        language_indices, margin = _vote_one_vs_one(
            language_margins[index][in_family], len(members)
        )
        languages[in_family] = np.array(members, object)[language_indices]
        min_margins[in_family] = np.minimum(min_margins[in_family], margin)
    # Under squared hinge loss, the margin estimates 2p - 1, where p is the class probability.
    return languages, np.round((1 + np.clip(min_margins, -1, 1)) / 2, 6)


def extract_ngram_features(texts: pa.StringArray) -> np.ndarray:
    """Return a unit vector per text: square roots of its hashed n-grams' relative frequencies."""
    data, offsets = buffers(pc.binary_join_element_wise(pc.utf8_lower(texts), " ", ""))
    counts = np.zeros(len(texts) * FEATURES)
    for start in range(0, len(data), STEP_BYTES):
        overlap = min(start, len(_NGRAM_HASH_MULTIPLIERS))
        lengths = np.diff(offsets.clip(start, start + STEP_BYTES))
        row_offsets = np.repeat(np.arange(len(texts)) << FEATURE_BITS, lengths)
        for hashes in _hash_ngrams(data[start - overlap : start + STEP_BYTES]):
            counts += np.bincount(row_offsets + hashes[overlap:], minlength=len(counts))
    counts = counts.reshape(len(texts), FEATURES)
    counts[:, 0] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent and return its weights.

    There is no intercept, so a text that resembles neither class has a margin near 0.
    """
    ridge = 1 / (2 * _PENALTY)
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(features))
    rng, max_step = np.random.default_rng(0), np.inf
    while max_step > _TOLERANCE:
        max_step = 0
        for row in rng.permutation(len(features)):
            gradient = labels[row] * (features[row] @ weights) - 1 + ridge * duals[row]
            step = max(-duals[row], -gradient / hessian_diag[row])
            if step:
                duals[row] += step
                weights += float(step * labels[row]) * features[row]
                max_step = max(max_step, abs(step))
    return weights


def _hash_ngrams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the feature index of the n-gram ending at each byte, or 0 outside words."""
    in_word = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    letters = (data * in_word).astype(np.uint32)
    ngrams = np.zeros_like(letters)
    for multiplier in _NGRAM_HASH_MULTIPLIERS:
        # Extend each n-gram one byte to the left, stopping at the start of the word.
        ngrams = letters | np.append(np.uint32(0), (ngrams * in_word)[:-1]) << 8
        yield ngrams * multiplier >> 32 - FEATURE_BITS


def _vote_one_vs_one(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most votes for each row, and that class's minimum margin."""
    votes = np.zeros((len(margins), n_classes))
    min_margins = np.full((len(margins), n_classes), np.inf)
    for margin, pair in zip(margins.T, combinations(range(n_classes), 2), strict=True):
        for class_index, class_margin in zip(pair, (margin, -margin)):
            votes[:, class_index] += class_margin > 0
            min_margins[:, class_index] = np.minimum(
                min_margins[:, class_index], class_margin
            )
    min_margins[votes < votes.max(axis=1, keepdims=True)] = -np.inf
    return min_margins.argmax(axis=1), min_margins.max(axis=1)


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_language = {
        member: (name,) for name, members in families.items() for member in members
    }
    grouped: dict[object, list[str]] = {}
    for language in sorted(languages):
        grouped.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    if (
        sum(n * (n - 1) // 2 for n in [len(grouped), *map(len, grouped.values())])
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"over {MAX_CLASSIFIERS} machines are needed; group languages into families"
        )
    return list(grouped.values())


def _extract_sparse_features(texts: pa.StringArray) -> list[pa.Array]:
    features = extract_ngram_features(texts).astype(np.float32)
    rows, feature_indices = np.nonzero(features)
    shape = Ragged(np.count_nonzero(features, axis=1))
    return [
        shape.lists(feature_indices.astype(np.int32)),
        shape.lists(features[rows, feature_indices]),
    ]


def _train_classifiers(
    examples: DataFrame, class_pairs: list[tuple], max_examples: int
) -> np.ndarray:
    entries = [
        (language, classifier_id, sign, max(max_examples // len(languages), 1))
        for classifier_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    if not entries:
        return np.zeros((0, FEATURES), np.float32)

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("place", "ascending")])
        features = np.zeros((len(rows), FEATURES), np.float32)
        features[Ragged.of(rows["grams"]).owners, flat(rows["grams"])] = flat(
            rows["values"]
        )
        weights = fit_svm(features, rows["sign"].to_numpy())
        return pa.table({"duel": rows["duel"][:1], "weights": [weights]})

    assignments = pa.table(
        list(map(list, zip(*entries))), ["label", "duel", "sign", "quota"]
    )
    classifiers = (
        examples.join(
            broadcast(examples.sparkSession.createDataFrame(assignments)), "label"
        )
        .filter(col("place") <= col("quota"))
        .groupBy("duel")
        .applyInArrow(train, "duel bigint, weights array<float>")
    )
    return flat(classifiers.toArrow().sort_by("duel")["weights"]).reshape(
        len(class_pairs), FEATURES
    )
