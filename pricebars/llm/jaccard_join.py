"""Exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros et al., 2012).

With shingles ordered by ascending frequency, two similar sets must share a shingle in their short
prefixes. Sets with the same size and prefix pass or fail every filter together, so they form one
group. Group pairs are pruned by size, prefix and positional filters, and only members of the
remaining pairs are verified in full. Verification runs in bounded tiles that emit link counts and
a spanning forest, so pairs are never materialized as rows, however large a duplicate cluster is.

Texts are identified by 128-bit hashes, and shingles by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pricebars import settings
from pricebars.functions.names import column
from pricebars.functions.ragged import Ragged, flat
from pricebars.llm.rows import digest, pack_rows, unpack_rows
from pricebars.llm.texts import (
    hash_shingles,
    hash_words,
    split_words,
    with_text_columns,
)
from pricebars.operators.components import with_component
from pricebars.operators.joins import lookup_join, salted_join, sparse_join
from pricebars.operators.tiles import compare_in_tiles, summarize_links
from pricebars.sources.scratch import materialize, temporary

# The prefilter scans this multiple of (1 - threshold) of the hash range for unique shingles.
_PREFILTER_FACTOR = 1.6

# Each set uses half a tile slot, plus one slot per this many shingles.
_SHINGLES_PER_PLACE = 2048
_SLICES_PER_TILE = 16
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``words``-word shingles meet the Jaccard ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``words`` words
    yields one shingle. A text with no words yields none and is never linked.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a match can lack, plus one."""
        numerator, denominator = self.ratio
        return (
            call_function("div", size * (denominator - numerator), lit(denominator)) + 1
        )

    def is_reached(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the threshold, given their intersection sizes."""
        numerator, denominator = self.ratio
        return (
            overlaps * np.int64(numerator + denominator)
            >= np.add.outer(left_sizes, right_sizes) * numerator
        )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    ``n_links`` is the number of documents directly linked to it. There are no false negatives, and
    the threshold is inclusive.

    Each row is a separate document, so duplicate rows link to each other. Null text is treated as
    empty. Null ids are included, but ``component_id`` is null only if the component has no other
    id. Other columns are ignored, and empty input returns an empty result.
    """
    components = _assign_components(docs, similarity, doc_id, text)
    return components.select(
        col("id").alias(doc_id), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_join`` component, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, and exact
    duplicates are reduced to one row. Rows with no words are never linked, so all are kept.
    """
    linked = _assign_components(docs, similarity, doc_id, text).filter(
        col("n_links") > 0
    )
    key = struct("id", "digest").alias("key")
    duplicate_keys = (
        linked.groupBy(key, (key == col("keeper")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    duplicate_keys = materialize(duplicate_keys, "near-duplicates")
    rows = pack_rows(docs, id=column(doc_id), digest=digest(column(text))).select(
        "row", key
    )
    retained_keys = duplicate_keys.filter("stays").select("key")
    unique_rows = sparse_join(
        rows, duplicate_keys.select("key"), ["key"], "left_anti", ["key"]
    )
    deduped_rows = sparse_join(
        rows, retained_keys, ["key"], "left_semi", ["key"]
    ).dropDuplicates(["key"])
    return unpack_rows(unique_rows.unionByName(deduped_rows))


def shingle_sets(texts: pa.StringArray, words: int, share: float = 1) -> list:
    """Return each text's distinct shingle count and hashes in the lowest ``share`` of the range."""
    tokens, shape = split_words(pc.ascii_lower(texts))
    hashes, shape = hash_shingles(hash_words(tokens), shape, words)
    for start, length in zip(shape.starts, shape.lengths):
        hashes[start : start + length].sort()
    text_indices = shape.owners
    is_first = (hashes != np.roll(hashes, 1)) | (shape.positions == 0)
    is_sampled = is_first & (hashes <= min(int(share * 2**64), 2**64 - 1))
    sizes, sample_sizes = (
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (is_first, is_sampled)
    )
    return [sizes, Ragged(sample_sizes).lists(hashes[is_sampled].view(np.int64))]


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return each row's shingle and link counts, component id and canonical row (``keeper``)."""
    texts = docs.select(column(doc_id), digest(column(text)), column(text))
    texts = texts.toDF("id", "digest", "text")
    doc_sizes, candidates = _prefilter_candidates(texts, similarity)

    candidate_texts = sparse_join(
        texts, candidates.drop("id"), ["digest"], "inner", ["id"]
    )
    sets = _with_shingles(
        candidate_texts.select("item", "copies", "text").distinct(), similarity
    )
    with temporary(sets.drop("text"), "shingle-sets") as stored:
        links = _find_links(stored, similarity)

    degrees = links.groupBy("item").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes = candidates.join(degrees, "item", "left").withColumn("n_links", n_links)
    nodes = with_component(
        nodes.filter("n_links > 0"), "item", links.select("item", "root")
    )
    nodes = materialize(nodes, "linked-texts")
    min_key = F.min(struct(isnull("id"), struct("id", "digest").alias("key"))).key
    canonical_keys = materialize(
        nodes.groupBy("component").agg(min_key.alias("keeper")), "keepers"
    )
    assignments = lookup_join(nodes, canonical_keys, ["component"], "inner", ["item"])
    assignments = assignments.select("digest", "keeper", "n_links")
    return lookup_join(doc_sizes, assignments, ["digest"], "left", ["row"]).select(
        "id",
        "digest",
        "keeper",
        col("size").alias("n_shingles"),
        coalesce("keeper.id", "id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _with_shingles(
    texts: DataFrame, similarity: SimilarityConfig, share: float = 1
) -> DataFrame:
    kernel = partial(shingle_sets, words=similarity.words, share=share)
    return with_text_columns(
        texts, "text", lambda: kernel, "size bigint, shingles array<bigint>"
    )


def _prefilter_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their shingle counts, and the distinct texts that may have a match.

    Shingles unique to one document sort first. A document whose prefix contains only unique
    shingles cannot match, which is the common case. Counting part of the hash range is enough to
    prove this. Any document that cannot be ruled out is passed on to the join.
    """
    sample_fraction = _PREFILTER_FACTOR * (1 - similarity.threshold)
    samples = _with_shingles(texts, similarity, sample_fraction).drop("text")
    with temporary(
        samples.withColumn("row", monotonically_increasing_id()), "probes"
    ) as stored:
        doc_sizes = materialize(stored.drop("shingles"), "members")
        unique_counts = (
            stored.select("row", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("row").alias("row"), count("*").alias("holders"))
            .filter(col("holders") == 1)
            .groupBy("row")
            .count()
        )
        candidates = (
            doc_sizes.filter(col("size") > 0)
            .join(unique_counts, "row", "left")
            .filter(coalesce("count", lit(0)) < similarity.prefix_length(col("size")))
            .groupBy("digest")
            .agg(
                F.min("row").alias("item"),
                F.min("id").alias("id"),
                count("*").alias("copies"),
            )
        )
        return doc_sizes, materialize(candidates, "suspects")


def _find_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a component ``root`` and ``links`` count for each linked ``item`` per tile pair."""
    item_shingles = sets.select(
        "item", "copies", "size", explode("shingles").alias("shingle")
    )
    shingle_counts = item_shingles.groupBy("shingle").count().filter(col("count") > 1)
    with (
        temporary(shingle_counts, "shingle-counts") as counts,
        temporary(
            _with_prefixes(item_shingles, counts, similarity), "prefixes"
        ) as prefixes,
        temporary(_group_by_prefix(prefixes), "prefix-groups") as groups,
    ):
        links = compare_in_tiles(
            groups,
            groups.select("item", explode("prefix").alias("bucket")),
            partial(_link_groups, similarity=similarity),
            "item bigint, root bigint, links bigint",
            places=col("places"),
        )
        return materialize(links, "links")


def _with_prefixes(
    item_shingles: DataFrame, counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's ``shared`` shingles, rarest first, and the subset in its ``prefix``."""
    n_unique = col("size") - F.size("shared")
    length = (similarity.prefix_length(col("size")) - n_unique).cast("int")
    sorted_shingles = sort_array(collect_list(struct("count", "shingle"))).shingle
    return (
        salted_join(item_shingles, counts, ["shingle"], "inner", ["item"])
        .repartition("item")
        .groupBy("item", "copies", "size")
        .agg(sorted_shingles.alias("shared"))
        .filter(length > 0)
        .withColumn("prefix", F.slice("shared", 1, length))
        .withColumn("group", xxhash64("size", "prefix"))
        .withColumn("places", 0.5 + F.size("shared") / _SHINGLES_PER_PLACE)
    )


def _group_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Group sets by size and prefix into ``members``, splitting large groups across rows."""
    slice_capacity = settings.TILE_SIZE.of(prefixes.sparkSession) / _SLICES_PER_TILE
    slice_counts = prefixes.groupBy("group").agg(
        ceil(F.sum("places") / slice_capacity).alias("slices")
    )
    large_groups = materialize(slice_counts.filter(col("slices") > 1), "large-groups")
    return (
        lookup_join(prefixes, large_groups, ["group"], "left", ["item"])
        .groupBy(
            "group", "size", "prefix", pmod(xxhash64("item"), "slices").alias("slice")
        )
        .agg(
            F.min("item").alias("item"),
            F.sum("places").alias("places"),
            collect_list(struct("item", "copies", "size", "shared")).alias("members"),
        )
        .drop("group", "slice")
    )


def _link_groups(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Filter the group pairs in two tiles, then verify the members of each candidate pair."""
    sizes = [tile["size"].to_numpy() for tile in (left, right)]
    remaining_sizes = [
        size - Ragged.of(tile["prefix"]).lengths
        for size, tile in zip(sizes, (left, right))
    ]
    # The overlap is exact through the prefix that ends first. Only that set's suffix can add to it.
    prefix_overlaps = _compute_intersection_sizes(left["prefix"], right["prefix"])
    max_overlaps = np.minimum(
        prefix_overlaps + np.maximum.outer(*remaining_sizes), np.minimum.outer(*sizes)
    )
    is_candidate = (prefix_overlaps > 0) & similarity.is_reached(max_overlaps, *sizes)

    is_linked = is_candidate[
        np.ix_(Ragged.of(left["members"]).owners, Ragged.of(right["members"]).owners)
    ]
    left_members = pa.Table.from_struct_array(
        pc.list_flatten(left["members"]).combine_chunks()
    )
    right_members = pa.Table.from_struct_array(
        pc.list_flatten(right["members"]).combine_chunks()
    )
    if left is right:
        right_members = left_members
        np.fill_diagonal(is_linked, False)
    rows = np.flatnonzero(is_linked.any(axis=1))
    columns = np.flatnonzero(is_linked.any(axis=0))
    left_candidates = left_members.take(rows)
    right_candidates = right_members.take(columns)
    overlaps = _compute_intersection_sizes(
        left_candidates["shared"], right_candidates["shared"]
    )
    is_linked[np.ix_(rows, columns)] &= similarity.is_reached(
        overlaps,
        left_candidates["size"].to_numpy(),
        right_candidates["size"].to_numpy(),
    )
    return summarize_links(left_members, right_members, is_linked)


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    values = [flat(left), flat(right)]
    common = np.intersect1d(*values)
    sides = []
    for lists, elements in zip((left, right), values):
        codes = np.searchsorted(common, elements)
        is_common = np.searchsorted(common, elements, "right") > codes
        blocks, columns = np.divmod(codes[is_common], _MATRIX_COLUMNS)
        sides.append((len(lists), Ragged.of(lists).owners[is_common], blocks, columns))

    def build_incidence(
        block: int, size: int, rows: np.ndarray, blocks: np.ndarray, columns: np.ndarray
    ):
        matrix = np.zeros((size, min(len(common), _MATRIX_COLUMNS)), np.float32)
        matrix[rows[blocks == block], columns[blocks == block]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int32)
    for block in range(-(-len(common) // _MATRIX_COLUMNS)):
        counts += (
            build_incidence(block, *sides[0]) @ build_incidence(block, *sides[1]).T
        ).astype(np.int32)
    return counts
