"""BPE encoding and decoding, reusing the encodings of chunks shared across documents.

Texts are split by content-defined chunking with a rolling hash. A boundary depends only on nearby
bytes, so a repeated passage yields the same chunks wherever it appears. Spark counts chunks across
the corpus; shared ones are encoded once and broadcast. A text's draft encoding is then assembled
from its chunks. Because boundaries can split words, the text around each one is re-encoded over
expanding windows until both ends of the window match the draft.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from pricebars.functions.names import column
from pricebars.llm.texts import as_list, buffers, split_at_offsets, with_text_columns
from pricebars.llm.vocabulary import (
    LOOKUP_BYTES,
    WordCache,
    encode_each,
    load_tokenizer,
    pack,
    make_fast_pretokenizer,
    read_tokenizer_definition,
    regroup,
    unpack,
    find_word_bounds,
)
from pricebars.operators.joins import lookup_join
from pricebars.sources.scratch import temporary

# Window size of the rolling hash, and the minimum distance between split points.
WINDOW_BYTES = 32

_HASH_BASE = 0x9E3779B1

# Shared chunks are ranked for broadcast by capped document frequency, with ties broken by hash.
# The product of these constants bounds the size of the histogram used to find the cutoff.
_MAX_HOLDERS = 4096
_TIE_BREAKS = 16


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    with_decoded: bool = False,
    chunk_bytes: int = 512,
    shared_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``ids``: the token ids of each full text, identical to the tokenizers library's output.

    No special tokens are added, and nothing is truncated or padded. ``with_decoded`` also adds
    the output of ``decode`` in the same pass. Chunks average ``chunk_bytes`` in size. The chunks
    with the highest document frequency, up to ``shared_bytes`` in total, are encoded once for the
    whole corpus; the rest are encoded per task. Neither setting affects the result.

    All rows are preserved, including duplicates. A null or empty text yields no ids. Other columns
    are not read, and an existing column with the same name as an output column is overwritten.
    """
    sc = docs.sparkSession.sparkContext
    definition_bc = sc.broadcast(read_tokenizer_definition(tokenizer_path))
    texts_df = docs.select(column(text).alias("text"))
    shared_chunks_bc = sc.broadcast(
        encode_shared_chunks(texts_df, definition_bc, chunk_bytes, shared_bytes)
    )

    def make_kernel():
        codec = ChunkCodec(definition_bc.value, chunk_bytes, shared_chunks_bc.value)

        def encode_batch(texts: pa.StringArray) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)] if with_decoded else [ids]

        return encode_batch

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_text_columns(docs, text, make_kernel, schema, LOOKUP_BYTES)


def decode(rows: DataFrame, tokenizer_path: str, *, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text decoded from ``ids``, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    definition_bc = rows.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ChunkCodec(definition_bc.value)
        return (codec.decode(batch) for batch in batches)

    vocab_size = Tokenizer.from_str(definition_bc.value).get_vocab_size()
    valid_ids = F.filter(
        coalesce(column(ids), array()), lambda token: token.between(0, vocab_size - 1)
    )
    return rows.withColumn(
        "decoded", arrow_udf(decode_batches, "string")(valid_ids.cast("array<int>"))
    )


def encode_shared_chunks(
    texts_df: DataFrame, definition_bc: Broadcast, chunk_bytes: int, shared_bytes: int
) -> pa.Table:
    """Return the 128-bit ``digest`` of each frequent chunk, with the packed ids of its ``words``.

    The chunks total at most ``shared_bytes``. Only their hashes are shuffled for counting, and
    a second scan fetches the text of the selected chunks.
    """

    def split_chunks(batch: pa.StringArray) -> list[pa.Array]:
        data, offsets = buffers(batch)
        bounds = find_chunk_bounds(data, offsets, chunk_bytes)
        list_offsets = np.searchsorted(bounds, offsets).astype(np.int32)
        return [pa.ListArray.from_arrays(list_offsets, split_at_offsets(data, bounds))]

    def make_encoder():
        codec = ChunkCodec(definition_bc.value)
        return lambda batch: [pa.array(hash_chunks(batch)), codec.encode_chunks(batch)]

    chunks_df = (
        with_text_columns(
            texts_df, "text", lambda: split_chunks, "chunks array<string>"
        )
        .select(explode(array_distinct("chunks")).alias("chunk"))
        .withColumns({"hash": xxhash64("chunk"), "bytes": octet_length("chunk")})
    )
    doc_freq = least("count", lit(_MAX_HOLDERS))
    repeated_df = chunks_df.groupBy("hash", "bytes").count().filter(col("count") > 1)
    ranked_df = repeated_df.withColumn(
        "rank", doc_freq * _TIE_BREAKS + pmod("hash", lit(_TIE_BREAKS))
    )
    with temporary(ranked_df, "shared-chunks") as chunk_stats_df:
        selected_df = chunk_stats_df.filter(
            col("rank") > _find_cutoff_rank(chunk_stats_df, shared_bytes)
        )
        join_keys = ["hash", "bytes"]
        shared_df = lookup_join(
            chunks_df, selected_df.select(*join_keys), join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        schema = "digest binary, words array<binary>"
        encoded_df = with_text_columns(
            shared_df, "chunk", make_encoder, schema, LOOKUP_BYTES
        )
        return encoded_df.select("digest", "words").toArrow().combine_chunks()


def hash_chunks(chunks: pa.StringArray) -> list[bytes]:
    """Return a 128-bit digest of each chunk."""
    return list(map(xxhash.xxh3_128_digest, as_list(chunks.cast(pa.binary()))))


def find_chunk_bounds(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the sorted chunk start offsets, followed by the length of ``data``."""
    # Each pass doubles the window of the polynomial hash ending at each byte.
    hashes = (data + np.uint32(1)) * np.uint32(_HASH_BASE)
    window = 1
    while window < WINDOW_BYTES:
        hashes[window:] += hashes[:-window] * np.uint32(
            pow(_HASH_BASE, window, 1 << 32)
        )
        window *= 2
    splits = np.flatnonzero(hashes <= 0xFFFFFFFF // chunk_bytes)
    has_full_window = (
        splits - offsets[np.searchsorted(offsets, splits, "right") - 1] >= WINDOW_BYTES
    )
    splits = splits[has_full_window & (data[splits] & 0xC0 != 0x80)]
    return np.union1d(splits[np.diff(splits, prepend=0) >= WINDOW_BYTES], offsets)


class ChunkCodec:
    """Encodes and decodes texts within a single Spark task."""

    def __init__(
        self,
        definition: str,
        chunk_bytes: int = 512,
        shared_chunks: pa.Table | None = None,
    ):
        self._tokenizer = load_tokenizer(definition)
        self._words = WordCache(_make_word_encoder(self._tokenizer))
        self._chunk_bytes = chunk_bytes
        self._shared = shared_chunks
        digests = as_list(shared_chunks["digest"]) if shared_chunks else []
        self._places = {digest: index for index, digest in enumerate(digests)}

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = buffers(texts)
        chunk_bounds = find_chunk_bounds(data, offsets, self._chunk_bytes)
        word_bounds = find_word_bounds(data, offsets)
        splits = np.setdiff1d(chunk_bounds, offsets)
        insert_indices = np.searchsorted(word_bounds, splits)
        is_mid_word = word_bounds[insert_indices] != splits
        piece_bounds = np.insert(
            word_bounds, insert_indices[is_mid_word], splits[is_mid_word]
        )
        draft = regroup(
            self._draft(split_at_offsets(data, chunk_bounds)).flatten(),
            piece_bounds,
            word_bounds,
        )
        return unpack(self._repair(data, offsets, word_bounds, draft, splits))

    def encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode each chunk independently and return the packed ids of its words."""
        data, offsets = buffers(chunks)
        bounds = find_word_bounds(data, offsets)
        list_offsets = np.searchsorted(bounds, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, self._words.look_up(split_at_offsets(data, bounds))
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into text."""
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(
                ids.offsets, self._tokens.take(ids.values)
            )
            return pc.binary_join(tokens, " ")
        texts = (self._tokenizer.decode(as_list(row.values), False) for row in ids)
        return pa.array(texts, pa.string())

    @cached_property
    def _tokens(self) -> pa.StringArray:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )

    def _draft(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode like ``encode_chunks``, but deduplicate chunks and look up the shared ones."""
        dict_array = pc.dictionary_encode(chunks)
        digests = hash_chunks(dict_array.dictionary)
        shared_indices = np.array(
            [self._places.get(digest, -1) for digest in digests], int
        )
        is_shared = shared_indices >= 0
        encoded = self.encode_chunks(dict_array.dictionary.filter(~is_shared))
        if is_shared.any():
            cached = (
                self._shared["words"].take(shared_indices[is_shared]).combine_chunks()
            )
            encoded = pa.concat_arrays([encoded, cached.cast(encoded.type)])
        order = np.argsort(np.argsort(is_shared, kind="stable"))
        return encoded.take(order[dict_array.indices.to_numpy()])

    def _repair(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        bounds: np.ndarray,
        draft: pa.BinaryArray,
        splits: np.ndarray,
    ) -> pa.BinaryArray:
        """Re-encode around the chunk boundaries in ``splits`` and return each text's packed ids.

        ``draft`` holds the provisional ids of the words delimited by ``bounds``. A re-encoded
        window replaces its words, and counts as a single word if it has to expand.
        """
        radius = 1
        while len(splits):
            start, end = _windows(bounds, offsets, splits, radius)
            edges = np.column_stack([bounds[start], bounds[end]])
            windows = as_list(split_at_offsets(data, edges.ravel())[::2])
            reencoded = list(map(pack, encode_each(self._tokenizer, windows)))
            prefix_matches = map(
                bytes.startswith, reencoded, as_list(draft.take(start))
            )
            suffix_matches = map(
                bytes.endswith, reencoded, as_list(draft.take(end - 1))
            )
            converged = np.array(list(zip(prefix_matches, suffix_matches))) | np.isin(
                edges, offsets
            )

            source_indices = np.arange(len(bounds))
            source_indices[start] = len(draft) + np.arange(len(start))
            start_counts = np.bincount(start + 1, minlength=len(bounds))
            keep_mask = (
                np.cumsum(start_counts - np.bincount(end, minlength=len(bounds))) == 0
            )
            draft = pa.concat_arrays([draft, pa.array(reencoded)]).take(
                source_indices[keep_mask][:-1]
            )
            bounds = bounds[keep_mask]
            splits = edges[~converged.all(axis=1), 0]
            radius = 2 * radius
        return regroup(draft, bounds, offsets)


def _make_word_encoder(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], Iterator[list[int]]]:
    pretokenize = make_fast_pretokenizer(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        pieces = list(map(pretokenize, words))
        fallback_words = [word for word, piece in zip(words, pieces) if not piece]
        fallback_ids = iter(encode_each(tokenizer, fallback_words))
        for piece in pieces:
            yield (
                [token.id for token in tokenize(piece)] if piece else next(fallback_ids)
            )

    return encode_words


def _windows(
    bounds: np.ndarray, offsets: np.ndarray, splits: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ranges extending ``radius`` words around each split's word, merging overlaps."""
    word_idx = np.searchsorted(bounds, splits, "right") - 1
    text_idx = np.searchsorted(offsets, splits, "right") - 1
    start = np.maximum(word_idx - radius, np.searchsorted(bounds, offsets[text_idx]))
    end = np.minimum(
        word_idx + 1 + radius, np.searchsorted(bounds, offsets[text_idx + 1])
    )
    is_disjoint = start[1:] >= end[:-1]
    return start[np.append(True, is_disjoint)], end[np.append(is_disjoint, True)]


def _find_cutoff_rank(chunk_stats_df: DataFrame, budget_bytes: int) -> int:
    """Return the highest rank whose chunks no longer fit in ``budget_bytes``, or -1 if all fit."""
    for rank, size in sorted(
        chunk_stats_df.groupBy("rank").sum("bytes").collect(), reverse=True
    ):
        budget_bytes -= size
        if budget_bytes < 0:
            return rank
    return -1
