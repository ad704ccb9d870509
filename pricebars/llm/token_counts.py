"""Compute exact BPE token counts for every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the BPE
encoding of that pair's bytes. A prefix's encoding is therefore that of a shorter prefix plus the
only compatible next token, so a single left-to-right pass yields all counts. Storing the counts
alongside the text reduces truncation and token budget queries to array lookups.
"""

import json
import re
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    get,
    least,
    left,
    lit,
    reverse,
    size,
    transform,
    when,
)

from pricebars.functions.ragged import Ragged, flat
from pricebars.llm.texts import buffers, split_at_offsets, with_text_columns
from pricebars.llm.vocabulary import (
    LOOKUP_BYTES,
    WHITE_SPACE,
    WordCache,
    load_tokenizer,
    make_fast_pretokenizer,
    read_tokenizer_definition,
    regroup,
    unpack,
    find_word_bounds,
)

# Suffixes that byte-level tokenizers treat as a single pre-token only when complete.
_CONTRACTIONS = ("'re", "'ve", "'ll")

_BLANK_RUN = re.compile(f"[{WHITE_SPACE}]{{2,}}")
_CACHED_PAIRS = 1 << 17
_MAX_SHARED_BYTES = 32


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str, *, text: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, where element i is the token count of the first i + 1 characters.

    Each count matches the tokenizers library's output for that prefix alone, without added special
    tokens. Counts are not monotonic, as a whole word may need fewer tokens than its prefix. Raises
    ``ValueError`` unless the tokenizer is plain byte-level BPE.

    All rows are preserved, including duplicates. Null or empty text yields an empty array. Only the
    text column is read, and any existing ``prefix_tokens`` column is overwritten.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def make_kernel():
        counter = PrefixCounter(broadcast_definition.value)
        cache = WordCache(lambda new_words: map(counter.steps, new_words))
        return lambda texts: [compute_prefix_counts(texts, cache)]

    return with_text_columns(
        docs, text, make_kernel, "prefix_tokens array<int>", LOOKUP_BYTES
    )


def tokens_in_prefix(counts: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters (the whole text if shorter)."""
    index = least(lit(num_chars), size(counts)).cast("int") - 1
    return coalesce(get(counts, index), lit(0))


def total_tokens(counts: Column) -> Column:
    """Return the token count of the whole text."""
    return tokens_in_prefix(counts, size(counts))


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    fits = array_append(transform(reverse(counts), lambda count: count <= budget), True)
    excess = when(total_tokens(counts) <= budget, 0).otherwise(
        array_position(fits, True) - 1
    )
    return (size(counts) - excess).cast("int")


def truncate_to_tokens(text: Column, counts: Column, budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return left(text, longest_prefix_within(counts, budget))


def compute_prefix_counts(texts: pa.StringArray, words: WordCache) -> pa.ListArray:
    """Compute each text's prefix counts as cumulative sums of the deltas cached in ``words``."""
    data, offsets = buffers(texts)
    bounds = find_word_bounds(data, offsets)
    deltas = unpack(
        regroup(words.look_up(split_at_offsets(data, bounds)), bounds, offsets)
    )
    shape = Ragged.of(deltas)
    sums = np.cumsum(np.append(np.int32(0), flat(deltas)), dtype=np.int32)
    return shape.lists(sums[1:] - np.repeat(sums[shape.starts], shape.lengths))


class PrefixCounter:
    """Counts the tokens in every prefix of a word."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        model = tokenizer.model
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = frozenset(tokenizer.get_vocab(with_added_tokens=False))

        @lru_cache(_CACHED_PAIRS)
        def is_valid_pair(previous: str, token: str) -> bool:
            expected = [previous, token] if previous else [token]
            return [
                actual.value for actual in model.tokenize(previous + token)
            ] == expected

        self._may_follow = is_valid_pair
        self._spell = make_fast_pretokenizer(tokenizer)
        # DP table for the previous pre-token: last token, token count and count delta per prefix.
        self._piece = ""
        self._last_tokens = [""]
        self._counts = [0]
        self._steps = []

    def steps(self, word: str) -> list[int]:
        """Return the token count delta for each character."""
        if pretoken := self._spell(word):
            return self._piece_steps(pretoken, word)
        counts = self._any_word(word)
        return list(map(sub, counts, [0, *counts]))

    def _any_word(self, word: str) -> list[int]:
        counts, start = [0], 0
        # An incomplete special token is tokenized as ordinary text.
        for match in self._special.finditer(word):
            counts += self._ordinary(word[start : match.end() - 1], counts[start])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        return counts[1:] + self._ordinary(word[start:], counts[start])

    def _ordinary(self, text: str, initial_count: int) -> list[int]:
        """Return prefix counts, offset by ``initial_count``, for text without special tokens."""
        counts = [initial_count]
        for pretoken, (start, end) in self._split(text):
            counts[-1:] = accumulate(
                self._piece_steps(pretoken, text[start:end]), initial=counts[-1]
            )
            if pretoken in _CONTRACTIONS:
                counts[-2] = counts[-3] + 1
        # The last character of a whitespace run is split off, unless the run ends the prefix.
        for run in _BLANK_RUN.finditer(text):
            if run.end() < len(text):
                counts[run.end()] = self._ordinary(run.group(), counts[run.start()])[-1]
        return counts[1:]

    def _piece_steps(self, pretoken: str, text: str) -> list[int]:
        """Return per-character count deltas for ``text``, given its byte-level ``pretoken``."""
        deltas = self._fill_table(pretoken)
        if len(pretoken) == len(text):
            return deltas.copy()
        char_deltas = []
        for byte, delta in zip(text.encode(), deltas):
            char_deltas.append(
                delta + char_deltas.pop() if 0x80 <= byte < 0xC0 else delta
            )
        return char_deltas

    def _fill_table(self, pretoken: str) -> list[int]:
        """Return per-byte deltas, reusing DP rows for the prefix shared with the last pre-token."""
        vocab = self._vocabulary
        is_valid_pair = self._may_follow
        last_tokens = self._last_tokens
        counts = self._counts
        deltas = self._steps
        common_prefix = self._piece[:_MAX_SHARED_BYTES]
        while not pretoken.startswith(common_prefix):
            common_prefix = common_prefix[:-1]
        prefix_len, self._piece = len(common_prefix), pretoken
        del last_tokens[prefix_len + 1 :], counts[prefix_len + 1 :], deltas[prefix_len:]
        token = last_tokens[prefix_len]
        start = prefix_len - len(token)
        for position, byte in enumerate(pretoken[prefix_len:], prefix_len):
            # Try the common cases first: the byte extends the last token or starts a new one.
            if (extended := token + byte) in vocab and is_valid_pair(
                last_tokens[start], extended
            ):
                token = extended
            elif is_valid_pair(token, byte):
                token, start = byte, position
            else:
                for start in range(position - 1, -1, -1):
                    token = pretoken[start : position + 1]
                    if token in vocab and is_valid_pair(last_tokens[start], token):
                        break
                else:
                    raise ValueError(f"the vocabulary cannot spell {byte!r}")
            last_tokens.append(token)
            counts.append(counts[start] + 1)
            deltas.append(counts[-1] - counts[-2])
        return deltas


def _is_plain_byte_level(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        splitter.get("add_prefix_space"),
        *map(
            model.get,
            ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
        ),
        *(token["lstrip"] or token["single_word"] for token in config["added_tokens"]),
    ]
    return (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not any(unsupported)
    )
