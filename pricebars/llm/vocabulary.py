"""Tokenizer loading, word splitting and caching, so a task tokenizes each distinct word once.

A word starts at a whitespace run, or at a comma or full stop that follows a letter from a to z.
Supported tokenizers encode the text on either side of such a boundary independently.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricebars.llm.texts import as_list, buffers, split_at_offsets

TOKENIZER_DIR = "TOKENIZER_DIR"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Per-task word cache limit, and the amount of text per lookup batch.
CACHE_BYTES = 32 << 20
LOOKUP_BYTES = 2 << 20

# Latin letters supported by the pre-tokenizer fast path.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x130)])
    if letter.isalpha()
)
_WORDS_PER_CALL = 4096
_WHITE_SPACE_BYTES = np.array([int.from_bytes(char.encode()) for char in WHITE_SPACE])
_PROBE_TEXT = "It's  one of the 12 345 items.\nNext:\n\n\tin the  end,\r\n(e.g. caf\xe9) \xa0 a.com "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR} to the folder that holds {name}")
    return os.path.join(directory, name)


def read_tokenizer_definition(path: str) -> str:
    """Read a BPE tokenizer file as a JSON string, with truncation and padding disabled.

    The file only needs to exist on the driver. Raises ``ValueError`` if the tokenizer is not BPE,
    uses dropout, or is found to produce tokens that depend on adjacent words.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    config = json.loads(definition)
    if config["model"]["type"] != "BPE" or config["model"]["dropout"]:
        raise ValueError(f"{path} is not a BPE tokenizer without dropout")

    text_ids, *ids_per_word = encode_each(
        tokenizer, [_PROBE_TEXT, *_words(_PROBE_TEXT)]
    )
    has_cross_word_token = any(
        token["rstrip"] or len(_words(f"a{token['content']}")) > 1
        for token in config["added_tokens"]
    )
    if has_cross_word_token or text_ids != sum(ids_per_word, []):
        raise ValueError(f"the tokens of {path} reach across words")
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with parallelism off by default, since Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def make_fast_pretokenizer(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a function that maps a plain word to its single pre-token, and other words to ``None``.

    Most words are plain (letters with an optional leading space), and normalising and splitting
    them costs several times more than the BPE merges. This fast path uses a precomputed per-letter
    translation table instead. It is disabled if the tokenizer does not keep all supported letters
    in one pre-token, or if a special token is itself a plain word.
    """

    def pretokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        splitter = tokenizer.pre_tokenizer
        return (
            [pretoken for pretoken, _ in splitter.pre_tokenize_str(normalised)]
            if splitter
            else [normalised]
        )

    char_map = {letter: "".join(pretokenize(letter)) for letter in _LETTERS}
    table = str.maketrans(
        char_map | {" ": "".join(pretokenize(" a")).removesuffix(char_map["a"])}
    )
    is_plain = re.compile(f" ?[{_LETTERS}]+").fullmatch
    probe_words = [f" {_LETTERS}", _LETTERS[::-1]]
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    is_single_pretoken = all(
        pretokenize(word) == [word.translate(table)] for word in probe_words
    )
    if not is_single_pretoken or any(map(is_plain, special_tokens)):
        return lambda word: None
    return lambda word: is_plain(word) and word.translate(table)


def encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode each text independently and return its token ids."""
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, _WORDS_PER_CALL)
    )
    return [encoding.ids for encoding in chain.from_iterable(encoded_batches)]


def find_word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted start offsets of all words and texts, followed by ``len(data)``."""
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # A whitespace run may have started earlier, with a two- or three-byte UTF-8 character.
    ambiguous = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    preceding = sum(
        data[ambiguous - lag].astype(np.int64) << 8 * (lag - 1) for lag in (1, 2, 3)
    )
    is_boundary[ambiguous] = ~np.isin(
        [preceding, preceding & 0xFFFF], _WHITE_SPACE_BYTES
    ).any(axis=0)
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary[1:-1] |= is_punctuation[1:] & (data[:-1] - np.uint8(ord("a")) < 26)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def pack(numbers: Sequence[int]) -> bytes:
    """Pack integers into four bytes each, since Arrow copies binary values faster than lists."""
    return array("i", numbers).tobytes()


def unpack(packed: pa.BinaryArray) -> pa.ListArray:
    """Decode binary values produced by ``pack`` into lists of integers."""
    data, offsets = buffers(packed)
    return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))


def regroup(
    packed: pa.BinaryArray, bounds: np.ndarray, wanted: np.ndarray
) -> pa.BinaryArray:
    """Concatenate values delimited by ``bounds`` into groups delimited by its subset ``wanted``."""
    data, offsets = buffers(packed)
    return split_at_offsets(data, offsets[np.searchsorted(bounds, wanted)], "binary")


class WordCache:
    """Caches the integers that ``compute`` returns for each word.

    Cache misses are passed to ``compute`` in sorted order. When full, the cache evicts its newer
    half, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    def look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the packed integers for each word, computing any that are not cached."""
        while self._words and self._words.nbytes + self._results.nbytes > CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        num_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_words = encoded.dictionary[num_cached:]
        order = pc.sort_indices(new_words).to_numpy()
        result_batches = (
            self._compute(
                as_list(new_words.take(order[start : start + _WORDS_PER_CALL]))
            )
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        results = pa.array(map(pack, chain.from_iterable(result_batches)), pa.binary())
        self._words = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, results.take(np.argsort(order))]
        )
        return self._results.take(encoded.indices[num_cached:])


def _words(text: str) -> list[str]:
    data, offsets = buffers(pa.array([text]))
    return as_list(split_at_offsets(data, find_word_bounds(data, offsets)))
