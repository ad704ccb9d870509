"""Apply NumPy kernels to a text column, with shared Arrow string utilities."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType

from pricebars.functions.names import column, get_unique_column_name
from pricebars.functions.ragged import Ragged

Kernel = Callable[[pa.StringArray], Sequence[pa.Array | np.ndarray]]

# Minimum row size assumed when slicing a batch, to account for per-row kernel memory overhead.
_MIN_ROW_BYTES = 2048

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying a kernel to slices of ``text_col``.

    ``kernel_factory`` is called once per task, and only the text column is sent to Python. To bound
    memory usage, the kernel receives about ``slice_bytes`` at a time; texts are never split. Nulls
    become empty strings and invalid UTF-8 becomes U+FFFD. Output columns overwrite existing columns
    with the same name.
    """
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for texts in _iter_slices(batch, slice_bytes):
                with _use_system_memory_pool():
                    results = pa.StructArray.from_arrays(list(kernel(texts)), names)
                yield results

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    kernel_udf = arrow_udf(apply_kernel, result_type).asNondeterministic()
    temp_col = get_unique_column_name(df, "_result")
    result_df = df.withColumn(
        temp_col, kernel_udf(make_valid_utf8(column(text_col).cast("string")))
    )
    return result_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based string offsets, ending with the total byte length."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, dtype: str = "string"
) -> pa.Array:
    """Split ``data`` into strings at ``offsets`` without copying the data buffer."""
    array_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.type_for_alias(dtype), len(offsets) - 1, array_buffers
    )


def as_list(strings: pa.Array) -> list:
    """Convert to a Python list, several times faster than ``strings.to_pylist()``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    counts = np.bincount(Ragged.of(parts).owners[is_word], minlength=len(texts))
    return parts.flatten().filter(is_word), Ragged(counts)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = pc.dictionary_encode(words)
    distinct = as_list(encoded.dictionary.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_shingles(
    words: np.ndarray, shape: Ragged, width: int
) -> tuple[np.ndarray, Ragged]:
    """Combine word hashes into a hash for each shingle of ``width`` words.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    positions = shape.positions
    remaining = np.repeat(shape.lengths, shape.lengths) - positions
    hashes = words.copy()
    for offset in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes[:-offset] += words[offset:] * (remaining[:-offset] > offset)
    counts = np.maximum(shape.lengths - width + 1, shape.lengths > 0)
    return hashes[(remaining >= width) | (positions == 0)], Ragged(counts)


@contextmanager
def _use_system_memory_pool() -> Iterator[None]:
    """Make Arrow share NumPy's allocator, as separate pools would each retain their peak memory."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.StringArray]:
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].fill_null("").cast(pa.string())
