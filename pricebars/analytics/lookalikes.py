"""All-pairs similarity search for symbols with near-identical returns, such as share classes."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_count, col, count, explode, get, size

from pricebars import settings
from pricebars.functions.ragged import flat, align_to_calendar
from pricebars.operators.daily import get_daily_returns, pack_histories
from pricebars.operators.joins import lookup_join
from pricebars.operators.tiles import compare_in_tiles
from pricebars.sources.scratch import materialize

_SKETCH_WORDS = 4

# Number of symbols and dates projected at a time, which bounds memory usage per task.
_BLOCK_SIZE = 2048


def find_similar_pairs(
    bars: DataFrame,
    threshold: float = 0.9,
    min_nonzero_returns: int = 60,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Find symbol pairs whose date-aligned returns have cosine similarity >= ``threshold``.

    Random-hyperplane LSH (Charikar, 2002) buckets similar vectors, and only those candidates are
    compared exactly, so there are no false positives. The false negative rate is ``miss_rate`` for
    pairs at the threshold and lower for more similar pairs.
    """
    nonzero_returns = get_daily_returns(bars, clipped=True).filter(
        col("return_1d") != 0
    )
    packed = pack_histories(nonzero_returns, "return_1d").filter(
        size("date") >= min_nonzero_returns
    )
    vectors = materialize(packed.withColumnRenamed("symbol", "item"), "vectors")

    # Longer bucket keys limit random collisions as the symbol count grows; more bands restore recall.
    mismatch_prob = math.acos(threshold) / math.pi
    band_bits = min(max(vectors.count().bit_length() + 4, 12), 30)
    num_bands = math.ceil(-math.log(miss_rate) / (1 - mismatch_prob) ** band_bits)
    signatures = vectors.select(
        "item", _lsh_signature(num_bands, band_bits).alias("signature")
    )
    signatures = materialize(signatures.select("item", "signature.*"), "signatures")

    return compare_in_tiles(
        vectors,
        materialize(
            _filter_candidate_buckets(signatures, mismatch_prob), "memberships"
        ),
        partial(_find_similar_pairs_in_tiles, threshold=threshold),
        "symbol_a string, symbol_b string, similarity double",
    )


def _lsh_signature(num_bands: int, band_bits: int) -> Column:
    """Compute a vector's random-hyperplane signature: a bucket per band and a short ``sketch``."""
    sketch_bits = 64 * _SKETCH_WORDS
    num_planes = sketch_bits + num_bands * band_bits

    def generate_normals(day: int) -> np.ndarray:
        # Seeding by date gives every task the same hyperplanes without sharing a calendar.
        return np.random.default_rng(day % (1 << 32)).standard_normal(
            num_planes, dtype=np.float32
        )

    def hash_block(dates: pa.Array, returns: pa.Array) -> pa.Array:
        calendar = np.unique(flat(dates))
        projections = np.zeros((len(dates), num_planes), dtype=np.float32)
        for block in np.array_split(calendar, 1 + len(calendar) // _BLOCK_SIZE):
            normals = np.array(
                [generate_normals(day) for day in block.astype(np.int64)]
            )
            projections += (
                align_to_calendar(dates, returns, block).astype(np.float32) @ normals
            )
        sign_bits = projections > 0
        sketch = np.packbits(sign_bits[:, :sketch_bits], axis=1).view(np.int64)
        bit_weights = 1 << np.arange(band_bits, dtype=np.int32)
        keys = (
            sign_bits[:, sketch_bits:].reshape(-1, num_bands, band_bits) @ bit_weights
        )
        buckets = keys + (np.arange(num_bands) << band_bits)
        return pa.StructArray.from_arrays(
            [list(buckets), list(sketch)], ["buckets", "sketch"]
        )

    @arrow_udf("buckets array<bigint>, sketch array<bigint>")
    def hash_vectors(dates: pa.Array, returns: pa.Array) -> pa.Array:
        blocks = (
            slice(start, start + _BLOCK_SIZE)
            for start in range(0, len(dates), _BLOCK_SIZE)
        )
        return pa.concat_arrays(
            [hash_block(dates[block], returns[block]) for block in blocks]
        )

    return hash_vectors("date", "return_1d")


def _filter_candidate_buckets(signatures: DataFrame, mismatch_prob: float) -> DataFrame:
    """Keep ``item``, ``bucket`` rows where another sketch in the bucket is close in Hamming distance.

    A semi join avoids materializing pairs. Oversized buckets skip the filter and are kept in full.
    """
    members = signatures.select("item", "sketch", explode("buckets").alias("bucket"))
    large_buckets = members.groupBy("bucket").agg(count("*").alias("crowd"))
    large_buckets = large_buckets.filter(
        col("crowd") > settings.TILE_SIZE.of(signatures.sparkSession)
    )
    flagged = lookup_join(
        members, materialize(large_buckets, "crowds"), ["bucket"], spread_by=["item"]
    )

    small_buckets = flagged.filter(col("crowd").isNull())
    other_members = small_buckets.toDF(
        *(f"other_{name}" for name in small_buckets.columns)
    )
    hamming_distance = sum(
        bit_count(get("sketch", word).bitwiseXOR(get("other_sketch", word)))
        for word in range(_SKETCH_WORDS)
    )
    expected = 64 * _SKETCH_WORDS * mismatch_prob
    is_close = hamming_distance <= expected + 4.5 * math.sqrt(
        expected * (1 - mismatch_prob)
    )
    join_conditions = [
        col("bucket") == col("other_bucket"),
        col("item") != col("other_item"),
    ]
    candidates = small_buckets.join(
        other_members, [*join_conditions, is_close], "left_semi"
    )
    return candidates.unionByName(flagged.filter(col("crowd").isNotNull())).select(
        "item", "bucket"
    )


def _find_similar_pairs_in_tiles(
    left: pa.Table, right: pa.Table, threshold: float
) -> pa.Table:
    calendar = np.union1d(flat(left["date"]), flat(right["date"]))

    def to_unit_vectors(tile: pa.Table) -> np.ndarray:
        vectors = align_to_calendar(tile["date"], tile["return_1d"], calendar)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    similarities = to_unit_vectors(left) @ to_unit_vectors(right).T
    is_match = similarities >= threshold
    a, b = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
    pair_symbols = left["item"].take(a), right["item"].take(b)
    return pa.table(
        {
            "symbol_a": pc.min_element_wise(*pair_symbols),
            "symbol_b": pc.max_element_wise(*pair_symbols),
            "similarity": np.minimum(similarities[a, b], 1.0),
        }
    )
