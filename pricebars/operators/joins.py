"""Joins of a large, skewed table with a lookup table that may or may not be small."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pricebars import settings
from pricebars.functions.names import quote_names
from pricebars.operators.search import with_upper_bound_index
from pricebars.operators.series import MIN_SAMPLES_PER_PIECE, target_rows_per_piece
from pricebars.sources.scratch import materialize

_WORD_BYTES = 8

# Each Bloom filter row holds a header, a word index and a 64-bit word. Each key sets three bits.
_FILTER_ROW_BYTES = 3 * _WORD_BYTES
_BITS_PER_KEY = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    size_bytes = df.agg(F.sum(_bytes(struct("*"), df.schema))).first()[0] or 0
    return size_bytes <= settings.BROADCAST_BYTES.of(df.sparkSession)


def broadcast_calendar(calendar_df: DataFrame) -> DataFrame:
    """Mark a narrow table with one row per date for broadcast.

    Its size is bounded by the date range regardless of data volume: a century is 36,525 rows, and
    the full SQL date range is 3.7 million.
    """
    return broadcast(calendar_df)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Perform a left, inner, semi or anti join on ``join_keys``, handling skew in ``fact_df``.

    Broadcasts the lookup table if it fits the threshold, and otherwise uses ``salted_join``.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(fact_df, lookup_df, join_keys, how, spread_by)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table that grows with ``fact_df`` and is never broadcast.

    Fact rows with hot keys are salted across several tasks by a hash of ``spread_by`` (default:
    all columns), and the matching lookup rows are replicated for each salt.
    """
    join_keys = list(join_keys)
    return _join_with_salts(
        fact_df,
        lookup_df,
        join_keys,
        how,
        spread_by,
        _compute_hot_key_salts(fact_df, join_keys),
    )


def sparse_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``lookup_join``, for a wide fact table in which only a minority of rows match.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
    and the rows it rejects are never shuffled. Left and anti joins then read ``fact_df`` twice.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), join_keys, how)
    candidate_df, unmatched_df = _split_by_bloom_filter(
        fact_df, lookup_df.select(*join_keys)
    )
    joined_df = _join_with_salts(
        candidate_df,
        lookup_df,
        join_keys,
        how,
        spread_by,
        _compute_hot_key_salts(fact_df, join_keys),
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop rows with no matching key in ``wanted`` before a join, without shuffling ``df``.

    If ``wanted`` is too large to broadcast, a Bloom filter is used, so false positives may remain.
    """
    if not fits_broadcast(wanted):
        return _split_by_bloom_filter(df, wanted)[0]
    return df.join(broadcast(wanted), wanted.columns, "left_semi").select(
        *quote_names(df.columns)
    )


def as_of_join(
    fact_df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    date_col: str,
    valid_from_col: str,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join each fact row to the latest version of its key effective on or before its date.

    ``versions_df`` must have at most one row per key and ``valid_from_col`` date, so the date range
    bounds each key's timeline. Each fact row is joined to that timeline once and searches it,
    whereas a range join would pair the row with every version.
    """
    attribute_cols = [
        name for name in versions_df.columns if name not in (join_key, valid_from_col)
    ]
    timelines_df = (
        versions_df.dropna(subset=[join_key, valid_from_col])
        .groupBy(join_key)
        .agg(
            sort_array(collect_list(struct(valid_from_col, *attribute_cols))).alias(
                "_versions"
            )
        )
        .withColumn("_starts", col("_versions")[valid_from_col])
    )
    timelines_df = materialize(timelines_df, "timelines")
    max_versions = timelines_df.agg(F.max(size("_starts"))).first()[0] or 0
    joined_df = lookup_join(fact_df, timelines_df, [join_key], spread_by=spread_by)
    indexed_df = with_upper_bound_index(
        joined_df, "_started", col("_starts"), col(date_col), max_versions
    )
    current_version = get("_versions", col("_started") - 1).alias("_current")
    fact_cols = quote_names(fact_df.columns)
    return indexed_df.select(*fact_cols, current_version).select(
        *fact_cols, "_current.*"
    )


def _join_with_salts(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    spread_by: Sequence[str] | None,
    salts_df: DataFrame | None,
) -> DataFrame:
    # The hint stops Spark from broadcasting a lookup that only looks small because it compresses.
    if salts_df is None:
        return fact_df.join(lookup_df.hint("merge"), join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Struct equality is null-safe for its fields, so a hot null key is salted too.
        with_counts_df = df.join(salts_df, struct(*join_keys) == col("_key"), "left")
        return with_counts_df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_fact_df = add_salt(
        fact_df, pmod(xxhash64(*(spread_by or quote_names(fact_df.columns))), num_salts)
    )
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_fact_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _split_by_bloom_filter(
    df: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches by a Bloom filter of ``wanted``.

    The filter size is capped at the broadcast threshold. With the default threshold, the false
    positive rate is about 3% at 20 million keys and increases beyond that.
    """
    join_keys = wanted.columns
    if df.select(*join_keys).dtypes != wanted.dtypes:
        # Equal values of different types have different hashes.
        return df, df.limit(0)
    num_words = max(
        settings.BROADCAST_BYTES.of(df.sparkSession) // _FILTER_ROW_BYTES, 1
    )
    key_hash = xxhash64(*join_keys)
    bit_positions = (
        pmod(F.hash(key_hash, lit(seed)), lit(64)) for seed in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    word_index = pmod(key_hash, lit(num_words))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)

    bloom_df = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.join(
        broadcast(materialize(bloom_df, "bloom")), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )


def _compute_hot_key_salts(
    fact_df: DataFrame, join_keys: list[str]
) -> DataFrame | None:
    """Return the number of salts (``_salts``) for each hot key, or ``None`` if no key is hot.

    A hot key exceeds the target partition size and the partition count is capped, which bounds
    the size of the result.
    """
    spark = fact_df.sparkSession
    total_rows = fact_df.count()
    target_rows = target_rows_per_piece(spark, total_rows)
    if total_rows <= target_rows:
        return None
    fraction = min(1.0, MIN_SAMPLES_PER_PIECE / target_rows)
    hot_keys_df = (
        fact_df.select(struct(*join_keys).alias("_key"))
        .sample(fraction, seed=0)
        .groupBy("_key")
        .agg(ceil(count("*") / (fraction * target_rows)).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    # Collect so the sample is evaluated once and both sides of the join use the same salt counts.
    hot_keys_arrow = hot_keys_df.toArrow()
    return (
        broadcast(spark.createDataFrame(hot_keys_arrow, hot_keys_df.schema))
        if hot_keys_arrow.num_rows
        else None
    )


def _bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in a Spark row, in bytes."""
    word_size = lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        array_size = aggregate(
            value, word_size, lambda acc, x: acc + _bytes(x, data_type.elementType)
        )
        return word_size + coalesce(array_size, word_size)
    if isinstance(data_type, (StringType, BinaryType)):
        return word_size + coalesce(octet_length(value), lit(0))
    return word_size
