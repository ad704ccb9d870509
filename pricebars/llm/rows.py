"""Helpers for hashing, packing and sampling the rows of a DataFrame with an arbitrary schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    md5,
    pmod,
    row_number,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from pricebars.operators.joins import lookup_join
from pricebars.sources.scratch import materialize

_HASH_RANGE = 1 << 62

# The initial filter oversamples by this factor, so the sample rarely falls short of the limit.
_OVERSAMPLING = 1.25


def digest(text: Column) -> Column:
    """Return the 128-bit MD5 digest of a text, treating null as an empty string."""
    return unhex(md5(coalesce(text, lit(""))))


def row_digest(text: Column, *other_cols: Column) -> Column:
    """Return a 128-bit digest of a text and other columns of any type, including nulls."""
    values = (
        value.alias(f"_{index}") for index, value in enumerate([md5(text), *other_cols])
    )
    return digest(to_json(struct(*values), {"timeZone": "UTC"}))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns``, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_rows(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo ``pack_rows``. Each of ``results`` replaces the same-named column or is appended."""
    result_cols = {
        name.lower(): result.alias(name) for name, result in (results or {}).items()
    }
    names = df.schema["row"].dataType.names
    row_cols = [
        result_cols.pop(name.lower(), col("row").getField(name).alias(name))
        for name in names
    ]
    return df.select(*row_cols, *result_cols.values())


def sample_per_label(df: DataFrame, value_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct values per non-null ``label``, ranked from 1 in ``place``.

    Sampling uses a hash of ``value_col``, so the result does not depend on partitioning. Rows above
    the hash threshold are filtered out map-side; only the remaining rows are shuffled.
    """
    labelled = df.select("label", value_col).filter(col("label").isNotNull())
    fraction = lit(_OVERSAMPLING * limit) / approx_count_distinct(xxhash64(value_col))
    fractions = materialize(
        labelled.groupBy("label").agg(fraction.alias("chance")), "label-chances"
    )
    normalized_hash = pmod(xxhash64(value_col), lit(_HASH_RANGE)) / _HASH_RANGE
    return (
        lookup_join(labelled, fractions, ["label"], "inner")
        .filter(normalized_hash < col("chance"))
        .select("label", value_col)
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("label").orderBy(normalized_hash)),
        )
        .filter(col("place") <= limit)
    )
