"""Binary search in a sorted array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_upper_bound_index(
    df: DataFrame,
    output_col: str,
    sorted_values: Column,
    value: Column,
    max_length: int,
) -> DataFrame:
    """Add ``output_col``, the count of ``sorted_values`` <= ``value``, or 0 if either is null.

    The search is unrolled into one projection per step. Unlike ``filter`` or ``aggregate``, these
    compile into the same codegen stage as a preceding join, so the array is not copied per row.
    """
    index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        can_advance = get(sorted_values, index + (step - 1)) <= value
        df = df.withColumn(output_col, when(can_advance, index + step).otherwise(index))
    return df
