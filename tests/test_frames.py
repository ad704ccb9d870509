"""Tests for block-based rolling aggregates and recursive doubling against naive implementations."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricebars.functions.ragged import solve_linear_recurrence
from pricebars.operators.frames import (
    COUNT,
    MAX,
    MIN,
    SUM,
    RollingAggregate,
    trailing_window,
    with_rolling_aggregates,
)
from tests.comparing import assert_same_rows
from tests.samples import INF, NAN


@pytest.mark.parametrize("lengths", [(1,), (20, 50), (3, 47, 251)])
def test_rolling_aggregates_match_native_window_aggregates(spark, lengths):
    value = (
        when(col("id").between(100, 180), None)
        .when(col("id") == 700, NAN)
        .when(col("id") == 801, -INF)
        .otherwise(F.hash("id") % 100)
    )
    df = spark.range(1_000).withColumn("value", value)
    window = Window.partitionBy(col("id") % 2).orderBy("id")
    aggregates = {
        f"frame_{index}_{length}": RollingAggregate(reduction, "value", length)
        for index, reduction in enumerate([SUM, COUNT, MAX, MIN])
        for length in lengths
    }
    native_columns = {
        name: aggregate.reduction.over(
            "value", trailing_window(window, aggregate.length)
        )
        for name, aggregate in aggregates.items()
    }
    assert_same_rows(
        with_rolling_aggregates(df, window, aggregates), df.withColumns(native_columns)
    )


def test_linear_recurrence_resets_at_zero_coefficients():
    rng = np.random.default_rng(0)
    coefficients = rng.uniform(0.9, 1, 1_000)
    offsets = rng.normal(size=1_000)
    coefficients[[0, 1, 300, 999]] = 0
    expected = [0.0]
    for coefficient, offset in zip(coefficients, offsets):
        expected.append(coefficient * expected[-1] + offset)
    assert solve_linear_recurrence(coefficients, offsets) == pytest.approx(
        expected[1:], abs=1e-12
    )
