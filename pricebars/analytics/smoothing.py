"""Exponentially smoothed indicators, where each value depends on all earlier bars.

These recurrences cannot be expressed with a window frame. Each symbol's daily history is collected
into an array, and a vectorised UDF smooths a batch of symbols at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    sequence,
    size,
    try_divide,
)

from pricebars.functions.numeric import usable_price
from pricebars.functions.ragged import Ragged, flat, solve_linear_recurrence
from pricebars.operators.daily import (
    get_daily_bars,
    history_window,
    pack_histories,
    unpack_histories,
)
from pricebars.schema import DAY_KEY


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""
    output_cols = [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"]

    @arrow_udf(_build_array_schema(output_cols))
    def macd_udf(closes: pa.Array) -> pa.Array:
        shape = Ragged.of(closes)
        values, positions = flat(closes), shape.positions
        fast_ema, slow_ema = (
            _smooth(values, positions, 2 / (span + 1)) for span in (fast, slow)
        )
        macd_line = fast_ema - slow_ema
        lines = [
            fast_ema,
            slow_ema,
            macd_line,
            _smooth(macd_line, positions, 2 / (signal + 1)),
        ]
        return pa.StructArray.from_arrays(
            [shape.lists(line) for line in lines], output_cols
        )

    packed_df = pack_histories(get_daily_bars(bars), "close").withColumn(
        "lines", macd_udf("close")
    )
    return unpack_histories(packed_df.select(*DAY_KEY, "close", "lines.*"))


def compute_rsi_and_atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the relative strength index and average true range after a ``period``-bar warm-up."""
    value_cols = ["gain", "loss", "true_range"]

    @arrow_udf("array<double>")
    def smooth_udf(values: pa.Array) -> pa.Array:
        shape = Ragged.of(values)
        return shape.lists(
            _smooth(flat(values), shape.positions, 1 / period, mean_of=period)
        )

    close = col("close")
    prev_close = col("previous")
    range_prices = [
        usable_price(col("high")),
        usable_price(col("low")),
        close,
        prev_close,
    ]
    changes_df = (
        get_daily_bars(bars, "high", "low")
        .withColumn("previous", lag(close).over(history_window()))
        .filter(prev_close.isNotNull())
        .select(
            *DAY_KEY,
            greatest(close - prev_close, lit(0.0)).alias("gain"),
            greatest(prev_close - close, lit(0.0)).alias("loss"),
            (greatest(*range_prices) - least(*range_prices)).alias("true_range"),
        )
    )
    packed_df = pack_histories(changes_df, *value_cols).withColumns(
        {name: smooth_udf(name) for name in value_cols}
    )
    smoothed_df = unpack_histories(
        packed_df.withColumn("move", sequence(lit(1), size("date")))
    )
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return smoothed_df.filter(col("move") >= period).select(
        *DAY_KEY,
        coalesce(rsi, lit(50.0)).alias(f"rsi_{period}"),
        col("true_range").alias(f"atr_{period}"),
    )


def _smooth(
    values: np.ndarray, positions: np.ndarray, rate: float, mean_of: int = 1
) -> np.ndarray:
    """Exponentially smooth each series by ``rate``, seeded with the mean of its first values."""
    weight = np.where(positions < mean_of, 1 / (positions + 1), rate)
    return solve_linear_recurrence(1 - weight, weight * values)


def _build_array_schema(names: list[str]) -> str:
    return ", ".join(f"{name} array<double>" for name in names)
