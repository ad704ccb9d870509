"""Covariance and correlation matrices for the most traded symbols."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, least, lit, sqrt, when, year

from pricebars.functions.numeric import MIN_VARIANCE, non_negative_volume
from pricebars.operators.daily import get_daily_bars, get_daily_returns, pack_histories

# Sufficient statistics over a pair's common dates: the day count and the sums of the returns
# a and b, their squares and their product.
_SUM_COLUMNS = ("days", "a", "b", "aa", "bb", "ab")


def get_most_traded_symbols(bars: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` symbols by total turnover (close * volume), breaking ties by symbol."""
    turnover = col("close") * non_negative_volume(col("volume"))
    packed = pack_histories(
        get_daily_bars(bars, "volume").withColumn("value", turnover), "value"
    )
    # Sum in date order so that identical histories produce bitwise-identical totals.
    total = aggregate("value", lit(0.0), lambda acc, value: acc + value)
    ranked = packed.select("symbol", total.alias("turnover")).orderBy(
        desc("turnover"), "symbol"
    )
    return ranked.limit(top_n)


def compute_correlation_matrix(
    bars: DataFrame, size: int = 200, min_days: int = 60
) -> DataFrame:
    """Compute pairwise covariance and correlation of the most traded symbols over common dates.

    Each year's returns form a small matrix, so matrix products give the sums for all pairs at once.
    """
    symbols = [row.symbol for row in get_most_traded_symbols(bars, size).collect()]
    schema = "symbol_a string, symbol_b string, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    sums = (
        get_daily_returns(bars.filter(col("symbol").isin(symbols)), clipped=True)
        .select("symbol", "date", "return_1d", year("date").alias("year"))
        .groupBy("year")
        .applyInArrow(_compute_pairwise_sums, schema)
        .groupBy("symbol_a", "symbol_b")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter(col("days") >= min_days)
    )
    a, b, aa, bb, ab = (col(name) / col("days") for name in _SUM_COLUMNS[1:])
    covariance = ab - a * b
    variance_a = aa - a * a
    variance_b = bb - b * b
    has_variance = least(variance_a, variance_b) >= MIN_VARIANCE
    return sums.select(
        "symbol_a",
        "symbol_b",
        col("days").cast("bigint").alias("num_days"),
        covariance.alias("covariance"),
        when(has_variance, covariance / sqrt(variance_a * variance_b)).alias(
            "correlation"
        ),
    )


def _compute_pairwise_sums(returns: pa.Table) -> pa.Table:
    symbols = returns["symbol"].unique().sort()
    dates, row_idx = np.unique(returns["date"].to_numpy(), return_inverse=True)
    col_idx = pc.index_in(returns["symbol"], symbols).to_numpy()
    values, mask = np.zeros((2, len(dates), len(symbols)))
    values[row_idx, col_idx] = returns["return_1d"].to_numpy()
    mask[row_idx, col_idx] = 1

    days = mask.T @ mask
    sum_a = values.T @ mask
    sum_aa = (values**2).T @ mask
    sums = dict(
        zip(_SUM_COLUMNS, (days, sum_a, sum_a.T, sum_aa, sum_aa.T, values.T @ values))
    )
    a, b = np.nonzero(np.triu(days, 1))
    pairs = {"symbol_a": symbols.take(a), "symbol_b": symbols.take(b)}
    return pa.table(pairs | {name: matrix[a, b] for name, matrix in sums.items()})
