"""Per-symbol risk metrics: drawdowns, yearly tail risk and market beta."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    product,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    when,
    year,
)

from pricebars.functions.numeric import MIN_VARIANCE
from pricebars.operators.daily import (
    get_daily_bars,
    get_daily_returns,
    history_window,
    expanding_window,
    full_history_window,
    with_bar_number,
)
from pricebars.operators.frames import SUM, RollingAggregate, with_rolling_aggregates
from pricebars.operators.joins import broadcast_calendar
from pricebars.schema import DAY_KEY

SESSIONS_PER_YEAR = 252


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    close, date = col("close"), col("date")
    prior_peak = F.max(close).over(
        history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_peak = coalesce(close > col("earlier_peak"), lit(True))
    drawdowns = (
        get_daily_bars(bars)
        .withColumn("earlier_peak", prior_peak)
        .withColumn("peak", greatest("earlier_peak", close))
        .withColumn(
            "peak_date", F.max(when(is_new_peak, date)).over(expanding_window())
        )
        .withColumn("change", close / col("peak") - 1)
    )
    trough = col("trough")
    is_recovered = (date > trough.date) & (close >= trough.peak)
    trough_candidate = when(
        col("change") < 0, struct("change", "date", "peak", "peak_date")
    )
    return (
        drawdowns.withColumn(
            "trough", F.min(trough_candidate).over(full_history_window())
        )
        .groupBy("symbol")
        .agg(
            coalesce(-F.min(trough.change), lit(0.0)).alias("max_drawdown"),
            F.min(trough.peak_date).alias("peak_date"),
            F.min(trough.date).alias("trough_date"),
            F.min(when(is_recovered, date)).alias("recovery_date"),
        )
    )


def compute_yearly_risk_profile(bars: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute growth, annualised volatility and tail risk per symbol and year.

    The tail is the worst ``ceil(n / tail_divisor)`` of the year's ``n`` returns. Its maximum is
    the ``value_at_risk`` and its mean is the ``expected_shortfall``.
    """
    daily_return = col("return_1d")
    rank_window = Window.partitionBy("symbol", "year").orderBy(daily_return)
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_tail = (row_number().over(rank_window) - 1) * tail_divisor < count("*").over(
        year_window
    )
    return (
        get_daily_returns(bars)
        .withColumn("year", year("date"))
        .withColumn("tail_return", when(in_tail, daily_return))
        .groupBy("symbol", "year")
        .agg(
            count("*").alias("num_returns"),
            product(1 + daily_return).alias("growth"),
            avg(daily_return).alias("mean_return"),
            (stddev_pop(daily_return) * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "annual_volatility"
            ),
            F.max("tail_return").alias("value_at_risk"),
            avg("tail_return").alias("expected_shortfall"),
        )
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the mean of all symbols' returns on the same date."""
    market = returns.groupBy("date").agg(avg("return_1d").alias("market_return"))
    return returns.join(broadcast_calendar(market), "date")


def compute_market_betas(bars: DataFrame, window: int = 60) -> DataFrame:
    """Compute rolling beta and correlation to the equal-weighted market over ``window`` returns."""
    returns = with_market_return(get_daily_returns(bars, clipped=True))
    asset = col("return_1d")
    market = col("market_return")
    terms = {
        "x": asset,
        "y": market,
        "xx": asset * asset,
        "yy": market * market,
        "xy": asset * market,
    }
    paired = with_bar_number(returns.withColumns(terms))
    sums = with_rolling_aggregates(
        paired,
        history_window(),
        {name: RollingAggregate(SUM, name, window) for name in terms},
    )

    x, y, xx, yy, xy = (col(name) / window for name in terms)
    covariance = xy - x * y
    asset_variance, market_variance = (
        when(v >= MIN_VARIANCE, v) for v in (xx - x * x, yy - y * y)
    )
    return sums.filter(col("bar_number") >= window).select(
        *DAY_KEY,
        market,
        (covariance / market_variance).alias("beta"),
        (covariance / sqrt(asset_variance * market_variance)).alias("correlation"),
    )
