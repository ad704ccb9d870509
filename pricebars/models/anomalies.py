"""Detect anomalous bars that pass the static quality rules, such as a price off by a factor of 10.

Features measure how each bar deviates from neighbouring days. A multivariate Gaussian fitted to all
bars captures the typical scale and correlation of these deviations. A bar's anomaly score is its
Mahalanobis distance under that model.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from pricebars.analytics.quality import violates_any_rule
from pricebars.models.linear import Moments, weighted_sum
from pricebars.operators.daily import (
    get_daily_bars,
    history_window,
    symbol_geometric_mean,
    full_history_window,
    with_returns,
)
from pricebars.operators.joins import lookup_join
from pricebars.operators.series import Series, with_rank
from pricebars.schema import DAY_KEY
from pricebars.sources.scratch import materialize

FEATURES = (
    "close_spike",
    "adjustment_spike",
    "open_to_close",
    "range",
    "trend_gap",
    "volume",
)

NEIGHBOURS = 10

# Minimum volatility for any symbol, and an extra allowance that shrinks as its history grows.
VOLATILITY_FLOOR = 0.002
UNKNOWN_VOLATILITY = 0.05

# Added to each feature's variance so that rounding noise is not flagged as anomalous.
VARIANCE_FLOOR = 0.05


def score_bars(bars: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return the ``score`` and most anomalous feature of each bar that passes the quality rules.

    Bars scoring above ``threshold`` get a ``review_rank``, where 1 is the most anomalous. Bars
    superseded by a later load (``is_replaced``) no longer affect results, so they rank after all
    current bars. The model is refitted without outliers so that large errors do not mask smaller
    ones.
    """
    features_df = materialize(_extract_features(bars), "features")
    moments = Moments.of(features_df, FEATURES)
    for _ in range(2):
        moments = Moments.of(
            features_df.filter(_distance(moments) <= threshold), FEATURES
        )

    stddevs = np.sqrt(np.diag(moments.covariance) + VARIANCE_FLOOR)
    z_scores = [
        struct(F.abs(col(name) - mean) / stddev, lit(name).alias("feature"))
        for name, mean, stddev in zip(FEATURES, moments.mean.tolist(), stddevs.tolist())
    ]
    scored = features_df.select(
        "bar_id",
        *DAY_KEY,
        "close",
        "is_replaced",
        _distance(moments).alias("score"),
        greatest(*z_scores).feature.alias("main_reason"),
    )
    is_suspect = col("score") > threshold
    scored = scored.withColumn("is_suspect", is_suspect)
    outliers = scored.filter(is_suspect).withColumn("trust", -col("score"))
    review_order = Series(("is_suspect",), ("is_replaced", "trust", "bar_id"))
    ranked = with_rank(
        materialize(outliers, "suspects"), review_order, "review_rank", "size"
    )
    inliers = scored.filter(~is_suspect)
    return ranked.drop("trust", "size").unionByName(inliers, allowMissingColumns=True)


def _distance(moments: Moments) -> Column:
    covariance = moments.covariance + VARIANCE_FLOOR * np.eye(len(FEATURES))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    feature_cols = [col(name) for name in FEATURES]
    whitened = [
        weighted_sum(weights[: index + 1], feature_cols, -weights @ moments.mean)
        for index, weights in enumerate(whitening)
    ]
    return sqrt(sum(component**2 for component in whitened))


def _extract_features(bars: DataFrame) -> DataFrame:
    """Compute features for each valid bar, scaling price differences by local volatility."""
    valid_bars = bars.filter(~violates_any_rule())
    latest_loads = bars.groupBy(*DAY_KEY).agg(F.max("bar_id").alias("last_load"))
    stats = materialize(
        _compute_neighbour_stats(valid_bars).join(latest_loads, list(DAY_KEY)),
        "surroundings",
    )
    joined = lookup_join(
        _with_log_columns(valid_bars), stats, DAY_KEY, "inner", ["bar_id"]
    )
    volatility = col("volatility")
    features = (
        _spike_magnitude("log_close", "close") / volatility,
        _spike_magnitude("log_factor", "factor") / volatility,
        (col("log_close") - log("open")) / volatility,
        (log("high") - log("low")) / volatility,
        _spike_magnitude("log_close", "average") / volatility,
        when(col("volume") > 0, _spike_magnitude("log_volume", "volume")).otherwise(
            0.0
        ),
    )
    feature_cols = (feature.alias(name) for name, feature in zip(FEATURES, features))
    is_replaced = (col("bar_id") < col("last_load")).alias("is_replaced")
    return joined.select("bar_id", *DAY_KEY, "close", is_replaced, *feature_cols)


def _compute_neighbour_stats(bars: DataFrame) -> DataFrame:
    """Compute ``_before`` and ``_after`` window means and local volatility per symbol and date."""
    daily = _with_log_columns(
        with_returns(get_daily_bars(bars, "adj_close", "volume"), clipped=True)
    )

    def window_mean(name: str, start: int, end: int) -> Column:
        return avg(name).over(history_window().rowsBetween(start, end))

    stats = {}
    for name, column, days in [
        ("close", "log_close", 1),
        ("factor", "log_factor", 1),
        ("average", "log_close", NEIGHBOURS),
        ("volume", "log_volume", NEIGHBOURS),
    ]:
        stats[f"{name}_before"] = window_mean(column, -days, -1)
        stats[f"{name}_after"] = window_mean(column, 1, days)
    # A bad close corrupts both the current and the next return, so exclude both from the windows.
    local_vol = least(
        window_mean("move", -NEIGHBOURS, -1), window_mean("move", 2, NEIGHBOURS + 1)
    )
    floor = VOLATILITY_FLOOR + UNKNOWN_VOLATILITY / count("*").over(
        full_history_window()
    )
    stats["volatility"] = greatest(local_vol, symbol_geometric_mean(col("move")), floor)
    return daily.withColumn("move", F.abs("return_1d")).select(
        *DAY_KEY, *(value.cast("float").alias(name) for name, value in stats.items())
    )


def _with_log_columns(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {
            "log_close": log("close"),
            "log_factor": log("adj_close") - log("close"),
            "log_volume": log("volume"),
        }
    )


def _spike_magnitude(column: str, prefix: str) -> Column:
    """Return the signed distance of ``column`` outside the range of its before and after values.

    The result is 0 for a level shift, such as a stock split, and large only for a transient spike.
    """
    bounds = f"{prefix}_before", f"{prefix}_after"
    return col(column) - least(greatest(column, least(*bounds)), greatest(*bounds))
