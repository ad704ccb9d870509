"""Classify symbols as ETFs or stocks from their price behaviour."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    log1p,
    median,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from pricebars.functions.numeric import non_negative_volume, usable_price
from pricebars.models.linear import Moments, fit_logistic
from pricebars.operators.daily import get_daily_bars, with_returns
from pricebars.sources.scratch import materialize

# Prior scales for the weights. The main signal is that a fund is less volatile than its holdings.
FEATURE_PRIORS = {
    "typical_move": 0.5,
    "volatility": 0.15,
    "typical_range": 0.15,
    "log_volume": 0.05,
    "log_price": 0.05,
}

# Offset added before taking logs. It dampens smaller moves and avoids log(0) for a flat price.
MIN_MOVE = 0.001


def predict_etf_probability(
    bars: DataFrame, listings: DataFrame, min_returns: int = 60, num_folds: int = 5
) -> DataFrame:
    """Return each symbol's listed ``is_etf`` flag, if unambiguous, and predicted ``prob_etf``.

    Symbols are hashed into ``num_folds`` folds, each scored by a model trained on the others.
    Predictions are out-of-fold, so they can also be used to detect mislabelled symbols. Class
    weights are balanced during training to keep scores comparable across folds.
    """
    spark = bars.sparkSession
    labelled = _extract_features(bars, min_returns).join(
        _get_etf_labels(listings), "symbol", "left"
    )
    features_df = materialize(labelled, "behaviour")
    examples = features_df.withColumns(
        {
            **Moments.of(features_df, list(FEATURE_PRIORS)).standardised(),
            "fold": pmod(xxhash64("symbol"), lit(num_folds)),
            "is_fund": col("is_etf") == "Y",
        }
    )

    @inheritable_thread_target(spark)
    def score_fold(fold: int) -> Column:
        train_df = examples.filter(col("is_fund").isNotNull() & (col("fold") != fold))
        score = fit_logistic(train_df, FEATURE_PRIORS, "is_fund", balanced=True)
        return when(col("fold") == fold, score)

    with ThreadPoolExecutor(num_folds) as pool:
        scores = list(pool.map(score_fold, range(num_folds)))
    return examples.select("symbol", "is_etf", coalesce(*scores).alias("prob_etf"))


def _get_etf_labels(listings: DataFrame) -> DataFrame:
    flag = when(F.min("is_etf") == F.max("is_etf"), F.min("is_etf")).alias("is_etf")
    return listings.filter(col("is_etf").isin("Y", "N")).groupBy("symbol").agg(flag)


def _extract_features(bars: DataFrame, min_returns: int) -> DataFrame:
    daily_return = col("return_1d")
    daily_range = (usable_price(col("high")) - usable_price(col("low"))) / col("close")

    def safe_log(value: Column) -> Column:
        return log(coalesce(value, lit(0.0)) + MIN_MOVE)

    return (
        with_returns(get_daily_bars(bars, "high", "low", "volume"), clipped=True)
        .groupBy("symbol")
        .agg(
            count(daily_return).alias("num_returns"),
            safe_log(median(F.abs(daily_return))).alias("typical_move"),
            safe_log(stddev_pop(daily_return)).alias("volatility"),
            safe_log(avg(when(daily_range.between(0, 1), daily_range))).alias(
                "typical_range"
            ),
            avg(log1p(non_negative_volume(col("volume")))).alias("log_volume"),
            avg(log("close")).alias("log_price"),
        )
        .filter(col("num_returns") >= min_returns)
    )
