"""Queries that fit a model to the bars and apply it."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pricebars.models import (
    anomalies,
    clusters,
    factors,
    forecasts,
    funds,
    garch,
    regimes,
)
from pricebars.queries.inputs import listings, read_raw_bars

CUTOFF = datetime.date(2024, 1, 1)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return forecast and realised 20-bar forward volatility for bars on or after the cutoff."""
    return forecasts.forecast_volatility(read_raw_bars(spark, data_dir), cutoff)


def next_day_direction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict the probability of a higher next close for bars on or after the cutoff."""
    return forecasts.forecast_direction(read_raw_bars(spark, data_dir), cutoff)


def etf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each symbol is an ETF, using only price and volume features."""
    return funds.predict_etf_probability(
        read_raw_bars(spark, data_dir), listings(spark, data_dir)
    )


def risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by mean return, volatility and volume."""
    return clusters.cluster_by_risk(read_raw_bars(spark, data_dir))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast next-day volatility."""
    return garch.fit_garch(read_raw_bars(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loadings on the top three common return factors."""
    return factors.compute_factor_loadings(read_raw_bars(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each daily bar with its volatility regime: calm or turbulent."""
    return regimes.label_regimes(read_raw_bars(spark, data_dir))


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for bars that pass rule-based validation, and rank the outliers."""
    return anomalies.score_bars(read_raw_bars(spark, data_dir))
