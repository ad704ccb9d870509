"""Cluster symbols by return, risk and liquidity."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, get, lit, log1p, stddev_pop

from pricebars.functions.numeric import non_negative_volume
from pricebars.models.linear import Moments
from pricebars.operators.daily import get_daily_bars, with_returns
from pricebars.sources.scratch import materialize

FEATURES = ("mean_return", "volatility", "log_volume")
MIN_TASKS = 4
SYMBOLS_PER_TASK = 250_000


def compute_risk_profiles(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each symbol's mean and standard deviation of clipped returns, and log mean volume."""
    return (
        with_returns(get_daily_bars(bars, "volume"), clipped=True)
        .groupBy("symbol")
        .agg(
            count("return_1d").alias("num_returns"),
            avg("return_1d").alias("mean_return"),
            stddev_pop("return_1d").alias("volatility"),
            log1p(avg(non_negative_volume(col("volume")))).alias("log_volume"),
        )
        .filter(col("num_returns") >= min_returns)
        .drop("num_returns")
    )


def cluster_by_risk(bars: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Run k-means on the standardised risk profiles. Cluster 0 is the least volatile."""
    profiles = materialize(compute_risk_profiles(bars), "profiles")
    moments = Moments.of(profiles, FEATURES)
    if moments.count == 0:
        return profiles.withColumn("cluster_id", lit(0))

    feature_vector = array_to_vector(array(*moments.standardised().values()))
    features_df = profiles.withColumn("features", feature_vector)
    # Initial centroids are sampled per partition, so fix partitions and order for reproducibility.
    num_partitions = max(MIN_TASKS, moments.count // SYMBOLS_PER_TASK)
    train_df = features_df.repartition(num_partitions, "symbol").sortWithinPartitions(
        "symbol"
    )
    # Each iteration lowers the cost, so k-means converges without an iteration limit.
    max_iter = np.iinfo(np.int32).max
    kmeans = KMeans(
        k=num_clusters, seed=0, initSteps=num_clusters, maxIter=max_iter, tol=1e-3
    )
    model = kmeans.fit(train_df)

    volatilities = [
        centroid[FEATURES.index("volatility")] for centroid in model.clusterCenters()
    ]
    volatility_ranks = lit(np.argsort(np.argsort(volatilities)).tolist())
    cluster_id = get(volatility_ranks, "prediction").alias("cluster_id")
    return model.transform(features_df).select(*profiles.columns, cluster_id)
