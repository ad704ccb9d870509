"""Linear models fitted on Spark and returned as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, covar_pop, exp, lit, when

from pricebars.functions.numeric import clip

# A standard deviation below this is rounding noise, so the column is treated as constant.
MIN_DEVIATION = 1e-12

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
MIN_EIGENVALUE = 1e-10

MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix for a set of columns."""

    columns: Sequence[str]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of non-null columns in a single pass. Empty input yields zeros."""
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        count, means, covariances = df.agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
        ).first()
        covariance = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, covariances):
            covariance[i, j] = covariance[j, i] = value or 0.0
        return cls(
            columns, count, np.array([value or 0.0 for value in means]), covariance
        )

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    def standardised(self) -> dict[str, Column]:
        """Return a z-score expression for each column. Constant columns map to 0."""
        column_stats = zip(self.columns, self.mean.tolist(), self.deviation.tolist())
        return {
            name: (col(name) - mean) / stddev if stddev > MIN_DEVIATION else lit(0.0)
            for name, mean, stddev in column_stats
        }


def weighted_sum(
    weights: Sequence[float], terms: Sequence[Column], offset: float = 0.0
) -> Column:
    """Return ``offset`` plus the dot product of ``weights`` and ``terms``."""
    return sum(
        (float(weight) * term for weight, term in zip(weights, terms)),
        lit(float(offset)),
    )


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit an OLS model and return its prediction column, null if there is no unique solution."""
    moments = Moments.of(df, [*features, label])
    scale = moments.deviation[:-1]
    if moments.count > len(features) and (scale > MIN_DEVIATION).all():
        correlation = moments.covariance[:-1, :-1] / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] > MIN_EIGENVALUE:
            coefficients = (
                np.linalg.solve(correlation, moments.covariance[:-1, -1] / scale)
                / scale
            )
            intercept = moments.mean[-1] - coefficients @ moments.mean[:-1]
            return weighted_sum(
                coefficients, [col(name) for name in features], intercept
            )
    return lit(None).cast("double")


def fit_logistic(
    df: DataFrame, prior_scales: Mapping[str, float], label: str, balanced: bool = False
) -> Column:
    """Fit a logistic regression on the boolean ``label`` and return its probability column.

    Probabilities are strictly between 0 and 1. ``prior_scales`` maps each feature to the expected
    magnitude of its coefficient. Coefficients are L2-regularised accordingly, so weak features
    overfit little on small datasets but still contribute on large ones. If ``balanced`` is set,
    both classes get the same total weight.
    """
    num_rows, num_positive = df.agg(F.count("*"), count_if(label)).first()
    if num_positive in (0, num_rows):
        return lit((num_positive + 1) / (num_rows + 2))
    terms = [col(name) * scale for name, scale in prior_scales.items()]
    class_size = when(col(label), num_positive).otherwise(num_rows - num_positive)
    train_df = df.select(
        array_to_vector(array(*terms)).alias("features"),
        col(label).cast("double").alias("label"),
        (num_rows / 2 / class_size if balanced else lit(1.0)).alias("weight"),
    )
    estimator = LogisticRegression(
        regParam=1 / num_rows, standardization=False, weightCol="weight"
    )
    model = estimator.fit(train_df)
    log_odds = clip(
        weighted_sum(model.coefficients, terms, model.intercept), MAX_LOG_ODDS
    )
    return 1 / (1 + exp(-log_odds))
