"""A GARCH(1, 1) model of each symbol's volatility (Bollerslev, 1986).

The long-run variance ``v`` is fixed at the mean squared return (variance targeting) and is also
the initial variance. Given a return ``r`` with conditional variance ``s``, the next variance is
``v * (1 - alpha - beta) + alpha * r**2 + beta * s``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, size

from pricebars.functions.numeric import MIN_VARIANCE
from pricebars.functions.ragged import solve_linear_recurrence
from pricebars.operators.daily import get_daily_returns, pack_histories

MAX_PERSISTENCE = 0.999
GRID_STEP = 0.05
REFINED_STEPS = (0.02, 0.007, 0.002)

_RESULT_COLUMNS = ["alpha", "beta", "log_likelihood", "next_volatility"]


def fit_garch(bars: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per symbol by maximum likelihood and forecast next-day volatility.

    Symbols with fewer than ``min_returns`` returns or near-zero variance are skipped.
    """

    @arrow_udf(", ".join(f"{name} double" for name in _RESULT_COLUMNS))
    def fit(histories: pa.Array) -> pa.Array:
        fits = np.array(
            [_fit_series(returns.values.to_numpy() ** 2) for returns in histories]
        )
        return pa.StructArray.from_arrays(list(fits.T), _RESULT_COLUMNS)

    sum_of_squares = aggregate("return_1d", lit(0.0), lambda acc, r: acc + r * r)
    return (
        pack_histories(get_daily_returns(bars, clipped=True), "return_1d")
        .withColumn("num_returns", size("return_1d").cast("bigint"))
        .filter(col("num_returns") >= min_returns)
        .filter(sum_of_squares / col("num_returns") > MIN_VARIANCE)
        .withColumn("fit", fit("return_1d"))
        .select("symbol", "num_returns", "fit.*")
    )


def _fit_series(squared_returns: np.ndarray) -> tuple[float, float, float, float]:
    """Run a coarse-to-fine grid search, since the likelihood can have several local maxima."""
    grid = np.arange(0, 1, GRID_STEP)
    best = _grid_search(squared_returns, grid, grid)
    for step in REFINED_STEPS:
        offsets = step * np.arange(-3, 4)
        alphas, betas = (
            np.clip(centre + offsets, 0, MAX_PERSISTENCE) for centre in best[:2]
        )
        best = _grid_search(squared_returns, alphas, betas)
    return best


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float, float]:
    # The conditional variance is long_run_variance + alpha * excess; excess depends only on beta.
    long_run_variance = squared_returns.mean()
    excess = solve_linear_recurrence(
        betas[:, None], np.append(0, squared_returns - long_run_variance)
    )
    a, b = np.nonzero(alphas[:, None] + betas <= MAX_PERSISTENCE)
    variances = long_run_variance + alphas[a, None] * excess[b, :-1]
    log_likelihoods = -0.5 * (np.log(variances) + squared_returns / variances).sum(
        axis=1
    )
    best = log_likelihoods.argmax()
    next_variance = long_run_variance + alphas[a[best]] * excess[b[best], -1]
    return (
        alphas[a[best]],
        betas[b[best]],
        log_likelihoods[best],
        np.sqrt(next_variance),
    )
