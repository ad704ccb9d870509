"""Per-bar forecasts, trained on data before a cutoff date and scored on data from that date on."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag, lead, log, stddev_pop

from pricebars.functions.numeric import clip
from pricebars.models.linear import fit_least_squares, fit_logistic
from pricebars.operators.daily import (
    get_daily_bars,
    get_daily_returns,
    history_window,
    rolling_window,
    with_bar_number,
    with_returns,
)
from pricebars.operators.frames import with_moving_means
from pricebars.schema import DAY_KEY
from pricebars.sources.scratch import materialize

# Reference level for normalising volatility, and a lower bound that keeps it positive.
TYPICAL_VOLATILITY = 0.02
VOLATILITY_FLOOR = 0.001

# Prior scales: last-move direction weights are barely regularised; the rest shrink towards zero.
DIFFUSE_PRIOR = 3.0
WEAK_PRIOR = 0.02


def forecast_volatility(
    bars: DataFrame,
    cutoff: datetime.date,
    lookbacks: tuple[int, ...] = (5, 20, 60),
    horizon: int = 20,
) -> DataFrame:
    """Forecast the volatility of the next ``horizon`` returns from volatility over ``lookbacks``.

    A single linear model is fitted across all symbols, using only bars whose full horizon ends
    before ``cutoff``. ``realized_vol`` is the label, and is null if the horizon is incomplete.
    """
    features = [f"vol_{length}" for length in lookbacks]
    volatilities = {
        f"vol_{length}": stddev_pop("return_1d").over(rolling_window(length))
        for length in (*lookbacks, horizon)
    }
    examples = (
        with_bar_number(get_daily_returns(bars, clipped=True))
        .withColumns(volatilities)
        .withColumn(
            "realized_vol", lead(f"vol_{horizon}", horizon).over(history_window())
        )
        .withColumn("known_on", lead("date", horizon).over(history_window()))
        .filter(col("bar_number") >= max(lookbacks))
        .select(*DAY_KEY, *features, "realized_vol", "known_on")
    )
    train_df, test_df = _split(examples, cutoff)
    forecast = fit_least_squares(train_df, features, "realized_vol")
    return test_df.select(*DAY_KEY, forecast.alias("forecast_vol"), "realized_vol")


def forecast_direction(
    bars: DataFrame, cutoff: datetime.date, fast: int = 20, slow: int = 50
) -> DataFrame:
    """Predict the probability of a higher next close for each bar with a full ``slow`` window.

    Fits a logistic regression on the last move, volatility and distance from both moving averages.
    ``went_up`` is the label, and is null for a symbol's last bar.
    """
    close = col("close")
    volatility = col("volatility") + VOLATILITY_FLOOR
    daily = with_bar_number(with_returns(get_daily_bars(bars), clipped=True))
    window_sizes = {"fast_mean": fast, "slow_mean": slow}
    indicators = with_moving_means(
        daily, history_window(), "close", window_sizes
    ).withColumns(
        {
            "previous": lag(close).over(history_window()),
            "volatility": stddev_pop("return_1d").over(rolling_window(fast)),
            "went_up": lead(close).over(history_window()) > close,
            "known_on": lead("date").over(history_window()),
        }
    )

    def scale_by_volatility(change: Column, periods: float) -> Column:
        return clip(change / (volatility * periods**0.5), 3.0)

    direction_cols = {
        "rose": (close > col("previous")).cast("double"),
        "level": (close == col("previous")).cast("double"),
    }
    context_cols = {
        "move": scale_by_volatility(col("return_1d"), 1),
        "above_fast": scale_by_volatility(close / col("fast_mean") - 1, fast / 3),
        "above_slow": scale_by_volatility(close / col("slow_mean") - 1, slow / 3),
        "unrest": clip(log(volatility / TYPICAL_VOLATILITY), 3.0),
    }
    examples = (
        indicators.filter(col("bar_number") >= slow)
        .withColumns(direction_cols | context_cols)
        .select(*DAY_KEY, *direction_cols, *context_cols, "went_up", "known_on")
    )
    train_df, test_df = _split(examples, cutoff)
    priors = dict.fromkeys(direction_cols, DIFFUSE_PRIOR) | dict.fromkeys(
        context_cols, WEAK_PRIOR
    )
    probability = fit_logistic(train_df, priors, "went_up")
    return test_df.select(*DAY_KEY, "went_up", probability.alias("prob_up"))


def _split(examples: DataFrame, cutoff: datetime.date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (label known before ``cutoff``) and test rows (on or after it)."""
    df = materialize(examples, "examples")
    return df.filter(col("known_on") < cutoff), df.filter(col("date") >= cutoff)
