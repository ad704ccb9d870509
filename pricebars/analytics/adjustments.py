"""Splits and payouts inferred from the adjustment factor (adjusted close divided by close)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, try_divide, when

from pricebars.functions.numeric import is_usable_price
from pricebars.operators.daily import get_daily_bars, history_window, with_bar_number
from pricebars.operators.indicators import (
    DEFAULT_WINDOWS,
    IndicatorWindows,
    with_window_indicators,
)
from pricebars.schema import DAY_KEY

# Factor changes below the minimum are rounding noise; those outside the payout range are splits.
MIN_RATIO_CHANGE = 0.001
PAYOUT_RATIO_RANGE = (0.8, 1.2)


def detect_corporate_actions(bars: DataFrame) -> DataFrame:
    """Find adjustment factor changes and classify each as a split, reverse split or payout."""
    factor = col("adj_close") / col("close")
    change = col("factor_change")
    low, high = PAYOUT_RATIO_RANGE
    kind = (
        when(change > high, "split")
        .when(change < low, "reverse_split")
        .otherwise("payout")
    )
    return (
        _filter_adjustable_bars(bars)
        .select(
            *DAY_KEY,
            lag("date").over(history_window()).alias("previous_date"),
            try_divide(factor, lag(factor).over(history_window())).alias(
                "factor_change"
            ),
        )
        .filter(F.abs(change - 1) > MIN_RATIO_CHANGE)
        .withColumn("kind", kind)
    )


def compute_adjusted_bars(
    bars: DataFrame, windows: IndicatorWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute adjusted prices and adjusted-close indicators (null until their windows are full)."""
    price_cols = ("open", "high", "low")
    adjusted = _filter_adjustable_bars(bars, *price_cols).select(
        *DAY_KEY,
        *(
            (col(x) * col("adj_close") / col("close")).alias(f"adj_{x}")
            for x in price_cols
        ),
        "adj_close",
    )
    min_periods = {
        windows.volatility_column: windows.volatility + 1,
        **windows.mean_lengths,
    }
    masked = {
        name: when(col("bar_number") >= n, col(name)) for name, n in min_periods.items()
    }
    indicators = with_window_indicators(
        with_bar_number(adjusted), history_window(), windows, "adj_close"
    )
    return indicators.withColumns(masked).drop("bar_number")


def _filter_adjustable_bars(bars: DataFrame, *columns: str) -> DataFrame:
    return get_daily_bars(bars, "adj_close", *columns).filter(
        is_usable_price(col("adj_close"))
    )
