"""One-step returns, rolling volatility and moving averages for any keyed series.

Window frames are row-based, include the current row and may be partial. Nulls count towards the
frame length but are skipped by aggregates. NaN propagates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import lag, lead, lit, stddev_pop

from pricebars.functions.names import column, quote_names, get_unique_column_name
from pricebars.functions.numeric import simple_return
from pricebars.operators.frames import trailing_window, with_moving_means
from pricebars.operators.series import Series, get_last_n_rows, apply_trailing_window
from pricebars.validation import require_columns

RETURN_COLUMN = "return_1d"

BY_DATE = Series(("symbol",), ("date",))
BY_DATE_AND_LOAD_ORDER = Series(("symbol",), ("date", "bar_id"))


@dataclass(frozen=True)
class IndicatorWindows:
    """Window lengths, in rows, for the moving averages and rolling volatility."""

    means: tuple[int, ...] = (20, 50)
    volatility: int = 20

    def __post_init__(self) -> None:
        object.__setattr__(self, "means", tuple(dict.fromkeys(self.means)))
        min_length = min((*self.means, self.volatility))
        if min_length < 1:
            raise ValueError(f"a window must be at least 1 row long, not {min_length}")

    @classmethod
    def parse(cls, means: str, volatility: int) -> "IndicatorWindows":
        """Parse a list such as ``"5, 10,200"``, ignoring empty entries and duplicates."""
        return cls(tuple(map(int, filter(str.strip, means.split(",")))), volatility)

    @property
    def lookback(self) -> int:
        """The number of preceding rows that can affect a row's indicators."""
        return max([self.volatility, *(length - 1 for length in self.means)])

    @property
    def volatility_column(self) -> str:
        return f"vol_{self.volatility}d"

    @property
    def mean_lengths(self) -> dict[str, int]:
        return {f"ma_{length}": length for length in self.means}

    @property
    def mean_columns(self) -> list[str]:
        return list(self.mean_lengths)

    @property
    def columns(self) -> list[str]:
        return [RETURN_COLUMN, self.volatility_column, *self.mean_columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} double" for name in self.columns)


DEFAULT_WINDOWS = IndicatorWindows()


def get_bar_series(bars: DataFrame) -> Series:
    """Return the series definition for ``bars``, keyed by symbol and ordered by date.

    If present, ``bar_id`` breaks ties so that even a single skewed date can be split across tasks.
    """
    return BY_DATE_AND_LOAD_ORDER if "bar_id" in bars.columns else BY_DATE


def step_return(price: str, window: WindowSpec) -> Column:
    """Compute the simple return relative to the previous row."""
    return simple_return(column(price), lag(column(price)).over(window))


def with_previous(
    df: DataFrame, value_col: str, output_col: str, series: Series | None = None
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``. Nulls are not skipped."""
    series = series or get_bar_series(df)
    require_columns(df, [*series.keys, *series.order, value_col])
    previous = lag(column(value_col))
    return apply_trailing_window(
        df,
        series,
        1,
        lambda chunk, window: chunk.withColumn(output_col, previous.over(window)),
    )


def with_indicators(
    df: DataFrame,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
    series: Series | None = None,
    price: str = "close",
) -> DataFrame:
    """Add ``return_1d``, ``vol_<n>d`` and each ``ma_<n>``, keeping all rows and columns.

    Handles series of any length by splitting long ones into chunks, which requires eagerly sampling
    the key and order columns. ``series`` defaults to ``get_bar_series(df)``.
    """
    series = series or get_bar_series(df)
    require_columns(df, [*series.keys, *series.order, price])
    return apply_trailing_window(
        df,
        series,
        windows.lookback,
        lambda chunk, window: with_window_indicators(chunk, window, windows, price),
    )


def with_window_indicators(
    df: DataFrame,
    window: WindowSpec,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
    price: str = "close",
) -> DataFrame:
    """Add indicators without skew handling. Use only for short series, such as daily bars."""
    volatility = stddev_pop(RETURN_COLUMN).over(
        trailing_window(window, windows.volatility)
    )
    passthrough_cols = quote_names(
        name for name in df.columns if name.lower() not in windows.columns
    )
    # Copy the price column, since an indicator with the same name would overwrite it too early.
    temp_price_col = get_unique_column_name(df, "_price")
    df = df.select(*quote_names(df.columns), column(price).alias(temp_price_col))
    df = df.withColumn(RETURN_COLUMN, step_return(temp_price_col, window))
    df = with_moving_means(df, window, temp_price_col, windows.mean_lengths)
    return df.withColumn(windows.volatility_column, volatility).select(
        *passthrough_cols, *windows.columns
    )


def get_latest_indicators(
    df: DataFrame,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
    series: Series | None = None,
) -> DataFrame:
    """Return each series' last row with its indicators, shuffling only the rows they depend on."""
    series = series or get_bar_series(df)
    window = series.window()
    tail_df = with_window_indicators(
        get_last_n_rows(df, series, windows.lookback + 1), window, windows
    )
    is_last = lead(lit(False), 1, True).over(window)
    return tail_df.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")
