"""Tests for returns, volatility and moving averages, with and without splitting skewed series."""

import math
from statistics import fmean

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricebars.operators.indicators import (
    BY_DATE_AND_LOAD_ORDER,
    IndicatorWindows,
    with_indicators,
)
from pricebars.operators.series import Series
from tests.comparing import assert_rows, assert_same_rows
from tests.samples import INF, NAN, bar, make_bars_df, day, make_price_history

# symbol, day, close, return_1d, vol_3d, ma_2, ma_3. Covers a gap, a null, a single row and a zero.
WORKED_EXAMPLE = [
    ("UP", 0, 10.0, None, None, 10, 10),
    ("UP", 1, 11.0, 0.1, 0, 10.5, 10.5),
    ("UP", 2, 12.1, 0.1, 0, 11.55, 11.033333),
    ("UP", 14, 9.68, -0.2, 0.141421, 10.89, 10.926667),
    ("UP", 15, 9.68, 0, 0.124722, 9.68, 10.486667),
    ("HOLE", 0, 10.0, None, None, 10, 10),
    ("HOLE", 1, None, None, None, 10, 10),
    ("HOLE", 2, 20.0, None, None, 20, 15),
    ("HOLE", 3, 30.0, 0.5, 0, 25, 25),
    ("ONE", 0, 5.0, None, None, 5, 5),
    ("ZERO", 0, 4.0, None, None, 4, 4),
    ("ZERO", 1, 0.0, -1, 0, 2, 2),
    ("ZERO", 2, 2.0, None, 0, 1, 2),
    ("ZERO", 3, 3.0, 0.5, 0.75, 2.5, 1.666667),
]


def test_worked_example(spark):
    bars = make_bars_df(
        spark, [bar(symbol, day(n), close) for symbol, n, close, *_ in WORKED_EXAMPLE]
    )
    windows = IndicatorWindows(means=(2, 3), volatility=3)
    result = with_indicators(bars, windows).orderBy("bar_id")
    assert result.columns == [*bars.columns, "return_1d", "vol_3d", "ma_2", "ma_3"]
    for row, expected in zip(result.collect(), WORKED_EXAMPLE, strict=True):
        assert row[-4:] == pytest.approx(expected[3:], abs=1e-6)


def brute_force_indicators(bars: list[tuple], windows: IndicatorWindows) -> list[tuple]:
    def mean(values):
        return sum(values) / len(values)

    def stddev_pop(values):
        return math.sqrt(fmean((value - mean(values)) ** 2 for value in values))

    def aggregate_window(values, length, agg_func):
        non_null = [value for value in values[-length:] if value is not None]
        return agg_func(non_null) if non_null else None

    rows, history_by_symbol = [], {}
    for bar_id, row in sorted(
        enumerate(bars), key=lambda item: (item[1][1] or day(-9), item[0])
    ):
        closes, returns = history_by_symbol.setdefault(row[0], ([], []))
        close = row[5]
        prev_close = closes[-1] if closes else None
        returns.append(
            close / prev_close - 1 if prev_close and close is not None else None
        )
        closes.append(close)
        means = [aggregate_window(closes, length, mean) for length in windows.means]
        rows.append(
            (
                bar_id,
                returns[-1],
                aggregate_window(returns, windows.volatility, stddev_pop),
                *means,
            )
        )
    return rows


@settings(
    max_examples=20,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    bars=st.lists(
        st.builds(
            bar,
            st.sampled_from(["HOT", "HOT", "HOT", "cold"]),
            st.none() | st.integers(0, 5).map(day),
            st.sampled_from([None, NAN, INF, 0.0, -3.0, *map(float, range(1, 40))]),
        ),
        min_size=60,
        max_size=120,
    ),
    windows=st.builds(
        IndicatorWindows, st.lists(st.integers(1, 30), max_size=3), st.integers(1, 6)
    ),
)
def test_indicators_on_split_series_match_brute_force(
    spark, scaled_down, bars, windows
):
    result = with_indicators(make_bars_df(spark, bars), windows, BY_DATE_AND_LOAD_ORDER)
    assert_rows(
        result.select("bar_id", *windows.columns), brute_force_indicators(bars, windows)
    )


def test_indicators_are_unaffected_by_later_rows_and_other_symbols(spark):
    base_rows = make_price_history("A", [float(n % 7 + 1) for n in range(70)])
    extended_rows = (
        base_rows
        + make_price_history("A", [500.0] * 5, start=70)
        + make_price_history("a", [9.0] * 70)
    )
    base_df, extended_df = (
        with_indicators(make_bars_df(spark, rows))
        for rows in (base_rows, extended_rows)
    )
    assert_same_rows(extended_df.filter(col("bar_id") < len(base_rows)), base_df)


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="date, close"):
        with_indicators(make_bars_df(spark, []).drop("date", "close"))


def test_window_parsing_drops_blanks_and_duplicates():
    windows = IndicatorWindows.parse("5, 10,, ,200,10", 7)
    assert windows.columns == ["return_1d", "vol_7d", "ma_5", "ma_10", "ma_200"]
    assert IndicatorWindows.parse("", 3).columns == ["return_1d", "vol_3d"]


@pytest.mark.parametrize(
    ("means", "volatility"), [("20,0", 5), ("-1", 5), ("20", 0), ("x", 5)]
)
def test_rejects_invalid_windows(means, volatility):
    with pytest.raises(ValueError):
        IndicatorWindows.parse(means, volatility)


@pytest.mark.parametrize("price", ["px.last", "return_1d", "ma_2", "_price", "a `b`"])
def test_supports_arbitrary_column_names(spark, scaled_down, price):
    df = (
        spark.range(1, 101)
        .selectExpr("1", "id", "2.0D * id")
        .toDF("the.key", "t.1", price)
    )
    result = with_indicators(
        df, IndicatorWindows((2,), 2), Series(["the.key"], ["t.1"]), price
    )
    assert_rows(result.filter("`t.1` = 2").select("return_1d", "ma_2"), [(1.0, 3.0)])
