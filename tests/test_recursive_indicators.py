"""Check recursive indicators, which have no SQL reference, against iterative implementations."""

import math
from statistics import fmean

from pricebars.analytics.smoothing import compute_rsi_and_atr
from pricebars.analytics.trend import detect_bull_bear_phases
from pricebars.queries import trends
from tests import brute_force
from tests.comparing import assert_rows
from tests.samples import make_bars_df, day, make_price_history


def test_ema_and_macd_match_reference(spark, data_dir):
    expected = []
    for symbol, bars in brute_force.daily_bars(data_dir).groupby("symbol"):
        fast = slow = bars.close.iloc[0]
        signal = 0.0
        for date, close in zip(bars.date, bars.close):
            fast += (close - fast) * 2 / 13
            slow += (close - slow) * 2 / 27
            signal += (fast - slow - signal) * 2 / 10
            expected.append((symbol, date, close, fast, slow, fast - slow, signal))
    assert_rows(trends.exponential_averages(spark, data_dir), expected)


def test_rsi_and_atr_match_reference(spark, data_dir):
    expected = []
    for symbol, bars in brute_force.daily_bars(data_dir).groupby("symbol"):
        moves, smoothed = [], None
        for prev_close, row in zip(bars.close, bars.iloc[1:].itertuples()):
            prices = [
                x
                for x in (row.high, row.low, row.close, prev_close)
                if 0 < x < math.inf
            ]
            change = row.close - prev_close
            moves.append((max(change, 0), max(-change, 0), max(prices) - min(prices)))
            if len(moves) == 14:
                smoothed = [fmean(series) for series in zip(*moves)]
            elif smoothed:
                smoothed = [
                    (13 * old + new) / 14 for old, new in zip(smoothed, moves[-1])
                ]
            if smoothed:
                gain, loss, atr = smoothed
                rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
                expected.append((symbol, row.date, rsi, atr))
    assert_rows(trends.relative_strength(spark, data_dir), expected)


def test_flat_prices_have_neutral_rsi(spark):
    bars = make_bars_df(
        spark,
        make_price_history("A", [3.0] * 15) + make_price_history("SHORT", [1.0, 2.0]),
    )
    assert_rows(compute_rsi_and_atr(bars), [("A", day(14), 50.0, 0.0)])


def test_bull_bear_phases_match_reference(spark, data_dir):
    expected = []
    for symbol, bars in brute_force.daily_bars(data_dir).groupby("symbol"):
        phases = [[]]
        for date, close in zip(bars.date, bars.close):
            closes = [close for _, close in phases[-1]]
            is_bull = len(phases) % 2 == 1
            if closes and (
                close < 0.8 * max(closes) if is_bull else close > 1.2 * min(closes)
            ):
                phases.append([])
            phases[-1].append((date, close))
        for index, phase in enumerate(phases):
            phase_type, extreme_fn = ("bear", min) if index % 2 else ("bull", max)
            dates, closes = zip(*phase)
            expected.append(
                (
                    symbol,
                    dates[0],
                    dates[-1],
                    phase_type,
                    len(phase),
                    extreme_fn(closes),
                )
            )
    assert_rows(trends.bull_bear_phases(spark, data_dir), expected)


def test_move_of_exactly_20_percent_does_not_end_phase(spark):
    bars = make_bars_df(spark, make_price_history("A", [100.0, 80.0, 50.0, 60.0, 61.0]))
    expected = [
        ("A", day(0), day(1), "bull", 2, 100.0),
        ("A", day(2), day(3), "bear", 2, 50.0),
        ("A", day(4), day(4), "bull", 1, 61.0),
    ]
    assert_rows(detect_bull_bear_phases(bars), expected)
