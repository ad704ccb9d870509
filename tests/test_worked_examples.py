"""Tests for ties, thresholds and warm-up periods, using inputs small enough to verify by hand."""

import datetime
import logging

import pytest
from pyspark.errors import SparkRuntimeException

from pricebars.analytics import market, quality, risk, sessions, trend
from pricebars.operators.daily import get_daily_bars
from pricebars.operators.listings import attach_listings_as_of, build_validity_periods
from tests.comparing import assert_rows
from tests.samples import (
    INF,
    NAN,
    bar,
    make_bars_df,
    closes_from_returns,
    day,
    make_df,
    make_price_history,
    listing,
)


def test_invalid_latest_revision_drops_day_without_fallback(spark):
    revisions = [
        (0, 1.0),
        (0, 2.0),
        (1, 3.0),
        (1, None),
        (2, NAN),
        (3, INF),
        (4, 0.0),
        (4, 5.0),
    ]
    bars_df = make_bars_df(
        spark, [bar("A", day(offset), close) for offset, close in revisions]
    )
    assert_rows(get_daily_bars(bars_df), [("A", day(0), 2), ("A", day(4), 5)])


def test_deduplicate_flags_conflict_only_when_versions_differ(spark):
    close_pairs = {
        "NULLS": (None, None),
        "NANS": (NAN, NAN),
        "ZEROS": (0.0, -0.0),
        "MIXED": (1.0, None),
    }
    bars_df = make_bars_df(
        spark,
        [bar(symbol, day(0), x) for symbol, pair in close_pairs.items() for x in pair],
    )
    result_df = quality.deduplicate(bars_df).select("symbol", "versions", "conflicting")
    assert_rows(result_df, [(symbol, 2, symbol == "MIXED") for symbol in close_pairs])


def test_gap_detection_and_forward_fill_skip_non_trading_days(spark):
    days = {"A": [3, 7], "B": [3, 4, 6, 7, 8]}
    bars_df = make_bars_df(
        spark, [bar(symbol, day(n), float(n)) for symbol in days for n in days[symbol]]
    )
    assert_rows(sessions.find_session_gaps(bars_df), [("A", day(4), day(6), 2)])
    filled_df = (
        sessions.forward_fill_sessions(bars_df)
        .filter("symbol = 'A'")
        .select("date", "close", "volume")
    )
    assert_rows(
        filled_df, [(day(3), 3, 100), (day(4), 3, 0), (day(6), 3, 0), (day(7), 7, 100)]
    )


def test_max_drawdown_breaks_peak_and_trough_ties_by_earliest_date(spark):
    bars_df = make_bars_df(
        spark,
        make_price_history("A", [4, 4, 2, 4, 8, 4])
        + make_price_history("UP", [1, 1, 2]),
    )
    expected = [("A", 0.5, day(0), day(2), day(3)), ("UP", 0, None, None, None)]
    assert_rows(risk.compute_max_drawdowns(bars_df), expected)


@pytest.mark.parametrize(
    ("returns", "expected"), [(20, (-0.5, -0.5)), (21, (-0.25, -0.375))]
)
def test_risk_profile_rounds_tail_size_up(spark, returns, expected):
    closes = closes_from_returns([-0.5, -0.25] + [0] * (returns - 2))
    profile_df = risk.compute_yearly_risk_profile(
        make_bars_df(spark, make_price_history("A", closes))
    )
    assert_rows(profile_df.select("value_at_risk", "expected_shortfall"), [expected])


def test_crossover_signal_takes_effect_on_next_bar(spark):
    bars_df = make_bars_df(spark, make_price_history("A", [4, 4, 4, 8, 16, 2, 1]))
    crossovers_df = trend.detect_crossovers(bars_df, fast=1, slow=3).select(
        "date", "direction"
    )
    assert_rows(crossovers_df, [(day(3), "up"), (day(5), "down")])
    assert_rows(
        trend.backtest_crossover(bars_df, fast=1, slow=3), [("A", 2, 1, 2 / 8, 1 / 4)]
    )


def test_rolling_high_expires_outside_window_and_tie_is_not_new_high(spark):
    bands_df = trend.compute_bollinger_bands(
        make_bars_df(spark, make_price_history("A", [9, 1, 2, 3, 3])), year=3
    ).orderBy("date")
    expected = [(9, False), (9, False), (9, False), (3, True), (3, False)]
    assert bands_df.select("high_3", "new_high").collect() == expected


def test_outlier_detection_requires_full_lookback_window(spark):
    stable_closes = [100, 101] * 11
    bars = make_price_history(
        "EARLY", [*stable_closes[:20], 200, 100]
    ) + make_price_history("LATE", [*stable_closes[:21], 200, 100])
    outliers_df = quality.detect_return_outliers(make_bars_df(spark, bars))
    assert_rows(
        outliers_df.select("symbol", "date", "reverted"), [("LATE", day(21), True)]
    )


def test_momentum_requires_exact_month_and_breaks_ties_by_ascending_symbol(spark):
    monthly_closes = {
        "B": {1: 1, 7: 2, 8: 3},
        "A": {1: 2, 7: 4, 9: 8},
        "GAP": {2: 1, 7: 9},
    }
    bars = [
        bar(symbol, datetime.date(2023, month, 15), close)
        for symbol in monthly_closes
        for month, close in monthly_closes[symbol].items()
    ]
    july = datetime.date(2023, 7, 1)
    expected = [(july, 1, 1, 2, None), (july, 3, 1, 2, 0.5)]
    assert_rows(market.compute_momentum_quintiles(make_bars_df(spark, bars)), expected)


def test_listing_updates_apply_from_effective_date_and_break_ties_by_highest_change_id(
    spark,
):
    updates = [
        (1, day(1), "N"),
        (5, day(3), "Q"),
        (2, day(3), "P"),
        (3, day(5), "Q"),
        (4, None, "Z"),
    ]
    updates_df = make_df(
        spark,
        "listing_updates",
        [(n, date, *listing("a", x)) for n, date, x in updates],
    )
    periods_df = build_validity_periods(updates_df).select(
        "valid_from", "valid_to", "listing_exchange"
    )
    assert_rows(periods_df, [(day(1), day(3), "N"), (day(3), None, "Q")])

    bars_df = make_bars_df(
        spark, [*make_price_history("A", [1] * 6), bar("A", None, 1)]
    )
    joined_rows = attach_listings_as_of(bars_df, updates_df).orderBy("bar_id").collect()
    assert [row.change_id for row in joined_rows] == [None, 1, 1, 5, 5, 3, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_resample_raises_on_volume_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    bars_df = make_bars_df(
        spark, [bar("A", day(offset), 1.0, 1 << 62) for offset in range(2)]
    )
    with pytest.raises(SparkRuntimeException, match="does not fit into 64 bits"):
        sessions.resample(bars_df).collect()
