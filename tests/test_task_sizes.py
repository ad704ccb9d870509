"""Tests that per-task memory use stays bounded as the number of symbols grows."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from pricebars import settings
from pricebars.analytics import quality, smoothing
from pricebars.models import regimes
from tests.comparing import assert_rows, assert_same_rows
from tests.samples import (
    bar,
    make_bars_df,
    closes_from_returns,
    day,
    make_price_history,
)

SMALL_TASK_CONF = {settings.TASK_ROWS.key: 150, settings.MIN_PIECE_ROWS.key: 50}


def test_regimes_are_inferred_in_bounded_batches(spark, configure, monkeypatch):
    returns = np.random.default_rng(0).normal(size=(6, 120)) * np.repeat(
        [0.005, 0.04, 0.005], 40
    )
    rows = [
        row
        for n, series in enumerate(returns)
        for row in make_price_history(f"S{n}", closes_from_returns(series))
    ]
    bars = make_bars_df(spark, rows)
    expected = regimes.label_regimes(bars).toArrow()
    original_infer = regimes._infer_states
    assert "turbulent" in expected["regime"].to_pylist()

    def infer_with_size_limit(model, evidence, levels, shape):
        if len(shape.lengths) > 2:
            raise MemoryError(f"{len(shape.lengths)} histories at once")
        return original_infer(model, evidence, levels, shape)

    configure({settings.TASK_ROWS.key: 200})
    monkeypatch.setattr(regimes, "_infer_states", infer_with_size_limit)
    assert_same_rows(regimes.label_regimes(bars), expected)


@pytest.fixture
def many_histories(spark):
    """Return 20 daily bars for each of 60 symbols, plus a hot symbol with five versions per day."""
    loads = [(f"S{n}", n) for n in range(60)] + [("HOT", n) for n in range(5)]
    closes = np.random.default_rng(0).uniform(1, 9, (60, 20)).tolist()
    return make_bars_df(
        spark,
        [row for symbol, n in loads for row in make_price_history(symbol, closes[n])],
    )


@pytest.fixture
def limit_smoothing(configure, monkeypatch):
    original_smooth = smoothing._smooth

    def smooth_with_size_limit(values, *args, **kwargs):
        if len(values) > 400:
            raise MemoryError(f"{len(values)} values at once")
        return original_smooth(values, *args, **kwargs)

    def apply_limits():
        configure(SMALL_TASK_CONF)
        monkeypatch.setattr(smoothing, "_smooth", smooth_with_size_limit)

    return apply_limits


def test_rsi_and_atr_are_computed_in_bounded_batches(many_histories, limit_smoothing):
    expected = smoothing.compute_rsi_and_atr(many_histories).toArrow()
    limit_smoothing()
    assert_same_rows(smoothing.compute_rsi_and_atr(many_histories), expected)


def test_macd_is_computed_in_bounded_batches(many_histories, limit_smoothing):
    expected = smoothing.macd(many_histories).toArrow()
    limit_smoothing()
    assert_same_rows(smoothing.macd(many_histories), expected)


@pytest.mark.parametrize("min_bars", [1, 2, 3])
def test_stale_runs_are_found_without_aggregation(spark, capsys, min_bars):
    daily_values = [(1.0, 5), (1.0, None), (1.0, 7), (2.0, 1), (1.0, 0), (1.0, 3)]
    bars = make_bars_df(
        spark, [bar("A", day(n), *values) for n, values in enumerate(daily_values)]
    )
    runs_df = quality.find_stale_runs(bars, min_bars)
    runs_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    expected = [
        ("A", day(0), day(2), 3, 1.0, 2),
        ("A", day(3), day(3), 1, 2.0, 1),
        ("A", day(4), day(5), 2, 1.0, 1),
    ]
    assert_rows(runs_df, [run for run in expected if run[3] >= min_bars])


def test_deduplication_keeps_partition_sizes_bounded(many_histories, configure):
    expected = quality.deduplicate(many_histories).toArrow()
    configure(SMALL_TASK_CONF)
    result = (
        quality.deduplicate(many_histories)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert np.bincount(result["task"].to_numpy()).max() <= 400
    assert_same_rows(result.drop_columns("task"), expected)
