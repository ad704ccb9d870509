"""Tests for models against brute-force fits, holdout baselines and synthetic ground truth."""

import datetime
import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import col, when

from pricebars.models import anomalies, clusters, factors, forecasts, funds, regimes
from pricebars.queries import inputs, learning
from pricebars.queries.learning import CUTOFF
from tests import brute_force
from tests.comparing import assert_rows, assert_same_rows
from tests.samples import (
    bar,
    make_bars_df,
    closes_from_returns,
    day,
    make_price_history,
)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    u_statistic = (
        scores.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def log_loss(probability: pd.Series, outcome: pd.Series) -> float:
    return -np.log(np.where(outcome, probability, 1 - probability).astype(float)).mean()


def test_volatility_forecast_matches_least_squares_fit(spark, data_dir):
    train_rows, test_rows = [], []
    for symbol, group in brute_force.returns(data_dir).groupby("symbol"):
        dates, returns = group.date.tolist(), group.clipped.to_numpy()
        if len(returns) < 60:
            continue
        rolling_std = {
            n: sliding_window_view(returns, n).std(axis=1) for n in (5, 20, 60)
        }
        for index in range(59, len(returns)):
            features = [1.0, *(rolling_std[n][index + 1 - n] for n in rolling_std)]
            realized = rolling_std[20][index + 1] if index + 20 < len(returns) else None
            if realized is not None and dates[index + 20] < CUTOFF:
                train_rows.append([*features, realized])
            if dates[index] >= CUTOFF:
                test_rows.append((symbol, dates[index], features, realized))
    weights = np.linalg.lstsq(np.array(train_rows)[:, :4], np.array(train_rows)[:, 4])[
        0
    ]
    expected = [
        (symbol, date, weights @ x, realized) for symbol, date, x, realized in test_rows
    ]
    assert_rows(learning.volatility_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(
    "cutoff", [day(0), day(120)], ids=["no training bars", "flat features"]
)
def test_volatility_forecast_is_null_without_unique_fit(spark, cutoff):
    bars = make_bars_df(spark, make_price_history("A", [5.0] * 130))
    rows = forecasts.forecast_volatility(bars, cutoff).collect()
    assert rows and all(row.forecast_vol is None for row in rows)


def test_direction_forecast_is_no_worse_than_last_move_baseline(spark, sample_dir):
    daily = brute_force.daily_bars(sample_dir)
    by_symbol = daily.groupby("symbol")
    daily = daily.assign(
        truth=by_symbol.close.shift(-1) > daily.close,
        known_on=by_symbol.date.shift(-1).fillna(datetime.date.max),
        move=np.sign(daily.change),
    )[by_symbol.cumcount() >= 49]
    up_rate_by_move = daily[daily.known_on < CUTOFF].groupby("move").truth.mean()

    predictions = learning.next_day_direction(spark, sample_dir).toPandas()
    scored = daily[daily.date >= CUTOFF].merge(
        predictions, how="outer", on=["symbol", "date"]
    )
    assert len(scored) == len(predictions)
    assert scored.prob_up.between(0, 1, inclusive="neither").all()
    assert (scored.went_up.isna() == (scored.known_on == datetime.date.max)).all()
    labelled = scored.dropna(subset="went_up")
    assert (labelled.went_up == labelled.truth).all()
    baseline_loss = log_loss(labelled.move.map(up_rate_by_move), labelled.truth)
    assert log_loss(labelled.prob_up, labelled.truth) <= baseline_loss + 0.002


def test_direction_forecast_learns_pattern_without_lookahead_bias(spark):
    rng = np.random.default_rng(5)
    alternating_closes = closes_from_returns(
        np.resize([0.02, -0.02], 400) + rng.normal(0, 0.01, 400)
    )

    def predict(closes):
        bars = make_bars_df(spark, make_price_history("A", closes))
        return forecasts.forecast_direction(bars, day(300)).where(
            col("date") < day(350)
        )

    original_df = predict(alternating_closes)
    assert_same_rows(predict(alternating_closes[:351] + [1.0] * 50), original_df)
    predictions = original_df.toPandas()
    assert log_loss(predictions.prob_up, predictions.went_up) < 0.35


def test_etf_classifier_auc_is_no_worse_than_low_volatility_baseline(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scores = learning.etf_classifier(spark, input_dir).toPandas().set_index("symbol")
    returns_by_symbol = brute_force.returns(input_dir).groupby("symbol").change
    assert sorted(scores.index) == sorted(
        returns_by_symbol.size().loc[lambda size: size >= 60].index
    )
    assert scores.prob_etf.between(0, 1).all()

    labelled = scores.assign(
        calmness=-returns_by_symbol.agg(lambda x: x.abs().median())
    ).dropna()
    is_etf = labelled.is_etf == "Y"
    baseline_auc = area_under_curve(labelled.calmness, is_etf)
    assert area_under_curve(labelled.prob_etf, is_etf) >= baseline_auc - 0.02


def test_etf_probability_does_not_leak_own_label(spark, sample_dir):
    bars = inputs.read_raw_bars(spark, sample_dir)
    listings = inputs.listings(spark, sample_dir)
    before = funds.predict_etf_probability(bars, listings).where("is_etf = 'Y'").first()
    is_target_symbol = col("symbol") == before.symbol
    flipped_listings = listings.withColumn(
        "is_etf", when(is_target_symbol, "N").otherwise(col("is_etf"))
    )
    after = (
        funds.predict_etf_probability(bars, flipped_listings)
        .where(is_target_symbol)
        .first()
    )
    assert (after.is_etf, after.prob_etf) == ("N", pytest.approx(before.prob_etf))


def test_etf_label_requires_unambiguous_listings(spark):
    bars = make_bars_df(
        spark,
        [row for symbol in "ABCD" for row in make_price_history(symbol, [2.0] * 61)],
    )
    flags = [("A", "Y"), ("A", "Y"), ("A", None), ("B", "Y"), ("B", "N"), ("C", "y")]
    scores = funds.predict_etf_probability(
        bars, spark.createDataFrame(flags, "symbol string, is_etf string")
    )
    assert_rows(
        scores.drop("prob_etf"), [("A", "Y"), ("B", None), ("C", None), ("D", None)]
    )


def test_risk_clusters_are_compact_and_deterministic(spark, data_dir):
    result = learning.risk_clusters(spark, data_dir)
    expected = [
        (
            symbol,
            x.clipped.mean(),
            x.clipped.std(ddof=0),
            np.log1p(x.volume.fillna(0).clip(0).mean()),
        )
        for symbol, x in brute_force.daily_bars(data_dir).groupby("symbol")
        if x.clipped.count() >= 20
    ]
    assert_rows(result.drop("cluster_id"), expected)
    assert_same_rows(learning.risk_clusters(spark, data_dir), result)

    result_pdf = result.toPandas()
    points = result_pdf[list(clusters.FEATURES)].apply(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )
    centroids = points.groupby(result_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest_centroid = (
        ((points.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == result_pdf.cluster_id).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(result_pdf.cluster_id) < compute_inertia(
        (result_pdf.volatility.rank() - 1) * 5 // len(result_pdf)
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    volumes = [10**power for power in range(distinct)] + [1] * 30
    bars = [
        bar(f"S{n}", day(d), 2.0, volume)
        for n, volume in enumerate(volumes)
        for d in range(21)
    ]
    rows = clusters.cluster_by_risk(make_bars_df(spark, bars)).collect()
    assert {row.cluster_id for row in rows} == set(range(distinct))


def test_garch_log_likelihood_is_no_worse_than_grid_search(spark, data_dir):
    fits = {row.symbol: row for row in learning.garch_fit(spark, data_dir).collect()}
    grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    for symbol, group in brute_force.returns(data_dir).groupby("symbol"):
        long_run_variance = (group.clipped**2).mean()
        if len(group) < 250 or long_run_variance <= 1e-12:
            continue
        fit = fits.pop(symbol)
        alpha, beta = np.array([(fit.alpha, fit.beta), *grid]).T
        variance = np.full(len(alpha), long_run_variance)
        log_likelihood = 0.0
        for daily_return in group.clipped:
            log_likelihood -= 0.5 * (np.log(variance) + daily_return**2 / variance)
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * daily_return**2
                + beta * variance
            )
        assert fit.num_returns == len(group)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.log_likelihood == pytest.approx(log_likelihood[0], rel=1e-10)
        assert fit.log_likelihood >= log_likelihood.max() - 1e-6
        assert fit.next_volatility == pytest.approx(math.sqrt(variance[0]), rel=1e-10)
    assert not fits


def test_factors_match_exact_svd(spark, data_dir):
    matrix = brute_force.return_matrix(data_dir).dropna(thresh=60).fillna(0)
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix.to_numpy(), full_matrices=False
    )
    result_pdf = learning.return_factors(spark, data_dir).toPandas()
    assert len(result_pdf) == 3 * len(matrix)
    for index in range(3):
        expected = (
            left_vectors[:, index]
            * singular_values[index]
            * np.sign(left_vectors[:, index].sum())
        )
        actual = (
            result_pdf[result_pdf.factor == index + 1]
            .set_index("symbol")
            .loc[matrix.index]
        )
        explained_variance_ratio = (
            singular_values[index] ** 2 / (singular_values**2).sum()
        )
        assert actual.variance_share.to_numpy() == pytest.approx(
            explained_variance_ratio, rel=1e-8
        )
        assert (
            np.linalg.norm(actual.loading - expected) <= 1e-4 * singular_values[index]
        )


def test_rank_one_matrix_has_one_factor(spark):
    closes = closes_from_returns(np.random.default_rng(6).normal(0, 0.02, 80))
    bars = make_bars_df(
        spark, make_price_history("A", closes) + make_price_history("B", closes)
    )
    assert_rows(
        factors.compute_factor_loadings(bars).drop("loading"),
        [("A", 1, 1.0), ("B", 1, 1.0)],
    )


def test_detects_simulated_turbulent_regimes_at_any_base_volatility(spark):
    rng = np.random.default_rng(8)
    bars, expected_labels = [], {}
    for symbol_index, base_volatility in enumerate([0.002, 0.01, 0.03] * 3):
        is_turbulent = np.roll(np.arange(400) % 130 < 35, 17 * symbol_index)
        returns = rng.normal(
            0, np.where(is_turbulent, 3 * base_volatility, base_volatility)
        )
        bars += make_price_history(f"S{symbol_index}", closes_from_returns(returns))
        expected_labels |= {
            (f"S{symbol_index}", day(index + 1)): state
            for index, state in enumerate(is_turbulent)
        }
    rows = regimes.label_regimes(make_bars_df(spark, bars)).collect()
    labels = {(row.symbol, row.date): row.regime == "turbulent" for row in rows}
    assert (
        np.mean([labels[key] == state for key, state in expected_labels.items()]) > 0.9
    )


@pytest.mark.parametrize("tails", [np.inf, 3], ids=["gaussian", "heavy tails"])
def test_independent_returns_have_no_turbulent_periods(spark, tails):
    rng = np.random.default_rng(10)
    returns = 0.01 * rng.standard_t(min(tails, 1e9), (20, 500))
    bars = [
        row
        for n, series in enumerate(returns)
        for row in make_price_history(f"S{n}", closes_from_returns(series))
    ]
    result_pdf = regimes.label_regimes(make_bars_df(spark, bars)).toPandas()
    assert len(result_pdf) == len(bars) and (result_pdf.regime == "calm").all()


def test_assigns_regime_to_every_daily_bar(spark, data_dir):
    result_pdf = learning.volatility_regimes(spark, data_dir).toPandas()
    daily = brute_force.daily_bars(data_dir)
    assert sorted(zip(result_pdf.symbol, result_pdf.date)) == sorted(
        zip(daily.symbol, daily.date)
    )
    assert result_pdf.prob_turbulent.between(0, 1).all()
    mean_abs_returns = result_pdf.return_1d.abs().groupby(result_pdf.regime).mean()
    assert mean_abs_returns["turbulent"] > 1.3 * mean_abs_returns["calm"]


def test_review_queue_contains_injected_errors_but_not_stock_split(spark):
    rng = np.random.default_rng(9)
    bars = []
    for symbol_index in range(8):
        closes = np.array(
            closes_from_returns(rng.normal(0, 0.005 * (symbol_index + 1), 299))
        )
        for index, adj_close in enumerate(closes):
            close = adj_close * (2 if symbol_index == 0 and index < 150 else 1)
            open_price = close * (1 + rng.normal(0, 0.003))
            high = max(open_price, close) * 1.004
            low = min(open_price, close) * 0.996
            volume = int(rng.lognormal(10, 0.4))
            bars.append(
                [
                    f"S{symbol_index}",
                    day(index),
                    open_price,
                    high,
                    low,
                    close,
                    adj_close,
                    volume,
                ]
            )
    injected_errors = {400: slice(2, 7), 900: slice(3, 4), 1400: slice(6, 7)}
    for index, price_fields in injected_errors.items():
        bars[index][price_fields] = [10 * price for price in bars[index][price_fields]]
    bars[1900][7] *= 10_000
    bars[2000][7] = -1

    result_pdf = (
        anomalies.score_bars(make_bars_df(spark, bars)).toPandas().set_index("bar_id")
    )
    queue = result_pdf.dropna(subset="review_rank").sort_values("review_rank")
    assert sorted(queue.index) == [400, 900, 1400, 1900]
    assert (
        list(queue.review_rank) == [1, 2, 3, 4] and queue.score.is_monotonic_decreasing
    )
    assert list(result_pdf.main_reason[[900, 1400, 1900]]) == [
        "range",
        "adjustment_spike",
        "volume",
    ]
    assert set(result_pdf.index) == set(range(len(bars))) - {2000}


def test_review_queue_ranks_replaced_bars_after_current_bars(spark):
    bars = make_price_history(
        "A", closes_from_returns(np.random.default_rng(11).normal(0, 0.01, 999))
    )
    replaced = bar("A", day(100), 5_000.0)
    current = bar("A", day(500), 3 * bars[500][5])
    scored_df = anomalies.score_bars(
        make_bars_df(spark, [replaced, *bars[:500], current, *bars[501:]])
    )
    queue = scored_df.where("is_suspect").select("review_rank", "date", "is_replaced")
    assert_rows(queue, [(1, day(500), False), (2, day(100), True)])


def test_anomaly_scores_are_finite_and_few_bars_are_flagged(spark, data_dir):
    result_pdf = learning.bad_bar_scores(spark, data_dir).toPandas()
    assert result_pdf.bar_id.is_unique and np.isfinite(result_pdf.score).all()
    assert (result_pdf.is_suspect == result_pdf.review_rank.notna()).all()
    assert result_pdf.drop_duplicates(["symbol", "date"]).is_suspect.mean() < 0.05
