"""Tests that sketch-based approximations stay within their error bounds."""

import numpy as np
from pyspark.sql.functions import col, lit

from pricebars.analytics.market import QUANTILES, estimate_active_symbols
from pricebars.queries import cross_section
from tests import brute_force
from tests.comparing import run_sql
from tests.samples import day


def test_approx_quantiles_are_observed_returns_within_rank_error(spark, data_dir):
    estimates = cross_section.approx_return_quantiles(spark, data_dir).collect()
    returns = brute_force.returns(data_dir)
    returns_by_month = dict(
        list(returns.change.groupby(returns.date.map(lambda date: date.replace(day=1))))
    )
    assert sorted(row.month_start for row in estimates) == sorted(returns_by_month)
    for row in estimates:
        sorted_returns = np.sort(returns_by_month[row.month_start])
        assert row.num_returns == len(sorted_returns)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(sorted_returns == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_returns)).min()
                <= 0.001 * len(sorted_returns) + 1
            )


def test_approx_active_symbols_are_close_to_exact_counts(spark, data_dir):
    exact = run_sql(
        """
        SELECT grain, date_trunc(grain, date)::DATE, count(*), count(DISTINCT symbol)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM price_bars)
        WHERE date IS NOT NULL AND volume > 0 GROUP BY 1, 2 ORDER BY 1, 2""",
        data_dir,
    )
    estimates = sorted(cross_section.approx_active_symbols(spark, data_dir).collect())
    for row, exact_row in zip(estimates, exact.to_pylist(), strict=True):
        *exact_fields, symbol_count = exact_row.values()
        assert list(row[:3]) == exact_fields
        assert row.approx_symbols >= 1
        assert abs(row.approx_symbols - symbol_count) <= max(2, 0.05 * symbol_count)


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    bars = spark.range(20_000, numPartitions=1).withColumns(
        {"symbol": col("id").cast("string"), "date": lit(day(0)), "volume": lit(1)}
    )
    duplicated_bars = bars.union(bars.repartition(3))
    baseline, with_duplicates = (
        estimate_active_symbols(df).collect() for df in (bars, duplicated_bars)
    )
    (estimate,) = {row.approx_symbols for row in baseline + with_duplicates}
    assert abs(estimate - 20_000) < 0.05 * 20_000
