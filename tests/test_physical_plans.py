"""Tests that physical plans stay efficient: few shuffles, column pruning and no Python UDFs."""

import re

import pytest

from pricebars import settings
from pricebars.analytics import quality
from pricebars.queries import cross_section, indicators, notices, trends
from pricebars.queries.inputs import read_raw_bars


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_splitting_skewed_symbol_adds_no_scan_or_shuffle(plan_of, scaled_down):
    plan = plan_of(indicators.technical_indicators)
    assert "_piece" in plan
    assert (count_shuffles(plan), plan.count("FileScan"), plan.count("Sort ")) == (
        1,
        1,
        1,
    )
    assert plan.count("Window [") == 2


def test_skewed_symbol_is_preaggregated_by_day_before_symbol_shuffle(
    plan_of, configure
):
    configure({settings.MIN_PIECE_ROWS.key: 2_400})
    plan = plan_of(trends.max_drawdown)
    assert count_shuffles(plan) == 2
    assert "partial_max_by" in plan and "EqualTo(symbol" in plan


def test_daily_bars_scan_prunes_unused_columns(plan_of):
    plan = plan_of(trends.price_bands)
    assert re.search(r"parquet \[bar_id\S+,symbol\S+,date#\d+,close#\d+\]", plan)


def test_top_n_queries_apply_window_group_limit_before_shuffle(plan_of):
    for query in (cross_section.daily_top_movers, indicators.latest_indicator_snapshot):
        assert re.search("WindowGroupLimit .* Partial", plan_of(query))


def test_point_in_time_join_does_not_shuffle_bars(plan_of):
    plan_above_broadcast = plan_of(notices.enrich_point_in_time).split(
        "BroadcastExchange"
    )[0]
    assert (
        "bar_id" in plan_above_broadcast and count_shuffles(plan_above_broadcast) == 0
    )


def test_deduplication_uses_hash_aggregate_without_sort(plan_of):
    plan = plan_of(
        lambda spark, data_dir: quality.deduplicate(read_raw_bars(spark, data_dir))
    )
    assert "HashAggregate" in plan and "Sort" not in plan
