"""Event study of abnormal returns around listing changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    posexplode,
    size,
    stddev_pop,
    struct,
    transform,
    when,
)

from pricebars.analytics.risk import with_market_return
from pricebars.operators.daily import get_daily_returns, pack_histories
from pricebars.operators.listings import build_validity_periods

EVENT_FIELDS = ("listing_exchange", "financial_status")


def detect_listing_changes(
    notices: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Emit an event whenever one of ``fields`` changes from one non-null value to another."""
    symbol_window = Window.partitionBy("symbol").orderBy("valid_from")
    changed_values = [
        when(col(name) != lag(name).over(symbol_window), col(name)).alias(name)
        for name in fields
    ]
    periods = build_validity_periods(notices).select(
        "symbol", "valid_from", *changed_values
    )
    return periods.unpivot(
        ["symbol", "valid_from"], None, "changed_field", "new_value"
    ).dropna()


def run_event_study(
    bars: DataFrame, events: DataFrame, max_offset: int = 10
) -> DataFrame:
    """Aggregate abnormal returns by event type over ``max_offset`` bars before and after events.

    An abnormal return is the clipped return minus that day's market return. Offset 0 is the
    symbol's first return on or after ``valid_from``. Events with an incomplete window are excluded.
    History and events are packed into arrays and joined once per symbol rather than once per event.
    """
    returns = with_market_return(get_daily_returns(bars, clipped=True))
    abnormal = returns.withColumn("abnormal", col("return_1d") - col("market_return"))
    event_type_cols = ("changed_field", "new_value")
    event_list = collect_list(struct("valid_from", *event_type_cols)).alias("events")

    def with_event_window(event: Column) -> Column:
        event_idx = size(F.filter("date", lambda date: date < event.valid_from))
        has_full_window = event_idx.between(max_offset, size("date") - max_offset - 1)
        window_returns = when(
            has_full_window,
            F.slice("abnormal", event_idx - max_offset + 1, 2 * max_offset + 1),
        )
        return event.withField("around", window_returns)

    cumulative = aggregate(
        F.slice("around", 1, col("pos") + 1), lit(0.0), lambda acc, x: acc + x
    )
    return (
        pack_histories(abnormal, "abnormal")
        .join(events.groupBy("symbol").agg(event_list), "symbol")
        .select(inline(transform("events", with_event_window)))
        .select("*", posexplode("around").alias("pos", "abnormal"))
        .groupBy(*event_type_cols, (col("pos") - max_offset).alias("bar_offset"))
        .agg(
            count("*").alias("num_events"),
            avg("abnormal").alias("mean_abnormal"),
            avg(cumulative).alias("mean_cumulative"),
            stddev_pop(cumulative).alias("stddev_cumulative"),
        )
    )
