"""Market-wide analytics: top movers, breadth, indices, momentum and trading activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    max_by,
    month,
    percentile_approx,
    product,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
)

from pricebars.functions.dates import explode_periods
from pricebars.functions.numeric import exceeds_with_tolerance, simple_return
from pricebars.operators.daily import (
    get_daily_bars,
    get_daily_returns,
    history_window,
    with_bar_number,
)
from pricebars.operators.frames import with_moving_means
from pricebars.operators.indicators import (
    BY_DATE_AND_LOAD_ORDER,
    IndicatorWindows,
    get_latest_indicators,
    with_indicators,
)
from pricebars.operators.listings import SEGMENT_COLUMNS, with_exchange
from pricebars.operators.series import Series, with_rank
from pricebars.sources.scratch import materialize

INDEX_BASE = 100.0
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def get_latest_snapshot(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest dated bar with its indicators.

    ``days_behind`` is the number of days between that bar and the latest date in the dataset.
    """
    max_date = bars.agg(F.max("date")).scalar()
    closes = bars.select("symbol", "bar_id", "date", "close")
    return (
        get_latest_indicators(closes, series=BY_DATE_AND_LOAD_ORDER)
        .filter(col("date").isNotNull())
        .withColumn("days_behind", datediff(max_date, "date"))
    )


def get_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the daily top gainers and losers. Each task keeps its local top N before shuffling."""
    daily_return = col("return_1d")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        get_daily_returns(bars)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("date", "side", "place", "symbol", "close", daily_return)
    )


def compute_market_breadth(bars: DataFrame, window: int = 50) -> DataFrame:
    """Count each day's advancers, decliners and symbols above their moving average."""
    close = col("close")
    prev_close = col("previous")
    daily = with_bar_number(get_daily_bars(bars)).withColumn(
        "previous", lag(close).over(history_window())
    )
    is_above_ma = (col("bar_number") >= window) & exceeds_with_tolerance(
        close, col("mean")
    )
    daily_counts = (
        with_moving_means(daily, history_window(), "close", {"mean": window})
        .groupBy("date")
        .agg(
            count("*").alias("num_symbols"),
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            count_if(close == prev_close).alias("unchanged"),
            count_if(is_above_ma).alias(f"above_ma_{window}"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    advance_decline = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("date")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline)


def compute_exchange_indices(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per exchange by compounding the mean clipped return."""
    cumulative_window = Window.partitionBy("listing_exchange").orderBy("date")
    return (
        with_exchange(get_daily_returns(bars, clipped=True), listings)
        .groupBy("listing_exchange", "date")
        .agg(count("*").alias("num_symbols"), avg("return_1d").alias("mean_return"))
        .withColumn(
            "index_level",
            INDEX_BASE * product(1 + col("mean_return")).over(cumulative_window),
        )
    )


def compute_segment_rollup(
    bars: DataFrame, listings: DataFrame, window: int = 20
) -> DataFrame:
    """Roll up the enriched rows by exchange, category and fund flag, including a grand total.

    ``depth`` is the number of grouping columns. Bars are pre-aggregated per symbol and weighted by
    the number of listings, which avoids building the wide joined table.
    """
    windows = IndicatorWindows(means=(), volatility=window)
    measures = {"avg_close": "close", "avg_volatility": windows.volatility_column}
    symbol_totals = (
        with_indicators(bars, windows, BY_DATE_AND_LOAD_ORDER)
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            *(F.sum(column).alias(f"{column}_sum") for column in measures.values()),
            *(count(column).alias(f"{column}_count") for column in measures.values()),
        )
    )
    segments = listings.groupBy("symbol", *SEGMENT_COLUMNS).agg(
        count("*").alias("copies")
    )

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * coalesce("copies", lit(1)))

    means = [
        try_divide(
            weighted_sum(f"{column}_sum"), weighted_sum(f"{column}_count")
        ).alias(name)
        for name, column in measures.items()
    ]
    grouping_cols = [
        when(col("depth") > index, col(name)).alias(name)
        for index, name in enumerate(SEGMENT_COLUMNS)
    ]
    # A placeholder row guarantees a grand total for empty input, which ``rollup`` does not.
    placeholder = bars.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("depth")
    )
    return (
        symbol_totals.join(segments, "symbol", "left")
        .withColumn("depth", explode(sequence(lit(0), lit(len(SEGMENT_COLUMNS)))))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("depth", *grouping_cols)
        .agg(
            coalesce(weighted_sum("bars"), lit(0)).alias("num_rows"),
            count_distinct("symbol").alias("num_symbols"),
            *means,
        )
    )


def compute_momentum_quintiles(bars: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Form monthly quintiles by momentum over ``lookback_months`` and compute next-month returns."""
    month_number = year("month_start") * 12 + month("month_start")
    month_window = Window.partitionBy("symbol").orderBy("month_number")

    def close_at_offset(offset: int) -> Column:
        return F.max("close").over(month_window.rangeBetween(offset, offset))

    momentum = (
        get_daily_bars(bars)
        .groupBy("symbol", trunc("date", "month").alias("month_start"))
        .agg(max_by("close", "date").alias("close"))
        .withColumn("month_number", month_number)
        .select(
            "symbol",
            "month_start",
            (col("close") / close_at_offset(-lookback_months)).alias("momentum"),
            simple_return(close_at_offset(1), col("close")).alias("next_return"),
        )
        .filter(col("momentum").isNotNull())
    )
    rank_spec = Series(("month_start",), ("momentum", "symbol"))
    ranked = with_rank(materialize(momentum, "momentum"), rank_spec, "rank", "ranked")
    quintile = expr("5 * (rank - 1) div ranked + 1").cast("int").alias("quintile")
    return ranked.groupBy("month_start", quintile).agg(
        count("*").alias("num_symbols"),
        avg("momentum").alias("avg_momentum"),
        avg("next_return").alias("avg_next_return"),
    )


def compute_return_quantiles(bars: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate each month's median and tail quantiles of daily returns using mergeable sketches."""
    estimates = percentile_approx(
        "return_1d", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        get_daily_returns(bars)
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(count("*").alias("num_returns"), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def estimate_active_symbols(bars: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct symbols traded per day, month and year.

    HyperLogLog sketches are built once per day and merged for the longer periods. The default
    precision gives a standard error of 0.8%.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("symbol"), precision_bits)
    # Force a merge, because the estimate of an unmerged sketch depends on row order.
    merged = hll_union_agg("symbols")
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    return (
        bars.filter(col("date").isNotNull() & (col("volume") > 0))
        .groupBy("date")
        .agg(count("*").alias("bars"), sketch.alias("symbols"))
        .select(explode_periods("day", "month", "year"), "bars", "symbols")
        .groupBy("grain", "period_start")
        .agg(F.sum("bars").alias("num_rows"), estimate.alias("approx_symbols"))
    )
