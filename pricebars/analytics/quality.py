"""Data quality checks: rule violations, duplicate bars, restatements, stale prices and bad ticks."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    stddev_pop,
    struct,
    trim,
    try_divide,
    when,
)

from pricebars.functions.dates import is_weekend
from pricebars.functions.numeric import MIN_VOLATILITY, is_finite, is_usable_price
from pricebars.operators.daily import (
    get_daily_bars,
    history_window,
    expanding_window,
    with_bar_number,
    with_returns,
)
from pricebars.operators.joins import prefilter_by_keys
from pricebars.operators.versions import (
    aggregate_by_symbol_date,
    get_latest_bars,
    latest_value_aggregates,
)
from pricebars.schema import DAY_KEY, PRICE_COLUMNS, VALUE_COLUMNS

# A return counts as reverted if the ratio of the next close to the previous close is in this range.
REVERSAL_RATIO_RANGE = (0.95, 1.05)


def get_validation_rules() -> dict[str, Column]:
    """Return the row-level validation rules as a mapping of rule name to violation condition."""
    high, low = col("high"), col("low")
    has_range = is_finite(high) & is_finite(low)
    out_of_range = [
        is_finite(x) & ((x < low) | (x > high)) for x in map(col, ("open", "close"))
    ]
    return {
        "null_date": col("date").isNull(),
        "weekend": is_weekend(),
        "missing_value": _any(col(name).isNull() for name in VALUE_COLUMNS),
        "bad_price": _any(~is_usable_price(col(name)) for name in PRICE_COLUMNS),
        "negative_volume": col("volume") < 0,
        "high_below_low": has_range & (high < low),
        "outside_range": has_range & (low <= high) & _any(out_of_range),
    }


def violates_any_rule() -> Column:
    """Return whether a bar violates any rule from ``get_validation_rules``; never null."""
    return coalesce(_any(get_validation_rules().values()), lit(False))


def violated_rules() -> Column:
    """Return the names of the rules that a bar violates, as an array."""
    return array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in get_validation_rules().items()
            )
        )
    )


def deduplicate(bars: DataFrame) -> DataFrame:
    """Return the most recently loaded bar per symbol and date, with a count of its ``versions``.

    ``conflicting`` is true if any two versions differ. Null differs from every non-null value.
    """
    # Aggregate scalar columns rather than a struct to avoid a sort-based aggregation.
    conflict_checks = [
        ~F.min(name).eqNullSafe(F.max(name)) | count(name).between(1, count("*") - 1)
        for name in VALUE_COLUMNS
    ]
    return aggregate_by_symbol_date(
        bars,
        *latest_value_aggregates("bar_id", VALUE_COLUMNS),
        count("*").alias("versions"),
        _any(conflict_checks).alias("conflicting"),
    ).select("bar_id", *DAY_KEY, *VALUE_COLUMNS, "versions", "conflicting")


def find_restatements(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per stored value that merging ``updates`` would change."""
    old = get_latest_bars(prefilter_by_keys(bars, updates.select(*DAY_KEY)))
    new = get_latest_bars(updates, "update_id")
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            old[name].cast("double").alias("old_value"),
            new[name].cast("double").alias("new_value"),
            old[name].eqNullSafe(new[name]).alias("is_same"),
        )
        for name in VALUE_COLUMNS
    ]
    return (
        old.join(new, list(DAY_KEY))
        .select(*DAY_KEY, inline(array(*comparisons)), "update_id")
        .filter(~col("is_same"))
        .drop("is_same")
    )


def check_listing_coverage(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Reconcile bars with conformed listings by symbol.

    ``near_match`` flags an unlisted symbol that would match if the listing's key were trimmed.
    """
    listed = listings.filter(col("symbol").isNotNull())
    tagged_symbols = (
        bars.select("symbol", lit("bar").alias("source"))
        .union(listed.select("symbol", lit("listing")))
        .union(listed.select(trim("symbol"), lit("trimmed")))
    )
    counts = tagged_symbols.groupBy("symbol").agg(
        count_if(col("source") == "bar").alias("num_bars"),
        count_if(col("source") == "listing").alias("num_listings"),
        bool_or(col("source") == "trimmed").alias("listed_once_trimmed"),
    )
    num_bars = col("num_bars")
    num_listings = col("num_listings")
    status = (
        when(num_listings == 0, "unlisted")
        .when(num_bars == 0, "no_prices")
        .when(num_listings > 1, "duplicated")
        .otherwise("matched")
    )
    near_match = (num_listings == 0) & col("listed_once_trimmed")
    return counts.filter(num_bars + num_listings > 0).select(
        "symbol",
        num_bars,
        num_listings,
        status.alias("status"),
        near_match.alias("near_match"),
    )


def find_stale_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` daily bars with the same close, a sign of halted tickers.

    Each run is measured from the cumulative counts at its first and last bar. Grouping by run would
    hold an entry in memory for nearly every bar, because most runs contain a single bar.
    """
    close = col("close")
    is_start = col("starts")
    is_end = col("ends")
    traded_flag = when(col("volume") > 0, 1).otherwise(0)
    start_state = struct(
        "date", "bar_number", (col("traded") - traded_flag).alias("traded")
    )
    return (
        with_bar_number(get_daily_bars(bars, "volume"))
        .withColumns(
            {
                "starts": ~close.eqNullSafe(lag(close).over(history_window())),
                "ends": ~close.eqNullSafe(lead(close).over(history_window())),
                "traded": F.sum(traded_flag).over(expanding_window()),
            }
        )
        .filter(is_start != is_end if min_bars > 1 else is_start | is_end)
        .withColumn(
            "first",
            when(is_start, start_state).otherwise(
                lag(start_state).over(history_window())
            ),
        )
        .filter(is_end)
        .select(
            "symbol",
            col("first.date").alias("run_start"),
            col("date").alias("run_end"),
            (col("bar_number") - col("first.bar_number") + 1)
            .cast("bigint")
            .alias("num_bars"),
            close,
            (col("traded") - col("first.traded")).alias("traded_bars"),
        )
        .filter(col("num_bars") >= min_bars)
    )


def detect_return_outliers(
    bars: DataFrame, window: int = 20, min_score: float = 5.0
) -> DataFrame:
    """Find returns beyond ``min_score`` times the volatility of the preceding ``window`` returns.

    ``reverted`` flags outliers reversed by the next bar, which are more likely bad ticks than news.
    """
    lookback_window = history_window().rowsBetween(-window, -1)
    reversal_ratio = lead("close").over(history_window()) / lag("close").over(
        history_window()
    )
    low, high = REVERSAL_RATIO_RANGE
    returns = with_bar_number(with_returns(get_daily_bars(bars))).withColumns(
        {
            "prior_vol": stddev_pop("return_1d").over(lookback_window),
            "reverted": coalesce(
                (reversal_ratio > low) & (reversal_ratio < high), lit(False)
            ),
        }
    )
    return (
        returns.filter(
            (col("bar_number") > window + 1) & (col("prior_vol") > MIN_VOLATILITY)
        )
        .withColumn("score", try_divide("return_1d", "prior_vol"))
        .filter(F.abs("score") > min_score)
        .select(*DAY_KEY, "return_1d", "prior_vol", "score", "reverted")
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
