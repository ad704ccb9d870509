"""Conform listing attributes, join them to bars and track their change history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, upper

from pricebars.functions.names import quote_names
from pricebars.functions.parsing import parse_number
from pricebars.operators.joins import as_of_join, lookup_join
from pricebars.operators.versions import get_latest_rows
from pricebars.schema import LISTING_COLUMNS

UNKNOWN_EXCHANGE = "unknown"
SEGMENT_COLUMNS = ("listing_exchange", "market_category", "is_etf")
STATUS_COLUMNS = (*SEGMENT_COLUMNS, "financial_status")


def conform_listings(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by any known listing columns, normalised for joining.

    The symbol is upper-cased but not trimmed, and the lot size is parsed as a number (null if
    invalid). All other text is unchanged.
    """
    renamed = raw_df.withColumnRenamed("etf", "is_etf")
    exprs = {
        "symbol": upper("symbol"),
        "round_lot_size": parse_number(col("round_lot_size")),
    }
    known_cols = [name for name in LISTING_COLUMNS if name in renamed.columns]
    return renamed.select(
        *keep, *(exprs.get(name, col(name)).alias(name) for name in known_cols)
    )


def attach_listings(
    bars: DataFrame, listings: DataFrame, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Left join bars to listings on symbol. A bar with several listings yields a row for each."""
    attributes = [name for name in listings.columns if name != "symbol"]
    valid_listings = listings.filter(col("symbol").isNotNull())
    joined = lookup_join(bars, valid_listings, ["symbol"], spread_by=spread_by)
    return joined.select(*quote_names(bars.columns), *attributes)


def with_exchange(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each symbol's minimum ``listing_exchange``, defaulting to ``unknown``.

    The join does not handle skew, so ``df`` should already be aggregated over time.
    """
    valid_listings = listings.dropna(subset=["symbol", "listing_exchange"])
    exchanges = valid_listings.groupBy("symbol").agg(
        F.min("listing_exchange").alias("listing_exchange")
    )
    return df.join(exchanges, "symbol", "left").fillna(
        UNKNOWN_EXCHANGE, ["listing_exchange"]
    )


def is_usable_notice() -> Column:
    """Return a predicate for listing notices with a non-null symbol and effective date."""
    return col("symbol").isNotNull() & col("effective_date").isNotNull()


def get_daily_notices(notices: DataFrame) -> DataFrame:
    """Conform valid notices and deduplicate to the last filed per symbol and effective date."""
    conformed = conform_listings(
        notices.filter(is_usable_notice()), ("change_id", "effective_date")
    )
    return get_latest_rows(conformed, ("symbol", "effective_date"), "change_id")


def build_validity_periods(notices: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each symbol's name, exchange, category and status.

    ``valid_to`` is exclusive, and null for the current period.
    """
    tracked_cols = ("security_name", *STATUS_COLUMNS)
    window = Window.partitionBy("symbol").orderBy("effective_date")
    state = struct(*tracked_cols)
    return (
        get_daily_notices(notices)
        .withColumn("changes", ~state.eqNullSafe(lag(state).over(window)))
        .filter("changes")
        .select(
            "symbol",
            col("effective_date").alias("valid_from"),
            lead("effective_date").over(window).alias("valid_to"),
            *tracked_cols,
        )
    )


def attach_listings_as_of(
    bars: DataFrame, notices: DataFrame, attributes: Sequence[str] = STATUS_COLUMNS
) -> DataFrame:
    """Join each bar to the notice in effect on its date, preserving the row count."""
    columns = ("change_id", "effective_date", *attributes)
    versions = get_daily_notices(notices).select("symbol", *columns)
    joined = as_of_join(bars, versions, "symbol", "date", "effective_date")
    return joined.select(*quote_names(bars.columns), *columns)
