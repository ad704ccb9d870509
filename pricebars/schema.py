"""Column names, source header aliases and table schemas."""

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("date", *VALUE_COLUMNS)
DAY_KEY = ("symbol", "date")

# Accepted header aliases for each price file column.
PRICE_HEADERS = {
    "date": ("Date", "date"),
    "open": ("Open", "open"),
    "high": ("High", "high"),
    "low": ("Low", "low"),
    "close": ("Close", "close"),
    "adj_close": ("Adj Close", "Adj_Close", "adj_close"),
    "volume": ("Volume", "volume"),
}

# Source header name for each listing file column.
LISTING_HEADERS = {
    "symbol": "Symbol",
    "security_name": "Security Name",
    "listing_exchange": "Listing Exchange",
    "market_category": "Market Category",
    "is_etf": "ETF",
    "round_lot_size": "Round Lot Size",
    "test_issue": "Test Issue",
    "financial_status": "Financial Status",
    "cqs_symbol": "CQS Symbol",
    "nasdaq_symbol": "NASDAQ Symbol",
    "nextshares": "NextShares",
}
LISTING_COLUMNS = tuple(LISTING_HEADERS)

BAR_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint"
)
LISTING_SCHEMA = ", ".join(
    f"{name} {'double' if name == 'round_lot_size' else 'string'}"
    for name in LISTING_COLUMNS
)
RAW_LISTING_SCHEMA = (
    "symbol string, nasdaq_traded string, security_name string, listing_exchange string, "
    "market_category string, etf string, round_lot_size string, test_issue string, "
    "financial_status string, cqs_symbol string, nasdaq_symbol string, nextshares string"
)
FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, file_text string"

TABLE_SCHEMAS = {
    "price_bars": f"bar_id bigint, {BAR_SCHEMA}",
    "price_updates": f"update_id bigint, received_at timestamp_ntz, {BAR_SCHEMA}",
    "price_files": FILE_SCHEMA,
    "listings": RAW_LISTING_SCHEMA,
    "listing_updates": f"change_id bigint, effective_date date, {RAW_LISTING_SCHEMA}",
    "listing_files": FILE_SCHEMA,
}
