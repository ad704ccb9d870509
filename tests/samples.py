"""Builders for small test datasets. All tickers, prices and corrupted text are synthetic."""

import datetime
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricebars.schema import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
FIRST_DAY = datetime.date(2023, 1, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = TABLE_SCHEMAS | {
    "events": "event_id bigint, user_id bigint, ts timestamp_ntz, value double"
}


def day(number: int) -> datetime.date:
    """Return the date ``number`` weekdays after ``FIRST_DAY``."""
    return FIRST_DAY + datetime.timedelta(weeks=number // 5, days=number % 5)


def bar(
    symbol: str, date: datetime.date | None, close: float | None, volume: int = 100
) -> tuple:
    """Build a price bar with all five price fields set to ``close``."""
    return (symbol, date, *[close] * 5, volume)


def make_price_history(
    symbol: str, closes: Iterable[float | None], start: int = 0
) -> list[tuple]:
    return [
        bar(symbol, day(start + index), close) for index, close in enumerate(closes)
    ]


def closes_from_returns(
    returns: Iterable[float], initial_close: float = 50.0
) -> list[float]:
    closes = [initial_close]
    for daily_return in returns:
        closes.append(closes[-1] * (1 + float(daily_return)))
    return closes


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    fields = [field.split() for field in _SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), _SCHEMAS[table_name]
    )


def make_bars_df(spark: SparkSession, bars: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of raw bars with sequential IDs in input order."""
    return make_df(
        spark, "price_bars", [(index, *row) for index, row in enumerate(bars)]
    )


def listing(
    symbol: str | None, exchange: str | None = "N", etf: str | None = "N"
) -> tuple:
    security_name = f' {symbol} "Énergie", Inc. \\ '
    return (
        symbol,
        "Y",
        security_name,
        exchange,
        " ",
        etf,
        "100.0",
        "N",
        None,
        symbol,
        symbol,
        "N",
    )


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def write_tables(tables: Mapping[str, Sequence[tuple]], base_dir: Path) -> str:
    """Write every table to ``base_dir`` as Parquet; those missing from ``tables`` are empty."""
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), base_dir / f"{name}.parquet"
        )
    return str(base_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables covering schema-valid edge cases, with a third of the bars skewed to one symbol."""
    rng = random.Random(7)
    symbols = [
        "AAA",
        "aaa",
        "0050",
        "B.B",
        "C#$+=/%41",
        "",
        " PAD ",
        "ÄÖ",
        "\uff5e",
        "\U0001f4c8",
    ]
    bars = _make_edge_case_bars(rng, symbols)
    listing_symbols = [*symbols, "HOT", "FLAT", "hot", "ONE ", "NEW", None]
    listings = [
        listing(
            rng.choice(listing_symbols),
            rng.choice(["N", "Q", None]),
            rng.choice(["Y", "N", "y", None]),
        )
        for _ in range(24)
    ]
    listing_updates = [
        (
            index,
            rng.choice([None, *map(day, range(0, 340, 20))]),
            *listing(rng.choice(listing_symbols), rng.choice(["N", "Q", None])),
        )
        for index in range(150)
    ]
    # Arrival timestamps span the daylight saving time gap in the test session's time zone.
    midnight = datetime.datetime(2025, 3, 9)
    price_updates = [
        (
            index,
            midnight
            + datetime.timedelta(days=rng.choice([-20, 0]), minutes=rng.randrange(300)),
            *bar(
                rng.choice([*symbols[:7], "HOT", "HOT", "HOT", "NEW"]),
                rng.choice([None, midnight.date(), day(3), *map(day, range(290, 345))]),
                rng.choice([None, NAN, 0.0, *(rng.uniform(40, 60) for _ in range(60))]),
            ),
        )
        for index in range(300)
    ]
    events = [
        (
            rng.randrange(40),
            rng.choice([None, 1, 1, 2]),
            rng.choice(
                [
                    None,
                    midnight,
                    midnight + datetime.timedelta(hours=2.5, microseconds=1),
                ]
            ),
            rng.choice([None, NAN, 0.0, 1.5, 2.0, 4.0, 7.0, 9.0]),
        )
        for _ in range(300)
    ]
    return {
        "price_bars": [(3 * index - 50, *row) for index, row in enumerate(bars)],
        "price_updates": price_updates + price_updates[::7],
        "listings": listings + listings[:3] + [(None,) * 12],
        "listing_updates": listing_updates + listing_updates[::9],
        "price_files": [
            (path, midnight, text) for path, text in EDGE_CASE_PRICE_FILES.items()
        ],
        "listing_files": [
            (path, midnight, text) for path, text in EDGE_CASE_LISTING_FILES.items()
        ],
        "events": events + events[:1] * 100,
    }


def _make_edge_case_bars(rng: random.Random, symbols: list[str]) -> list[tuple]:
    def make_random_walk(
        symbol: str, days: Iterable[int], corruption_rate: float
    ) -> list[tuple]:
        rows, close = [], 50.0
        for number in days:
            close = round(
                close * (1 + rng.gauss(0, 0.03)) * rng.choice([1] * 80 + [0.5, 2]), 2
            )
            adjustment_factor = 0.5 if number < 100 else 0.99 if number < 200 else 1.0
            prices = [
                close * 0.99,
                close * 1.02,
                close * 0.97,
                close,
                close * adjustment_factor,
            ]
            bad_prices = [None, NAN, INF, -INF, 0.0, -0.0, -close, 3 * close]
            prices = [
                rng.choice(bad_prices) if rng.random() < corruption_rate else price
                for price in prices
            ]
            volume = rng.choice([None, -5, 0, 1 << 40, *range(100, 130)])
            saturday = day(number - number % 5) + datetime.timedelta(days=5)
            date = (
                rng.choice([None, saturday])
                if rng.random() < corruption_rate
                else day(number)
            )
            rows.append((symbol, date, *prices, volume))
        return rows

    bars = []
    for index, symbol in enumerate(symbols):
        days = [
            n for n in range(index * 5, 330) if rng.random() > 0.03 and n // 30 != index
        ]
        bars += make_random_walk(
            symbol, sorted(days + rng.sample(days, 10)), corruption_rate=0.004 * index
        )
    bars += make_random_walk(
        "HOT", sorted([*range(330), *[150] * 1000]), corruption_rate=0.001
    )
    bars += [bar("HOT", None, rng.uniform(1, 2)) for _ in range(300)]
    bars += [("TWIN", *row[1:]) for row in bars if row[0] == "AAA"]
    bars += [("HEIR", *row[1:]) for row in bars if row[0] == "B.B"][:40]
    bars += make_price_history("FLAT", [7.0] * 300) + make_price_history(
        "UP", range(1, 70)
    )
    bars += [
        bar("ONE", day(5), 1.0),
        bar("UNDATED", None, 2.0),
        *make_price_history("NULL", [None] * 3),
    ]
    rng.shuffle(bars)
    return bars


EDGE_CASE_PRICE_FILES = {
    "stocks/aaa.csv": f"{HEADER}\n2024-01-03,1,2,0.5,1.5,1.4,10\n2024-1-2,1,2,0.5,0,1.4,11\n",
    "stocks/AAA.CSV": f"\ufeff\r\n \r\n{HEADER}\r\n\r\n2024-01-03 00:00:00,1,2,0.5,1.25,1.4,10",
    "stocks/0050.csv": (
        "volume,Adj_Close,Close,Low,High,Open,Date\n7,6,5,4,3,2,2024-01-02\n,,,,,,\n"
    ),
    "stocks/B.B.csv": f'{HEADER}\n"2024-01-02"," 1 ", 2 ,"",NaN,1e2,"5000000000"\n2024-01-03,1\n',
    "stocks/P#Q+R %41=é.csv": HEADER + "\n2024-01-02,1,1,1,3,1,1" * 60,
    "stocks/EMPTY.csv": f"{HEADER}\n",
    "stocks/notes.txt": "not prices",
    "stocks/_X=.csv": "hidden",
    "stocks/.Y.csv": "hidden",
    "stocks/rev=1/OLD.csv": f"{HEADER}\n2020-01-02,1,1,1,1,1,1\n",
    "_late/.x/HID.csv": f"{HEADER}\n2020-01-02 N/A,1,1,1,1,1,1\n",
    "inbox/1/ZERO.csv": "",
    "inbox/1/BLANK.csv": "\ufeff\n\n",
    "inbox/1/CAPS.csv": f"{HEADER.replace('Date', 'DATE')}\n2024-01-02,1,1,1,1,1,1\n",
    "inbox/2/TWICE.csv": f"{HEADER},Adj_Close,open\n2024-01-02,1,1,1,1,1,1,1,1\n",
    "inbox/2/aaa.csv": (
        f'Note,{HEADER}\n"a, ""b""",2025-02-30,null,$7.25,"1,204.50",-Infinity,N/A,100.9,surplus\n'
        f"Note,{HEADER}\n#,12/16/2024,1,1,1,1,1,9223372036854775808\nx,2024,.5,5.,12d,1,1,-1e3\n"
    ),
}

EDGE_CASE_LISTING_FILES = {
    "meta/a.csv": '\ufeffETF,Symbol,Desk,Security Name\r\nY,abc ,1," A, ""B"" 電 "\r\n\r\nN,,2\r\n',
    "meta/b.csv": 'Symbol,Round Lot Size,Market Category\nX,100.0, \nX,many,""\nSymbol\n',
    "meta/2020/no_key.csv": "symbol, Symbol\nA,B\n",
    "meta/2020/header_only.csv": "Symbol,ETF\n \n",
    "meta/2020/zero.csv": "",
}


def corrupt_files(base_dir: Path, pattern: str, spare: Iterable[str]) -> None:
    """Write a corrupt Parquet file to each matching directory, skipping path suffixes in ``spare``."""
    target_dirs = [
        path for path in base_dir.glob(pattern) if not str(path).endswith(tuple(spare))
    ]
    assert target_dirs
    for path in target_dirs:
        write_files(path, {"torn.parquet": "corrupted for the test"})
