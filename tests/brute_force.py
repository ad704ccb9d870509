"""Reference pandas implementations of daily bars and returns for the brute-force checks."""

from functools import cache

import numpy as np
import pandas as pd


@cache
def daily_bars(data_dir: str) -> pd.DataFrame:
    """Return the last loaded bar per symbol and date, dropping those with an unusable close.

    Adds the daily return as ``change`` and the clipped return as ``clipped``.
    """
    bars = pd.read_parquet(f"{data_dir}/price_bars.parquet").dropna(subset="date")
    latest = bars.sort_values("bar_id").drop_duplicates(["symbol", "date"], keep="last")
    daily = latest[np.isfinite(latest.close) & (latest.close > 0)].sort_values(
        ["symbol", "date"]
    )
    daily_return = daily.close / daily.groupby("symbol").close.shift() - 1
    return daily.assign(
        change=daily_return, clipped=daily_return.clip(-0.25, 0.25)
    ).reset_index(drop=True)


def returns(data_dir: str) -> pd.DataFrame:
    return daily_bars(data_dir).dropna(subset="change")


def return_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot clipped returns into a symbol-by-date matrix, with NaN for missing values."""
    return returns(data_dir).pivot(index="symbol", columns="date", values="clipped")
