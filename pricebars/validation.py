"""Input validation that fails a job before it modifies any data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(RuntimeError):
    """Raised when a job's input data fails validation."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(columns) if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"input lacks the columns: {', '.join(missing_columns)}")


def require_rows(df: DataFrame, description: str) -> None:
    """Raise ``InputError`` if ``df`` is empty."""
    if df.isEmpty():
        raise InputError(f"{description} has no rows")
