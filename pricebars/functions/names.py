"""Helpers for safely referencing columns whose names come from the data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quote_names(names: Iterable[str]) -> list[str]:
    """Quote names with backticks so that Spark does not treat a dot as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(*quote_names([name]))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Escape $ to prevent Spark's ${name} variable substitution.
    return "'" + escaped.replace("$", "\\u0024") + "'"
