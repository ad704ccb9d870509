"""Parse strings into typed values. Invalid input yields null, regardless of ANSI mode.

Spark's casts alone are too lenient: ``2024`` would parse as a date and ``12d`` as a price.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

# A time of day, with optional seconds, fractional seconds, AM/PM marker and time zone.
TIME_SUFFIX = (
    r"(?: +|T)(?:[01]?\d|2[0-3]):[0-5]\d(?::(?:[0-5]\d|60)(?:\.\d+)?)?(?: ?[AP]M)?"
    r"(?: ?(?:Z|UTC|[A-Z]{2,3}T))?(?: ?[+-](?:0\d|1[0-8])(?::?[0-5]\d)?)?"
)

_DATE = rf"^(?!0000)\d{{4}}-\d\d?-\d\d?(?:\z|{TIME_SUFFIX}\z)"
_NUMBER = r"^\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan|infinity|inf))\s*+$"


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date, zero-padded or not, dropping any valid time suffix."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_number(text: Column, no_letters: Column | bool = False) -> Column:
    """Parse a decimal number, NaN or infinity, rejecting currency signs and digit separators.

    Where ``no_letters`` is true, the regex is skipped: the cast alone is strict enough, and faster.
    """
    return when(lit(no_letters) | text.rlike(_NUMBER), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, rejecting decimals such as ``100.0``."""
    return text.try_cast("bigint")


def parse_whole_part(text: Column) -> Column:
    """Parse a finite number and truncate it to an integer; null on 64-bit overflow."""
    truncated = regexp_replace(text, r"\.\d+$", ".0")
    # Cast via decimal because a double would lose precision on large values.
    return coalesce(
        parse_integer(text), truncated.try_cast("decimal(38,19)").try_cast("bigint")
    )
