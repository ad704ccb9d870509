"""Expressions that split CSV text, with one record per line, into lines and fields.

``from_csv`` needs one schema for all rows. These expressions return arrays instead, so that files
with different headers can be read in a single scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

_BLANK = r"[\x00-\x09\x0b\x0c\x0e-\x20]"
_NON_BLANK_LINE = rf"(?:\A\uFEFF?+|[\r\n])({_BLANK}*+[^\r\n]++)"
_FIELD = r'([ \t]*+"(?:[^"]++|"")*+"[ \t]*+|[^,]*+),'


def first_line(text: Column) -> Column:
    """Return the first non-blank line without BOM or line ending, or an empty string if none."""
    return regexp_extract(text, _NON_BLANK_LINE, 1)


def non_blank_lines(text: Column) -> Column:
    """Return all non-blank lines in order, without BOM or line endings."""
    return regexp_extract_all(text, lit(_NON_BLANK_LINE), 1)


def split_fields(line: Column, strip: bool = False) -> Column:
    """Split a line into unquoted fields. ``strip`` trims whitespace inside and outside quotes."""

    def parse_field(field: Column) -> Column:
        return (
            _strip_blanks(_unquote(_strip_blanks(field))) if strip else _unquote(field)
        )

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1), parse_field
    )


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner_text = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def _strip_blanks(text: Column) -> Column:
    return btrim(text, lit(" \t"))
