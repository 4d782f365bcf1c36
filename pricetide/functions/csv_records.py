"""Strict parsing of single CSV lines.

Spark's CSV parser silently repairs stray and unclosed quotes. Jobs that must validate every line of a
manual upload use these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
INTEGER_PATTERN = r"\A-?\d{1,18}\z"
BYTE_ORDER_MARK = "\ufeff"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is not a valid CSV record."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD_PATTERN), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unquote a field. An unquoted empty field becomes null, and `""` becomes an empty string."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def parse_header(line: Column) -> Column:
    """Return the column names in a header line, or null if the line is empty or not a valid CSV record."""
    header = regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")
    return when(header != "", transform(split_record(header), field_value))


def is_decimal(value: Column) -> Column:
    """Check for digits with an optional minus sign and fractional part. Exponents, `+` and words are rejected."""
    return value.rlike(DECIMAL_PATTERN)


def is_integer(value: Column) -> Column:
    """Check for an integer of at most 18 digits, which is guaranteed to fit in a long."""
    return value.rlike(INTEGER_PATTERN)
