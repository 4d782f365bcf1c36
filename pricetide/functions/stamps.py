"""Crawl timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    rlike,
    timestamp_seconds,
    translate,
    trim,
    unix_seconds,
    when,
)

# Year-month-day and time of day. The crawlers do not zero-pad: `2025-06-20 3:03:30`.
TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d? *\z"
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"

# Batch timestamp format used in file and folder names: `20250620T030330`.
BATCH_LABEL_PATTERN = r"\d{8}T\d{6}"
BATCH_LABEL_FORMAT = "%Y%m%dT%H%M%S"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def try_parse_timestamp(stamp: Column | str) -> Column:
    """Parse a timestamp string as UTC, returning null if it is invalid."""
    since_epoch = _parse_local_timestamp(stamp) - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return timestamp_seconds(since_epoch.cast("long"))


def parse_timestamp(stamp: Column | str) -> Column:
    """Parse a timestamp string as UTC, failing the query if it is invalid."""
    parse_error = raise_error(format_string("Unreadable stamp: '%s'", stamp))
    return when(isnotnull(stamp), coalesce(try_parse_timestamp(stamp), parse_error))


def is_unreadable(stamp: Column | str) -> Column:
    """Check whether a timestamp string cannot be parsed. Null counts as missing, not invalid."""
    return isnotnull(stamp) & _parse_local_timestamp(stamp).isNull()


def stamp_day(stamp: Column | str) -> Column:
    """Return the UTC date of a timestamp string, or null if it is invalid."""
    return _parse_local_timestamp(stamp).cast("date")


def batch_label(stamp: Column | str) -> Column:
    """Normalize a timestamp string to its canonical batch label, or null if it is invalid."""
    return translate(_parse_local_timestamp(stamp).cast("string"), " -:", "T")


def timestamp_from_file_name(file_name: Column | str) -> Column:
    """Convert the batch label at the end of a CSV file name to the crawlers' timestamp format.

    The result is unparseable if the label is missing or is not a valid date and time.
    """
    label = regexp_extract(file_name, rf"({BATCH_LABEL_PATTERN})\.csv\z", 1)
    return regexp_replace(
        label, r"(\d{4})(\d\d)(\d\d)T0?(\d\d?)(\d\d)(\d\d)", "$1-$2-$3 $4:$5:$6"
    )


def later(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to a whole-second timestamp. Adding a day interval would depend on the session's DST rules."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. Casting to date would use the session time zone."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def _parse_local_timestamp(stamp: Column | str) -> Column:
    """Parse to `timestamp_ntz`. The regex checks the format, as the cast is too lenient; the cast checks the values."""
    return when(
        rlike(stamp, lit(TIMESTAMP_PATTERN)), trim(stamp).try_cast("timestamp_ntz")
    )
