"""Sort key expressions that let `min_by` select the first row of each group in an aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, min_by, struct, unix_micros


def smallest(value: Column | str) -> Column:
    """Build an ascending sort key with nulls last."""
    return struct(isnull(value), value)


def newest(timestamp: Column | str) -> Column:
    """Build a descending timestamp sort key with nulls last."""
    return smallest(-unix_micros(timestamp))


def first_by(value: Column | str, *sort_keys: Column | str) -> Column:
    """Aggregate each group to the `value` of its first row when ordered by `sort_keys`."""
    return min_by(value, struct(*sort_keys))
