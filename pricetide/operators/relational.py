"""Projections, filters, unions and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    row_number,
    struct,
)

from pricetide.functions.ordering import first_by, newest, smallest


def project_columns(
    df: DataFrame, columns: Sequence[str], derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add the `derived` columns, then select `columns` in the given order."""
    return df.withColumns(dict(derived or {})).select(*columns)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown from re-evaluating an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do so across a generator, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_batches(df: DataFrame, ts_col: str, *timestamps: str) -> DataFrame:
    """Return rows whose timestamp string exactly matches one of `timestamps`; `03:03:30` does not match `3:03:30`."""
    return df.filter(col(ts_col).isin(*timestamps))


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All inputs must have the same columns."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is no batch to unite")
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *sort_cols: Column | str
) -> DataFrame:
    """Return the first full row per key, ordered by `sort_cols`. Null keys are treated as equal.

    Uses an aggregation rather than a window, so map-side partial aggregation reduces a hot key to one
    row per task before the shuffle. See `functions.ordering` for descending and nulls-last ordering.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        first_by(struct(*value_cols), *sort_cols).alias("_row")
    )
    return first_rows.select(*keys, "_row.*").select(*df.columns)


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by` (ascending, nulls last), or any row if it is omitted."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    if set(df.columns) - set(keys) == {order_by[0]}:
        # Fast path: same result as below, using a hash aggregate that avoids a sort.
        return (
            df.groupBy(*keys)
            .agg(F.min(order_by[0]).alias(order_by[0]))
            .select(*df.columns)
        )
    return first_per_key(df, keys, *map(smallest, order_by))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ts_col: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key, breaking ties by `tie_break` (ascending, nulls last)."""
    return first_per_key(df, keys, newest(ts_col), *map(smallest, tie_break))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows. With `order_by`, the result is deterministic and includes a `row_no` column."""
    if not order_by:
        return df.limit(n)
    sort_cols = [asc_nulls_last(name) for name in order_by]
    return (
        df.orderBy(*sort_cols)
        .limit(n)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*")
    )
