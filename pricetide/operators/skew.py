"""Joins and row numbering for skewed data, where one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from pricetide.storage.workspace import materialize

# The list of keys to salt is broadcast, so it is capped at this many, hottest first. Any other key
# accounts for less than 1/_MAX_SALTED_KEYS of the work and is joined without salting.
_MAX_SALTED_KEYS = 20_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a derived `lookup` that has few rows per key.

    The lookup is materialized first, so Spark broadcasts it only if its actual size allows. Above
    that size both sides are plain shuffles, which adaptive query execution needs to split a hot key
    across tasks; it cannot do so when one side comes directly from an aggregation on that key.
    """
    return df.join(materialize(lookup), list(on), how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "inner",
    slice_rows: int = 1000,
) -> DataFrame:
    """Join `df` to a `lookup` that has few rows per key, salting hot keys to spread them across tasks.

    A hot key's rows are assigned a salt by the hash of `row_id`, and its lookup rows are replicated
    for every salt. `df` is read twice, so it should be materialized or cheap to compute.
    """
    salt_counts = df.groupBy(*on).agg(ceil(count("*") / slice_rows).alias("_salt"))
    hot_keys = _broadcast_hot_keys(salt_counts, on, col("_salt"))
    salted = df.join(hot_keys, list(on), "left").withColumn(
        "_salt", _assign_salt("_salt", row_id)
    )
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", _explode_salts("_salt")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    slice_rows: int = 500,
) -> DataFrame:
    """Inner join two DataFrames in which a key may have many rows on both sides. Both sides are read twice.

    Such a key is small in bytes but costs the product of its row counts, which adaptive query
    execution does not detect. Its rows are salted on both sides, and each pair of salts is a tile
    that can run in a separate task. The sides must have no columns in common except the join keys.
    """
    all_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    salt_counts = all_keys.groupBy(*on).agg(
        ceil(count_if("_is_left") / slice_rows).alias("_down"),
        ceil(count_if(~col("_is_left")) / slice_rows).alias("_across"),
    )
    hot_keys = _broadcast_hot_keys(salt_counts, on, col("_down") * col("_across"))

    def assign_tiles(
        df: DataFrame, row_id: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = df.join(hot_keys, list(on), "left").withColumn(
            salt_col, _assign_salt(salt_col, row_id)
        )
        return salted.withColumn(other_salt_col, _explode_salts(other_salt_col))

    left = assign_tiles(left, left_id, "_down", "_across")
    right = assign_tiles(right, right_id, "_across", "_down")
    # Size estimates ignore exploded rows, so force a sort-merge join to keep either side from being broadcast.
    return left.join(right.hint("merge"), [*on, "_down", "_across"]).drop(
        "_down", "_across"
    )


def exclusive_running_sum(
    value: Column | str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the window sum of `value` over each key's preceding rows, 0 for the first. For aggregated rows only."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: str,
    name: str,
    **per_key_columns: Column,
) -> DataFrame:
    """Number each key's rows from 1 by (`chunk`, `order`) without sorting a whole key in one task.

    Rows are numbered within their chunk, whose size the caller must bound, and offset by the sizes of
    the key's earlier chunks. Keys and chunks must not be null. `per_key_columns`, which depend only
    on the key, are also added, and are computed once per chunk instead of per row.
    """
    chunk_keys = [*keys, chunk]
    offsets = (
        df.groupBy(*chunk_keys)
        .count()
        .select(
            *chunk_keys, exclusive_running_sum("count", keys, [chunk]).alias("_offset")
        )
    )
    chunk_row_number = row_number().over(Window.partitionBy(*chunk_keys).orderBy(order))
    joined = df.join(offsets.withColumns(per_key_columns), chunk_keys)
    return joined.select(
        *df.columns, *per_key_columns, (col("_offset") + chunk_row_number).alias(name)
    )


def _broadcast_hot_keys(
    salt_counts: DataFrame, keys: Sequence[str], num_splits: Column
) -> DataFrame:
    return broadcast(
        salt_counts.filter(num_splits > 1)
        .orderBy(num_splits.desc(), *keys)
        .limit(_MAX_SALTED_KEYS)
    )


def _assign_salt(salt_count_col: str, row_id: str) -> Column:
    return pmod(xxhash64(row_id), coalesce(salt_count_col, lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(salt_count_col, lit(1)) - 1))
