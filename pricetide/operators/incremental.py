"""High-water marks and upserts for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from pricetide.operators.skew import join_lookup
from pricetide.storage.workspace import materialize

MERGE_ACTION = "merge_action"
INSERT = "insert"
UPDATE = "update"
REJECT = "reject"


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows would update the same target row."""


def high_water_mark(df: DataFrame, ts_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest timestamp as `high_water_mark`, overall or grouped by `by`; null if there is none."""
    return df.groupBy(*by).agg(F.max(ts_col).alias("high_water_mark"))


def filter_by_high_water_mark(
    df: DataFrame, target: DataFrame, ts_col: str
) -> DataFrame:
    """Return rows strictly newer than the high-water mark of `target`, or no rows if it has no timestamps."""
    return df.filter(col(ts_col) > high_water_mark(target, ts_col).scalar())


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `source` into `target` with SQL `MERGE` semantics, raising if multiple source rows match a target row."""
    merge_plan = materialize(plan_merge(target, source, keys))
    conflict = merge_plan.filter(col(MERGE_ACTION) == REJECT).select(*keys).first()
    if conflict is not None:
        raise AmbiguousMergeError(f"Several source rows match {conflict.asDict()}")
    return apply_merge(target, merge_plan, keys)


def plan_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    unique_source: bool = False,
) -> DataFrame:
    """Tag each source row with its `merge_action`.

    A row is an insert if no target row has its key; null keys never match. Otherwise it is an update,
    unless other source rows share the key, in which case all are rejected. Pass `unique_source` to
    skip the duplicate count when the source is already deduplicated by key.
    """
    keys = list(keys)
    # A small source is broadcast to the target scan, so only matching keys are shuffled.
    matched_keys = (
        target.select(*keys).join(source.select(*keys), keys, "left_semi").distinct()
    )
    if unique_source:
        merge_plan = source.join(
            matched_keys.withColumn(MERGE_ACTION, lit(UPDATE)), keys, "left"
        )
    else:
        actions = source.groupBy(*keys).agg(
            when(count("*") == 1, UPDATE).otherwise(REJECT).alias(MERGE_ACTION)
        )
        merge_plan = join_lookup(
            source, actions.join(matched_keys, keys, "left_semi"), keys, "left"
        )
    return merge_plan.select(
        *source.columns, coalesce(MERGE_ACTION, lit(INSERT)).alias(MERGE_ACTION)
    )


def apply_merge(
    target: DataFrame, merge_plan: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the updates and inserts from a materialized `plan_merge` result to `target`.

    Duplicate target rows are all updated and remain duplicated; nothing is deleted. The target is only
    used in a left join, which, unlike a full outer join, can broadcast a small batch and lets adaptive
    query execution split a skewed key.
    """
    value_cols = [name for name in target.columns if name not in keys]
    updates = merge_plan.filter(col(MERGE_ACTION) == UPDATE).select(
        *keys, struct(*value_cols).alias("_new")
    )
    new_values = col("_new")
    updated = target.join(updates, list(keys), "left").withColumns(
        {
            name: when(new_values.isNotNull(), new_values[name]).otherwise(col(name))
            for name in value_cols
        }
    )
    inserts = merge_plan.filter(col(MERGE_ACTION) == INSERT)
    return updated.select(*target.columns).unionByName(inserts.select(*target.columns))
