"""Point-in-time snapshots of the lake, and row-level changes between its versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, when

from pricetide.operators.skew import join_lookup
from pricetide.sinks.csv_files import export_csv
from pricetide.sources.lake import DATA_FILE, VERSION, Lake, delta_scan, last_actions
from pricetide.storage.export import Export


def delta_to_csv(
    spark: SparkSession, table_path: str, output_path: str, version: int | None = None
) -> Export:
    """Export a Delta table snapshot to CSV. An unreadable transaction log raises and leaves any earlier export intact."""
    return export_csv(delta_scan(spark, table_path, version), output_path)


def snapshot_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Return the rows of the latest version committed at or before `as_of`, each with that `commit_version`."""
    version = (
        lake.commits.filter(col("committed_at") <= as_of).agg(F.max(VERSION)).first()[0]
    )
    snapshot = (
        lake.rows.drop(DATA_FILE).limit(0)
        if version is None
        else lake.snapshot(version)
    )
    return snapshot.select(lit(version).cast("long").alias(VERSION), "*")


def compute_row_changes(lake: Lake) -> DataFrame:
    """Return the distinct rows that each version inserted or deleted, with `change_type` and the number of `copies`.

    Only added and removed files are compared, never full snapshots. Rows that only move between
    files cancel out.
    """
    columns = lake.rows.drop(DATA_FILE).columns
    signed_rows = join_lookup(lake.rows, _file_transitions(lake), [DATA_FILE])
    net_changes = (
        signed_rows.groupBy(VERSION, *columns)
        .agg(F.sum("sign").alias("net"))
        .filter(col("net") != 0)
    )
    change_type = when(col("net") > 0, "insert").otherwise("delete")
    return net_changes.select(
        VERSION,
        change_type.alias("change_type"),
        F.abs("net").alias("copies"),
        *columns,
    )


def summarize_changes(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Per commit, count the inserts and deletes from `compute_row_changes` and the table's resulting row count."""
    totals = changes.groupBy(VERSION).agg(
        F.sum(when(col("change_type") == "insert", col("copies"))).alias(
            "rows_inserted"
        ),
        F.sum(when(col("change_type") == "delete", col("copies"))).alias(
            "rows_deleted"
        ),
    )
    per_commit = (
        commits.select(VERSION, "operation").join(totals, VERSION, "left").fillna(0)
    )
    net_change = col("rows_inserted") - col("rows_deleted")
    return per_commit.withColumn(
        "live_rows", F.sum(net_change).over(Window.orderBy(VERSION))
    )


def _file_transitions(lake: Lake) -> DataFrame:
    """Return the commits at which each file is added to (`sign` 1) or removed from (-1) the table.

    An action logged under a version that was never committed is attributed to the next commit.
    """
    committed = lake.commits.select(VERSION, col(VERSION).alias("commit"))
    versions = lake.actions.select(VERSION).distinct().join(committed, VERSION, "full")
    next_commits = versions.withColumn(
        "commit", F.min("commit").over(Window.orderBy(desc(VERSION)))
    ).dropna()

    file_states = last_actions(lake.actions.join(next_commits, VERSION), "commit")
    was_live = lag("is_add", default=False).over(
        Window.partitionBy(DATA_FILE).orderBy("commit")
    )
    sign = col("is_add").cast("int") - was_live.cast("int")
    return file_states.select(
        DATA_FILE, col("commit").alias(VERSION), sign.alias("sign")
    ).filter(col("sign") != 0)
