"""Entry points that run the lake jobs on an archived dataset."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans.lake import archive, history
from pricetide.schemas import RAW_SCHEMA
from pricetide.session import create_small_df
from pricetide.sources.dataset import read_feed
from pricetide.sources.lake import VERSION, Lake, UnreadableLakeError
from pricetide.sources.replay import lake_folder
from pricetide.storage.workspace import new_temp_path, new_temp_table

log = logging.getLogger(__name__)

# Timestamp of the export that `lake_as_of` reproduces.
DEFAULT_AS_OF_TIME = datetime(2025, 6, 5, 8, tzinfo=timezone.utc)


def lake_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake to CSV and read it back. If its transaction log is unreadable, log an error and return no rows."""
    with lake_folder(Lake.from_dataset(spark, data_dir)) as table_path:
        try:
            return history.delta_to_csv(
                spark, table_path, new_temp_path(spark, "export")
            ).read()
        except UnreadableLakeError as error:
            log.error("The lake was not exported: %s", error)
            return create_small_df(spark, [], RAW_SCHEMA)


def lake_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the lake."""
    return history.snapshot_as_of(Lake.from_dataset(spark, data_dir), as_of)


def lake_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each commit actually inserted and deleted, using a persisted change table."""
    lake = Lake.from_dataset(spark, data_dir)
    change_table = new_temp_table(spark, "lake_changes", partition_by=VERSION)
    change_table.replace(history.compute_row_changes(lake))
    return history.summarize_changes(lake.commits, change_table.read())


def lake_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current lake snapshot with the feed, per batch."""
    return archive.reconcile(
        Lake.from_dataset(spark, data_dir).snapshot(), read_feed(spark, data_dir)
    )


def archive_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an archive of the lake backfilled with missing feed observations, and return its daily row counts."""
    table = new_temp_table(spark, "observations", partition_by=archive.STAMP_DAY)
    table.replace(
        archive.backfill_archive(
            Lake.from_dataset(spark, data_dir).snapshot(), read_feed(spark, data_dir)
        )
    )
    return archive.summarize_backfill(table.read())
