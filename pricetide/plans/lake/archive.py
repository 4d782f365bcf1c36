"""Reconciliation of the lake with the feed, and backfill of missing observations into an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, least, lit

from pricetide.functions.stamps import stamp_day
from pricetide.schemas import OBSERVATION_KEY, PRICE, RAW_SCHEMA, RAW_TIMESTAMP

STAMP_DAY = "stamp_day"


def reconcile(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Per raw timestamp, count the rows in both the lake and the feed or in only one, including duplicates."""
    row_counts = (
        _union_archive_and_feed(snapshot, feed)
        .groupBy(*RAW_SCHEMA.names)
        .agg(
            count_if("from_feed").alias("in_feed"),
            count_if(~col("from_feed")).alias("in_lake"),
        )
    )
    batch_counts = row_counts.groupBy(RAW_TIMESTAMP).agg(
        F.sum("in_feed").alias("feed_count"),
        F.sum("in_lake").alias("lake_count"),
        F.sum(least("in_feed", "in_lake")).alias("in_both"),
    )
    return batch_counts.withColumns(
        {
            "only_in_feed": col("feed_count") - col("in_both"),
            "only_in_lake": col("lake_count") - col("in_both"),
        }
    )


def backfill_archive(archived: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the archived rows plus the lowest-priced feed row for each missing observation.

    Rows include `from_feed` and `stamp_day`, which is null for unparseable timestamps. A single
    aggregation both deduplicates the feed and detects archived observations, so no join is needed.
    """
    observations = _union_archive_and_feed(archived, feed).groupBy(*OBSERVATION_KEY)
    missing = observations.agg(
        F.min(PRICE).alias(PRICE), bool_and("from_feed").alias("is_new")
    ).filter("is_new")
    return _union_archive_and_feed(archived, missing).withColumn(
        STAMP_DAY, stamp_day(RAW_TIMESTAMP)
    )


def summarize_backfill(archive: DataFrame) -> DataFrame:
    """Count the existing and backfilled rows per `stamp_day`."""
    return archive.groupBy(STAMP_DAY).agg(
        count_if(~col("from_feed")).alias("kept_rows"),
        count_if("from_feed").alias("added_rows"),
    )


def _union_archive_and_feed(archived: DataFrame, feed: DataFrame) -> DataFrame:
    existing = archived.select(*RAW_SCHEMA.names, lit(False).alias("from_feed"))
    return existing.unionByName(
        feed.select(*RAW_SCHEMA.names, lit(True).alias("from_feed"))
    )
