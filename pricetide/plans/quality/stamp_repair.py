"""Repair invalid timestamps in the daily file drops, using the batch time in each file name.

A single unparseable timestamp makes the daily load reject the day, and a future one advances the
high-water mark so that the next day's rows are lost. The repair writes a copy and never modifies
the source files:

    drops/ingest_date=YYYY-MM-DD/*.csv  unchanged and repaired rows, for the daily load
    journal/                            audit log of those rows: source file, error type and original timestamp
    quarantine/                         rows whose file name has no valid timestamp either
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    substring,
    to_json,
    when,
)

from pricetide.functions.names import text_key
from pricetide.functions.stamps import timestamp_from_file_name, stamp_day
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.schemas import (
    FEED_SCHEMA,
    FILE_NAME,
    INGEST_DATE,
    RAW_SCHEMA,
    RAW_TIMESTAMP,
)
from pricetide.sinks.csv_files import csv_format
from pricetide.storage.export import Export
from pricetide.storage.table import Table
from pricetide.storage.workspace import materialize, scratch_folder

KEPT = "kept"
REPAIRED = "repaired"
QUARANTINED = "quarantined"

_AUDIT_COLUMNS = ("original_stamp", "fault", "outcome")
_COLUMNS = (INGEST_DATE, FILE_NAME, *RAW_SCHEMA.names, *_AUDIT_COLUMNS)
# Digests do not compress, so they are truncated. With a billion rows per day, the collision probability is below 1e-11.
_DIGEST_BYTES = 12


def repair_timestamps(feed: DataFrame) -> DataFrame:
    """Return every feed row with timestamps repaired and the `original_stamp`, `fault` and `outcome` audit columns.

    A timestamp is invalid if it is missing, unparseable or dated after the row's ingest date;
    late-arriving rows are valid. An invalid timestamp is replaced with the one in the file name,
    unless that is also invalid.
    """
    parsed = with_column_no_pushdown(
        feed.withColumn("original_stamp", col(RAW_TIMESTAMP)),
        "stamp_day",
        stamp_day(RAW_TIMESTAMP),
    )
    error_type = (
        when(isnull(RAW_TIMESTAMP), "missing")
        .when(isnull("stamp_day"), "unreadable")
        .when(col("stamp_day") > col(INGEST_DATE), "future")
    )
    has_valid_file_timestamp = stamp_day(timestamp_from_file_name(FILE_NAME)) <= col(
        INGEST_DATE
    )
    outcome = (
        when(error_type.isNull(), KEPT)
        .when(has_valid_file_timestamp, REPAIRED)
        .otherwise(QUARANTINED)
    )
    timestamp = when(
        col("outcome") == REPAIRED, timestamp_from_file_name(FILE_NAME)
    ).otherwise(col(RAW_TIMESTAMP))
    return (
        parsed.withColumns({"fault": error_type, "outcome": outcome})
        .withColumn(RAW_TIMESTAMP, timestamp)
        .select(*_COLUMNS)
    )


@dataclass(frozen=True)
class TimestampRepairJob:
    """Timestamp repair job that writes its outputs under `path`."""

    spark: SparkSession
    path: str

    @property
    def drops(self) -> Export:
        return Export(self.spark, f"{self.path}/drops")

    @property
    def journal(self) -> Table:
        """The audit log. The CSV schema is fixed, so it references rows by `row_digest` and counts duplicates in `copies`."""
        return Table(self.spark, f"{self.path}/journal", INGEST_DATE)

    @property
    def quarantine(self) -> Table:
        return Table(self.spark, f"{self.path}/quarantine", INGEST_DATE)

    def run(self, feed: DataFrame, ingest_dates: Iterable[date] = ()) -> dict[str, int]:
        """Overwrite the output partitions for the dates in `feed` or `ingest_dates`, and return row counts by outcome.

        The CSV files are published last, so that no repaired row is loaded before it is in the audit log.
        """
        with scratch_folder(self.spark, "stamps") as scratch_dir:
            rows = materialize(repair_timestamps(feed), scratch_dir)
            outcome_counts = rows.groupBy(INGEST_DATE, "outcome").count().collect()
            ingest_dates = {
                *ingest_dates,
                *(ingest_date for ingest_date, _, _ in outcome_counts),
            }
            valid_rows = rows.filter(col("outcome") != QUARANTINED)
            self.quarantine.replace_partitions(
                rows.filter(col("outcome") == QUARANTINED), ingest_dates
            )
            audit_groups = valid_rows.groupBy(
                INGEST_DATE, _row_digest(), FILE_NAME, *_AUDIT_COLUMNS
            )
            self.journal.replace_partitions(
                audit_groups.agg(count("*").alias("copies")), ingest_dates
            )
            self.drops.replace_partitions(
                valid_rows.select(*FEED_SCHEMA.names),
                csv_format(),
                INGEST_DATE,
                ingest_dates,
            )
        return {
            outcome: sum(
                n for _, row_outcome, n in outcome_counts if row_outcome == outcome
            )
            for outcome in (KEPT, REPAIRED, QUARANTINED)
        }

    def read(self) -> DataFrame:
        """Read all rows back from the outputs, with the same schema as `repair_timestamps`.

        The CSV rows are shuffled once. Duplicates are only restored after the join, so they cannot create a hot key.
        """
        join_keys = [INGEST_DATE, "row_digest"]
        journal = self.journal.read()
        # Partitions written by an earlier release have full-length digests and one entry per duplicate row.
        copy_count = (
            coalesce("copies", lit(1)) if "copies" in journal.columns else lit(1)
        )
        journal = journal.withColumn(
            "row_digest", substring("row_digest", 1, _DIGEST_BYTES)
        )
        deduplicated = (
            self.drops.read().select("*", _row_digest()).dropDuplicates(join_keys)
        )
        rows = journal.join(deduplicated.hint("merge"), join_keys).withColumn(
            "copy", explode(sequence(lit(1), copy_count))
        )
        return rows.select(*_COLUMNS).unionByName(self.quarantine.read())


def _row_digest() -> Column:
    digest = substring(text_key(to_json(struct(*RAW_SCHEMA.names))), 1, _DIGEST_BYTES)
    # The digest is never null. Coalescing marks it non-nullable, so the join doesn't rehash every row for a null check.
    return coalesce(digest, lit(b"")).alias("row_digest")
