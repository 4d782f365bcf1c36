"""Catch up after downtime by applying multiple daily loads in a single table rewrite.

A day's latest row is always loaded, so each day's watermark can be computed up front: it is the
maximum event time in the table and in the preceding days. All pending days can therefore be
filtered and deduplicated in parallel, then merged as one batch.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, map_from_arrays, unix_micros, when

from pricetide.operators.incremental import high_water_mark
from pricetide.operators.relational import latest_per_key
from pricetide.plans.cleaning import clean_prices
from pricetide.plans.loading import daily
from pricetide.plans.loading.drops import DropProfile, profile_drops, read_drops
from pricetide.schemas import (
    CLEAN_SCHEMA,
    INGEST_DATE,
    KEY,
    LISTING_KEY,
    SHOP,
    EVENT_TIME,
)
from pricetide.sources.csv_files import SPLITTABLE_OPTIONS, list_partition_dates
from pricetide.storage.table import Table

log = logging.getLogger(__name__)


def catch_up(
    spark: SparkSession,
    root: str,
    target: Table,
    days_per_commit: int = 31,
    split_files: bool = False,
) -> list[daily.LoadReport]:
    """Load all drops after the table's last loaded date, in order, and return reports for skipped days.

    Progress is committed with the data every `days_per_commit` days, so a restart resumes after the
    last committed day. See `daily.price_load` for `split_files`.
    """
    last_loaded_date = target.current().notes.get(daily.LOADED_THROUGH, "")
    pending_days = [
        day
        for day in list_partition_dates(spark, root)
        if day.isoformat() > last_loaded_date
    ]
    skipped_reports = []
    while pending_days and not target.exists():
        initial_report = daily.price_load(
            spark, root, target, pending_days.pop(0), split_files=split_files
        )
        if not initial_report.succeeded:
            skipped_reports.append(initial_report)
    options = SPLITTABLE_OPTIONS if split_files else {}
    for start in range(0, len(pending_days), days_per_commit):
        skipped_reports += _load_days(
            root, target, pending_days[start : start + days_per_commit], **options
        )
    return skipped_reports


def _load_days(
    root: str, target: Table, days: Sequence[date], **options
) -> list[daily.LoadReport]:
    profiles = profile_drops(target.spark, root, days, **options)
    watermarks = _compute_watermarks(
        target,
        {day: profile for day, profile in profiles.items() if not profile.defect},
    )
    if watermarks:
        clean_df = clean_prices(
            read_drops(target.spark, root, list(watermarks), **options),
            keep=[INGEST_DATE],
        )
        daily.upsert_listings(
            target,
            _compute_net_changes(clean_df, watermarks),
            **daily.build_progress_metadata(target, max(watermarks)),
        )
    return [
        daily.log_report(
            daily.LoadReport(day, daily.REFUSED, profile.rows, reason=profile.defect)
        )
        for day, profile in profiles.items()
        if profile.defect
    ]


def _compute_watermarks(
    target: Table, profiles: Mapping[date, DropProfile]
) -> dict[date, int]:
    """Return the starting watermark, in epoch microseconds, for each day that has rows to load."""
    watermark = (
        high_water_mark(target.read(), EVENT_TIME)
        .select(unix_micros("high_water_mark"))
        .first()[0]
    )
    if watermark is None:
        log.warning(daily.NO_WATERMARK_MESSAGE, target.name)
        return {}
    watermarks = {}
    for day, profile in sorted(profiles.items()):
        if profile.newest_micros is not None and profile.newest_micros > watermark:
            watermarks[day], watermark = watermark, profile.newest_micros
    return watermarks


def _compute_net_changes(
    clean_df: DataFrame, watermarks: Mapping[date, int]
) -> DataFrame:
    """Return the last row that sequential daily loads would write for each listing.

    Rows with a null key or shop never match in the merge, so later days do not overwrite them and
    each day's row is retained.
    """
    watermark = map_from_arrays(lit(list(watermarks)), lit(list(watermarks.values())))[
        col(INGEST_DATE)
    ]
    latest_df = latest_per_key(
        clean_df.filter(unix_micros(EVENT_TIME) > watermark),
        [KEY, INGEST_DATE],
        EVENT_TIME,
        daily.TIE_BREAK_COLUMNS,
    )
    latest_df = latest_df.withColumn(
        INGEST_DATE, when(isnull(KEY) | isnull(SHOP), col(INGEST_DATE))
    )
    return latest_per_key(latest_df, [*LISTING_KEY, INGEST_DATE], EVENT_TIME).select(
        *CLEAN_SCHEMA.names
    )
