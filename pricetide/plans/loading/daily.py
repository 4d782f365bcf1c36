"""Load one day's CSV drop into the price table.

Three default behaviors may be unexpected. The initial load stores every row, including duplicates.
Incremental loads discard rows that are not strictly newer than the table-wide watermark. They also
deduplicate per product, not per listing, so if two shops list a product in the same drop, only one
gets its price updated. `audit.audit_dropped_rows` measures the resulting data loss, and `merges`
provides alternative load strategies without these rules.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.incremental import (
    apply_merge,
    filter_by_high_water_mark,
    plan_merge,
)
from pricetide.operators.relational import latest_per_key
from pricetide.plans.cleaning import clean_prices
from pricetide.plans.loading.drops import profile_drops
from pricetide.schemas import KEY, LISTING_KEY, NAME, PRICE, SHOP, EVENT_TIME
from pricetide.sinks.catalog import publish_table
from pricetide.sources.csv_files import (
    SPLITTABLE_OPTIONS,
    get_partition_path,
    create_external_table,
    has_drop,
)
from pricetide.storage.table import Table
from pricetide.storage.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

EXTERNAL_TABLE = "daily_price_drop"
LOADED_THROUGH = "loaded_through"

FULL = "full"
INCREMENTAL = "incremental"
MISSING = "missing"
REFUSED = "refused"
NO_WATERMARK_MESSAGE = (
    "%s has no time to compare with, so nothing loads until a full refresh"
)

# All rows in a crawl share one timestamp, so ties are common. Breaking them keeps runs deterministic.
TIE_BREAK_COLUMNS = (SHOP, PRICE, NAME)


@dataclass(frozen=True)
class LoadReport:
    """Result of one daily load. A missing or rejected drop sets `reason` and leaves the table unchanged."""

    load_date: date
    status: str
    rows_read: int = 0
    rows_loaded: int = 0
    reason: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.status in (FULL, INCREMENTAL)


def price_load(
    spark: SparkSession,
    root: str,
    target: Table,
    ingest_date: date | None = None,
    *,
    full_refresh: bool = False,
    run_started_at: datetime | None = None,
    latest_by: Sequence[str] = (KEY,),
    dedup: bool = False,
    split_files: bool = False,
) -> LoadReport:
    """Load `root/ingest_date=<day>/*.csv` into `target`; the day defaults to the run's UTC start day.

    The table is rebuilt from that day if it does not exist or `full_refresh` is set, and updated
    incrementally otherwise. `dedup` makes a rebuild keep one row per listing. Adding the shop to
    `latest_by` makes an incremental load keep every shop's price. `split_files` lets many tasks share
    a large file, but refuses titles with line breaks.
    """
    options = SPLITTABLE_OPTIONS if split_files else {}
    started_at_utc = (run_started_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    day = ingest_date or started_at_utc.date()
    if not has_drop(spark, root, day):
        return log_report(
            LoadReport(
                day, MISSING, reason=f"no CSV files in {get_partition_path(root, day)}"
            )
        )
    try:
        raw_df = create_external_table(
            spark,
            EXTERNAL_TABLE,
            get_partition_path(root, day),
            run_started_at=started_at_utc,
            **options,
        )
        profile = profile_drops(spark, root, [day], **options)[day]
        if profile.defect:
            return log_report(
                LoadReport(day, REFUSED, profile.rows, reason=profile.defect)
            )
        clean_df = clean_prices(raw_df)
        if full_refresh or not target.exists():
            clean_df = (
                latest_per_key(clean_df, LISTING_KEY, EVENT_TIME, TIE_BREAK_COLUMNS)
                if dedup
                else clean_df
            )
            published_df = publish_table(
                clean_df, target, **{LOADED_THROUGH: day.isoformat()}
            )
            return log_report(LoadReport(day, FULL, profile.rows, published_df.count()))
        upserted_count = upsert_listings(
            target,
            select_new_prices(clean_df, target.read(), latest_by),
            **build_progress_metadata(target, day),
        )
        if not upserted_count and target.read().dropna(subset=EVENT_TIME).isEmpty():
            log.warning(NO_WATERMARK_MESSAGE, target.name)
        return log_report(LoadReport(day, INCREMENTAL, profile.rows, upserted_count))
    except BaseException:
        log.error(
            "The load of %s into %s stopped; it is safe to run it again",
            day,
            target.path,
        )
        raise


def run_initial_load(
    spark: SparkSession,
    root: str,
    target: Table,
    ingest_date: date | None = None,
    dedup: bool = False,
) -> LoadReport:
    """Create or overwrite the table with the day's cleaned rows (initial load or full refresh)."""
    return price_load(spark, root, target, ingest_date, full_refresh=True, dedup=dedup)


def run_incremental_load(
    spark: SparkSession,
    root: str,
    target: Table,
    ingest_date: date | None = None,
    latest_by: Sequence[str] = (KEY,),
) -> LoadReport:
    """Upsert the day's new prices, or run the initial load if the table does not exist."""
    return price_load(spark, root, target, ingest_date, latest_by=latest_by)


def select_new_prices(
    clean_df: DataFrame, target_df: DataFrame, latest_by: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the latest row past the target's watermark for each `latest_by` key (the product by default)."""
    return latest_per_key(
        filter_by_high_water_mark(clean_df, target_df, EVENT_TIME),
        latest_by,
        EVENT_TIME,
        TIE_BREAK_COLUMNS,
    )


def upsert_listings(target: Table, batch_df: DataFrame, **notes) -> int:
    """Upsert a batch with one row per listing into the price table and return the batch's row count."""
    target_df = target.read()
    with scratch_folder(target.spark, "upsert") as scratch_dir:
        merge_plan_df = materialize(
            plan_merge(
                target_df,
                materialize(batch_df, scratch_dir),
                LISTING_KEY,
                unique_source=True,
            ),
            scratch_dir,
        )
        row_count = merge_plan_df.count()
        if row_count:
            publish_table(
                apply_merge(target_df, merge_plan_df, LISTING_KEY), target, **notes
            )
        else:
            # A previous run may have failed after committing its data but before updating the catalog entry.
            target.renew_name()
    return row_count


def build_progress_metadata(target: Table, day: date) -> dict[str, str]:
    """Build the metadata that catch-up uses to resume. Backfilling an older day does not rewind it."""
    return {
        LOADED_THROUGH: max(
            day.isoformat(), target.current().notes.get(LOADED_THROUGH, "")
        )
    }


def log_report(report: LoadReport) -> LoadReport:
    """Log the report, at error level if the day was not loaded, and return it."""
    if report.succeeded:
        log.info(
            "%s: %s load of %d of %d rows",
            report.load_date,
            report.status,
            report.rows_loaded,
            report.rows_read,
        )
    else:
        log.error(
            "The drop of %s is %s: %s", report.load_date, report.status, report.reason
        )
    return report
