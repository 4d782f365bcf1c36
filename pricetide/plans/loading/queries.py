"""Entry points that run the load jobs on an archived dataset. Each uses its own copy of the price table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetide.functions.stamps import is_unreadable
from pricetide.operators.relational import filter_batches, union_batches
from pricetide.plans.cleaning import clean_prices, with_hex_keys
from pricetide.plans.loading import audit, daily, merges, routine
from pricetide.plans.loading.catch_up import catch_up
from pricetide.plans.quality import price_table
from pricetide.schemas import CLEAN_SCHEMA, INGEST_DATE, RAW_TIMESTAMP
from pricetide.session import create_small_df
from pricetide.sinks.catalog import (
    read_by_name,
    snapshot_by_name,
    publish_table,
    publish_view,
)
from pricetide.sources.dataset import (
    WORKING_COPY_NAME,
    read_drop,
    read_feed,
    read_stored_prices,
    read_table,
    create_working_copy,
)
from pricetide.sources.replay import daily_drops
from pricetide.storage.table import Table
from pricetide.storage.workspace import new_temp_table

# The full refresh date, and the first date and crawl not yet in the archived price table.
REFRESH_DAY = date(2025, 6, 20)
NEXT_DAY = date(2025, 6, 1)
NEXT_CRAWL_TIMESTAMP = "2025-06-01 3:03:30"

# The catalog name under which `price_table_by_name` exposes its copy to other sessions.
PRICE_TABLE_NAME = "product_price_raw_data"


def price_load_initial(
    spark: SparkSession, data_dir: str, ingest_date: date = REFRESH_DAY
) -> DataFrame:
    """Build a new price table from one daily drop. The result is empty if the drop is missing or rejected."""
    table = new_temp_table(spark, WORKING_COPY_NAME)
    with daily_drops(read_feed(spark, data_dir)) as root:
        report = daily.run_initial_load(spark, root, table, ingest_date)
    return with_hex_keys(
        spark.table(table.name)
        if report.succeeded
        else create_small_df(spark, [], CLEAN_SCHEMA)
    )


def price_load_incremental(
    spark: SparkSession, data_dir: str, ingest_date: date = NEXT_DAY
) -> DataFrame:
    """Load one daily drop incrementally and return the price table."""
    table = create_working_copy(spark, data_dir)
    with daily_drops(read_feed(spark, data_dir)) as root:
        daily.run_incremental_load(spark, root, table, ingest_date)
    return _read_with_hex_keys(table)


def price_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged daily load runs, starting with no table, and return each run's result."""
    with daily_drops(read_feed(spark, data_dir)) as root:
        return routine.replay_runs(
            read_table(spark, data_dir, "load_runs"),
            root,
            new_temp_table(spark, WORKING_COPY_NAME),
        )


def price_load_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily drops in order and return the price table."""
    table = create_working_copy(spark, data_dir)
    with daily_drops(read_feed(spark, data_dir)) as root:
        catch_up(spark, root, table)
    return _read_with_hex_keys(table)


def price_load_and_check(
    spark: SparkSession, data_dir: str, ingest_date: date = NEXT_DAY
) -> DataFrame:
    """Return each data quality check's failure count before and after the daily load."""
    table = create_working_copy(spark, data_dir)
    with daily_drops(read_feed(spark, data_dir)) as root:
        report = routine.load_and_check(spark, root, table, ingest_date)
    rows = [
        (name, report.before.failures[name], failures_after, failures_after == 0)
        for name, failures_after in report.after.failures.items()
    ]
    return create_small_df(
        spark,
        rows,
        "check_name string, failures_before bigint, failures_after bigint, passed boolean",
    )


def price_load_per_shop(
    spark: SparkSession, data_dir: str, ingest_date: date = NEXT_DAY
) -> DataFrame:
    """Load one day with a watermark per shop and return the price table."""
    table = create_working_copy(spark, data_dir)
    merges.load_per_shop(
        read_drop(spark, data_dir, ingest_date),
        table,
        new_temp_table(spark, "set_aside"),
        ingest_date,
    )
    return _read_with_hex_keys(table)


def merge_upsert_batch(
    spark: SparkSession, data_dir: str, crawl_timestamp: str = NEXT_CRAWL_TIMESTAMP
) -> DataFrame:
    """Upsert one crawl, ignoring the watermark, and return the price table."""
    table = create_working_copy(spark, data_dir)
    merges.force_batch(
        filter_batches(read_feed(spark, data_dir), RAW_TIMESTAMP, crawl_timestamp),
        table,
        new_temp_table(spark, "rejects"),
    )
    return _read_with_hex_keys(table)


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per listing across the price table and the entire feed."""
    return with_hex_keys(
        merges.backfill(
            read_feed(spark, data_dir), create_working_copy(spark, data_dir)
        )
    )


def price_table_by_name(
    spark: SparkSession,
    data_dir: str,
    name: str = PRICE_TABLE_NAME,
    ingest_date: date = NEXT_DAY,
) -> DataFrame:
    """Return snapshots of the table, as another session reads it by name, after a load, a backfill and a repair."""
    table = new_temp_table(spark, name)
    feed_df = read_feed(spark, data_dir)
    snapshots = {}
    publish_table(read_stored_prices(spark, data_dir), table)
    with daily_drops(feed_df.filter(col(INGEST_DATE) == ingest_date)) as root:
        daily.run_incremental_load(spark, root, table, ingest_date)
    snapshots["loaded"] = snapshot_by_name(spark, name)
    merges.backfill(feed_df, table)
    snapshots["backfilled"] = snapshot_by_name(spark, name)
    price_table.repair(table, new_temp_table(spark, "removed_prices"))
    snapshots["repaired"] = snapshot_by_name(spark, name)
    if failed_checks := price_table.validate(read_by_name(spark, name)).failed:
        raise price_table.QualityCheckError(
            f"The repaired {name} fails its checks when read by name: {failed_checks}"
        )
    return with_hex_keys(
        union_batches(
            df.select(lit(stage).alias("stage"), "*") for stage, df in snapshots.items()
        )
    )


def load_change_report(
    spark: SparkSession, data_dir: str, ingest_date: date = NEXT_DAY
) -> DataFrame:
    """Return the inserts and updates that the daily load would apply."""
    raw_df = read_drop(spark, data_dir, ingest_date)
    return with_hex_keys(
        audit.build_change_report(raw_df, read_stored_prices(spark, data_dir))
    )


def load_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the daily load keeps or discards, by day and reason."""
    return audit.audit_dropped_rows(
        read_feed(spark, data_dir), read_stored_prices(spark, data_dir)
    )


def clean_prices_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every feed row, publish the result as the `clean_prices` view, and return that view."""
    extra_columns = [col(INGEST_DATE), is_unreadable(RAW_TIMESTAMP).alias("bad_stamp")]
    clean_df = clean_prices(
        read_feed(spark, data_dir), strict=False, keep=extra_columns
    )
    return publish_view(with_hex_keys(clean_df), "clean_prices")


def _read_with_hex_keys(table: Table) -> DataFrame:
    return with_hex_keys(table.read())
