"""Data quality, repair and feed health queries over an archived dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import quality
from pricetide.plans.cleaning import with_hex_keys
from pricetide.plans.quality import feed_health, price_table
from pricetide.plans.quality.stamp_repair import TimestampRepairJob
from pricetide.schemas import LISTING_KEY, MAX_PRICE, MIN_PRICE, PRICE, SHOP, SHOPS
from pricetide.session import create_small_df
from pricetide.sources.dataset import read_feed, read_stored_prices, create_working_copy
from pricetide.storage.workspace import new_temp_path, new_temp_table


def price_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the price table's eight checks."""
    report = price_table.validate(read_stored_prices(spark, data_dir))
    rows = [
        (name, failures, failures == 0) for name, failures in report.failures.items()
    ]
    return create_small_df(
        spark, rows, "check_name string, failures bigint, passed boolean"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table rows that contain nulls, once per null column."""
    return with_hex_keys(
        price_table.find_null_violations(read_stored_prices(spark, data_dir))
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate listing keys in the price table."""
    return with_hex_keys(
        quality.check_unique_combination(
            read_stored_prices(spark, data_dir), LISTING_KEY
        )
    )


def check_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table rows with an out-of-range price."""
    return with_hex_keys(
        quality.check_between(
            read_stored_prices(spark, data_dir), PRICE, MIN_PRICE, MAX_PRICE
        )
    )


def check_accepted_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown shop names in the price table."""
    return quality.check_accepted_values(
        read_stored_prices(spark, data_dir), SHOP, SHOPS
    )


def price_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the price table, repaired so that it passes all checks."""
    table = create_working_copy(spark, data_dir)
    price_table.repair(table, new_temp_table(spark, "removed_prices"))
    return with_hex_keys(table.read())


def feed_stamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid timestamps from file names, then read back all feed rows, including quarantined ones."""
    repair_job = TimestampRepairJob(spark, new_temp_path(spark, "repaired"))
    repair_job.run(read_feed(spark, data_dir))
    return repair_job.read()


def daily_check_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight price table checks per ingest date."""
    return feed_health.compute_daily_check_trend(read_feed(spark, data_dir))


def duplicate_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate observations with conflicting prices."""
    return feed_health.find_duplicate_price_conflicts(read_feed(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, low-volume and late-arriving data per shop and day."""
    return feed_health.compute_feed_completeness(read_feed(spark, data_dir))


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored listings that have not appeared in a crawl for more than a week."""
    return with_hex_keys(
        feed_health.find_stale_prices(
            read_stored_prices(spark, data_dir), read_feed(spark, data_dir)
        )
    )
