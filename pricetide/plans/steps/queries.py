"""Queries that run each reader, function, operator, check and writer in isolation on an archived dataset."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pricetide.functions import names, stamps
from pricetide.operators import incremental, quality, relational
from pricetide.plans import cleaning
from pricetide.plans.cleaning import with_hex_keys
from pricetide.plans.exports.batches import read_batches, with_raw_hash
from pricetide.plans.exports.queries import EXPORTED_CRAWLS
from pricetide.plans.lake import history
from pricetide.plans.loading.daily import EXTERNAL_TABLE, TIE_BREAK_COLUMNS
from pricetide.plans.loading.queries import NEXT_CRAWL_TIMESTAMP, REFRESH_DAY
from pricetide.plans.quality.price_table import PRICE_TABLE_CHECKS
from pricetide.schemas import (
    CLEAN_SCHEMA,
    KEY,
    LISTING_KEY,
    MAX_PRICE,
    MIN_PRICE,
    NAME,
    OBSERVATION_KEY,
    PRICE,
    RAW_SCHEMA,
    SHOP,
    SHOPS,
    RAW_TIMESTAMP,
    EVENT_TIME,
)
from pricetide.session import create_small_df
from pricetide.sinks import catalog
from pricetide.sinks import csv_files as csv_sinks
from pricetide.sources import csv_files, lake, replay
from pricetide.sources.dataset import read_feed, read_stored_prices
from pricetide.storage.workspace import materialize, new_temp_path, new_temp_table


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV drops as the export jobs do, taking column names from the header and inferring the price type."""
    with replay.daily_drops(read_feed(spark, data_dir)) as root:
        return materialize(
            read_batches(spark, root).withColumn(PRICE, col(PRICE).cast("double"))
        )


def daily_partition_scan(
    spark: SparkSession, data_dir: str, ingest_date: date = REFRESH_DAY
) -> DataFrame:
    """Read one daily CSV partition with the declared schema, or return an empty DataFrame if it is missing."""
    with replay.daily_drops(read_feed(spark, data_dir)) as root:
        if not csv_files.has_drop(spark, root, ingest_date):
            return create_small_df(spark, [], RAW_SCHEMA)
        return materialize(
            csv_files.read_daily_partition(spark, root, RAW_SCHEMA, ingest_date)
        )


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest CSV partition through the daily load's external table."""
    with replay.daily_drops(read_feed(spark, data_dir)) as root:
        partition_dates = csv_files.list_partition_dates(spark, root)
        location = (
            csv_files.get_partition_path(root, partition_dates[-1])
            if partition_dates
            else root
        )
        return materialize(
            csv_files.create_external_table(spark, EXTERNAL_TABLE, location)
        )


def delta_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot of the Delta table. Raises if its transaction log is invalid or unsupported."""
    with replay.lake_folder(lake.Lake.from_dataset(spark, data_dir)) as table_path:
        return materialize(lake.delta_scan(spark, table_path))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest lake snapshot with the raw feed, keeping duplicates."""
    return relational.union_batches(
        [
            lake.Lake.from_dataset(spark, data_dir).snapshot(),
            _read_raw_feed(spark, data_dir),
        ]
    )


def batch_filter(
    spark: SparkSession, data_dir: str, crawl_timestamp: str = NEXT_CRAWL_TIMESTAMP
) -> DataFrame:
    """Filter the feed to one crawl by its exact timestamp string, regardless of ingest date."""
    return relational.filter_batches(
        read_feed(spark, data_dir), RAW_TIMESTAMP, crawl_timestamp
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the full feed to the hashed export schema."""
    return with_raw_hash(read_feed(spark, data_dir))


def text_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name after lowercasing, the first cleaning step."""
    return _profile_distinct_values(
        spark, data_dir, NAME, lowered=names.text_lower(NAME)
    )


def text_keep_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name after character filtering, the second cleaning step."""
    return _profile_distinct_values(
        spark, data_dir, NAME, filtered=names.text_keep_chars(names.text_lower(NAME))
    )


def text_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name with leading and trailing whitespace trimmed."""
    return _profile_distinct_values(
        spark, data_dir, NAME, trimmed=names.text_trim(NAME)
    )


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name with the cleaned name stored in the price table."""
    return _profile_distinct_values(
        spark, data_dir, NAME, clean_name=names.clean_name(NAME)
    )


def name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name with its product key."""
    return _profile_distinct_values(
        spark, data_dir, NAME, name_key=names.key_to_hex(names.name_key(NAME))
    )


def raw_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name with the hash used in exported files."""
    return _profile_distinct_values(
        spark, data_dir, NAME, raw_hash=names.raw_hash(NAME)
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct timestamp string with its parsed UTC value, or null if the load would reject it."""
    return _profile_distinct_values(
        spark,
        data_dir,
        RAW_TIMESTAMP,
        seen_at=stamps.try_parse_timestamp(RAW_TIMESTAMP),
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the full feed to the price table schema, setting unparseable timestamps to null."""
    return with_hex_keys(_read_clean_feed(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full feed by raw name, timestamp and shop."""
    return relational.dedup_by_key(
        _read_raw_feed(spark, data_dir), OBSERVATION_KEY, [PRICE]
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed row for each product across shops, using the daily load's tie-breakers."""
    return with_hex_keys(
        relational.latest_per_key(
            _read_clean_feed(spark, data_dir), [KEY], EVENT_TIME, TIE_BREAK_COLUMNS
        )
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum event time in the price table."""
    return incremental.high_water_mark(read_stored_prices(spark, data_dir), EVENT_TIME)


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows newer than the price table's high-water mark."""
    stored_df = read_stored_prices(spark, data_dir)
    return with_hex_keys(
        incremental.filter_by_high_water_mark(
            _read_clean_feed(spark, data_dir), stored_df, EVENT_TIME
        )
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting each listing's latest feed row into the price table."""
    source_df = relational.latest_per_key(
        _read_clean_feed(spark, data_dir), LISTING_KEY, EVENT_TIME, TIE_BREAK_COLUMNS
    )
    return with_hex_keys(
        incremental.merge_upsert(
            read_stored_prices(spark, data_dir), source_df, LISTING_KEY
        )
    )


def preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows of the price table in key order."""
    return with_hex_keys(
        relational.preview(
            read_stored_prices(spark, data_dir), num_rows, CLEAN_SCHEMA.names
        )
    )


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with an out-of-range price, including each row's source file."""
    return quality.check_between(
        read_feed(spark, data_dir), PRICE, MIN_PRICE, MAX_PRICE
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown shop names in the feed."""
    return quality.check_accepted_values(read_feed(spark, data_dir), SHOP, SHOPS)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price table's eight data quality checks on the full cleaned feed."""
    return quality.run_checks(_read_clean_feed(spark, data_dir), PRICE_TABLE_CHECKS)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full feed as CSV and read it back."""
    return csv_sinks.export_csv(
        read_feed(spark, data_dir), new_temp_path(spark, "export")
    ).read()


def batch_split_export(
    spark: SparkSession,
    data_dir: str,
    crawl_timestamps: Sequence[str] = EXPORTED_CRAWLS,
) -> DataFrame:
    """Export the given crawls unchanged, one CSV partition each, and read them back."""
    return csv_sinks.export_csv_by_batch(
        _read_raw_feed(spark, data_dir),
        new_temp_path(spark, "batches"),
        RAW_TIMESTAMP,
        crawl_timestamps,
    ).read()


def delta_to_csv(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Export a Delta table version as CSV and read it back. Raises if the transaction log is invalid or unsupported."""
    with replay.lake_folder(lake.Lake.from_dataset(spark, data_dir)) as table_path:
        return history.delta_to_csv(
            spark, table_path, new_temp_path(spark, "export"), version
        ).read()


def table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full cleaned feed as the table `price_observations` and read it back."""
    return with_hex_keys(
        catalog.publish_table(
            _read_clean_feed(spark, data_dir),
            new_temp_table(spark, "price_observations"),
        )
    )


def view_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price table with hex keys as the view `readable_prices` and read from the view."""
    return catalog.publish_view(
        with_hex_keys(read_stored_prices(spark, data_dir)), "readable_prices"
    )


def _read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir).select(*RAW_SCHEMA.names)


def _read_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_prices(read_feed(spark, data_dir), strict=False)


def _profile_distinct_values(
    spark: SparkSession, data_dir: str, column: str, **derived_columns: Column
) -> DataFrame:
    """Return each distinct value of a feed column with its row count and the given derived columns."""
    return (
        read_feed(spark, data_dir)
        .groupBy(column)
        .agg(count("*").alias("row_count"))
        .withColumns(derived_columns)
    )
