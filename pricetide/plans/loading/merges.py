"""Alternative merge strategies for cases that the daily load does not handle correctly."""

from __future__ import annotations

import dataclasses
import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from pricetide.functions.names import clean_name, name_key
from pricetide.functions.ordering import newest, smallest
from pricetide.functions.stamps import batch_label, is_unreadable, try_parse_timestamp
from pricetide.operators.incremental import (
    MERGE_ACTION,
    REJECT,
    apply_merge,
    high_water_mark,
    plan_merge,
)
from pricetide.operators.relational import (
    with_column_no_pushdown,
    first_per_key,
    latest_per_key,
)
from pricetide.operators.skew import join_lookup
from pricetide.plans.cleaning import clean_prices
from pricetide.plans.loading.daily import upsert_listings
from pricetide.schemas import (
    INGEST_DATE,
    KEY,
    LISTING_KEY,
    NAME,
    PRICE,
    SHOP,
    RAW_TIMESTAMP,
    EVENT_TIME,
)
from pricetide.sinks.catalog import publish_table
from pricetide.sinks.csv_files import BATCH
from pricetide.storage.table import Table
from pricetide.storage.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


def split_valid_rows(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into cleaned valid rows and raw invalid rows with a rejection `reason`.

    A row is valid if it has a name, a shop and a parseable timestamp.
    """
    reason = (
        when(isnull(NAME), "null_name")
        .when(isnull(SHOP), "null_shop")
        .when(isnull(RAW_TIMESTAMP), "null_stamp")
        .when(is_unreadable(RAW_TIMESTAMP), "bad_stamp")
    )
    valid_df = clean_prices(raw_df.filter(reason.isNull()), strict=False)
    return valid_df, raw_df.withColumn("reason", reason).filter(isnotnull("reason"))


def get_latest_by_title(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row per raw title and shop, cleaned, breaking ties by lowest price.

    The result includes each listing's latest row. Deduplicating first avoids cleaning the same
    title on every row.
    """
    valid_df = with_column_no_pushdown(
        raw_df.dropna(subset=[NAME, SHOP]),
        EVENT_TIME,
        try_parse_timestamp(RAW_TIMESTAMP),
    ).dropna(subset=EVENT_TIME)
    latest_df = latest_per_key(
        valid_df.select(NAME, PRICE, SHOP, EVENT_TIME),
        [NAME, SHOP],
        EVENT_TIME,
        [PRICE],
    )
    return latest_df.select(
        name_key(NAME).alias(KEY), clean_name(NAME).alias(NAME), PRICE, SHOP, EVENT_TIME
    )


def force_batch(raw_df: DataFrame, target: Table, rejects_table: Table) -> int:
    """Merge raw rows, such as a corrected crawl, ignoring the watermark, and return the rejected row count.

    Rows that would update the same listing more than once are excluded and written to
    `rejects_table`, overwriting only the partitions of the crawls being merged.
    """
    target_df = target.read()
    with scratch_folder(target.spark, "merge") as scratch_dir:
        clean_df = clean_prices(
            raw_df.withColumn(BATCH, batch_label(RAW_TIMESTAMP)), keep=[BATCH]
        )
        merge_plan_df = materialize(
            plan_merge(target_df, clean_df, LISTING_KEY), scratch_dir
        )
        is_rejected = col(MERGE_ACTION) == REJECT
        reject_counts_by_batch = dict(
            merge_plan_df.groupBy(BATCH).agg(count_if(is_rejected)).collect()
        )
        rejected_df = (
            merge_plan_df.filter(is_rejected)
            .drop(MERGE_ACTION)
            .withColumn("reason", lit("several_rows_for_one_listing"))
        )
        dataclasses.replace(rejects_table, partition_by=BATCH).replace_partitions(
            rejected_df, reject_counts_by_batch
        )
        publish_table(apply_merge(target_df, merge_plan_df, LISTING_KEY), target)
    rejected_count = sum(reject_counts_by_batch.values())
    if rejected_count:
        log.error(
            "Rejected %d rows that would update a listing more than once; see %s",
            rejected_count,
            rejects_table.path,
        )
    return rejected_count


def load_per_shop(
    raw_df: DataFrame, target: Table, quarantine_table: Table, ingest_date: date
) -> int:
    """Run an incremental load with a watermark per shop and return the number of listings upserted.

    One shop's crawl cannot cause another shop's rows to be discarded as late or as duplicates. Invalid
    rows do not fail the load: they go to `quarantine_table`, overwriting only that day's partition.
    """
    valid_df, invalid_df = split_valid_rows(raw_df)
    quarantined_df = invalid_df.withColumn(INGEST_DATE, lit(ingest_date))
    dataclasses.replace(quarantine_table, partition_by=INGEST_DATE).replace_partitions(
        quarantined_df, [ingest_date]
    )
    latest_df = latest_per_key(valid_df, LISTING_KEY, EVENT_TIME, [PRICE, NAME])
    watermarked_df = join_lookup(
        latest_df, high_water_mark(target.read(), EVENT_TIME, by=[SHOP]), [SHOP], "left"
    )
    watermark = col("high_water_mark")
    return upsert_listings(
        target,
        watermarked_df.filter(watermark.isNull() | (col(EVENT_TIME) > watermark)).drop(
            watermark
        ),
    )


def backfill(raw_df: DataFrame, target: Table) -> DataFrame:
    """Rebuild the table with the latest row per listing across its existing rows and the raw history.

    Late-arriving rows are included and arrival order does not matter. Existing rows take precedence
    on equal event times. Returns the rebuilt table's rows with their `origin`, 'stored' or 'feed'.
    """
    target_df = (
        target.read()
        .dropna(subset=[KEY, SHOP, EVENT_TIME])
        .withColumn("origin", lit("stored"))
    )
    history_df = get_latest_by_title(raw_df).withColumn("origin", lit("feed"))
    sort_order = [
        newest(EVENT_TIME),
        col("origin") != "stored",
        smallest(PRICE),
        smallest(NAME),
    ]
    latest_df = materialize(
        first_per_key(target_df.unionByName(history_df), LISTING_KEY, *sort_order)
    )
    publish_table(latest_df.drop("origin"), target)
    return latest_df
