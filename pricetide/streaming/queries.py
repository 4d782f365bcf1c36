"""Queries that replay an archived dataset through the streaming jobs.

The archive is split into a few deliveries and written to a source directory in its original order.
After each delivery the job processes the available data and stops, so every later delivery also
restarts it from its checkpoint. Results do not depend on the number of deliveries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from pricetide.operators.relational import union_batches
from pricetide.plans.cleaning import with_hex_keys
from pricetide.schemas import INGEST_DATE, SHOP, SHOPS
from pricetide.session import limit_listing_parallelism
from pricetide.sources.dataset import read_feed, read_table
from pricetide.sources.lake import VERSION
from pricetide.sources.landing import FILE, stream_text
from pricetide.sources.replay import data_files, write_daily_drops, write_uploads
from pricetide.storage.workspace import new_temp_path, scratch_folder
from pricetide.streaming.ingest import Deduplication, LandingIngest, PriceUpsert
from pricetide.streaming.job import StreamJob, collect_distinct_values
from pricetide.streaming.listings import ListingSpells, PriceDropAlerts, Undercuts
from pricetide.streaming.monitors import LakeTotals, QualityWindows
from pricetide.streaming.sources import read_feed_stream, read_lake_log_stream

NUM_DELIVERIES = 3


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Ingest the CSV uploads and report the accepted and quarantined lines of each."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    upload_date = regexp_extract(FILE, r"\d{4}-\d\d-\d\d", 0)
    with scratch_folder(spark, "landing") as source_dir, limit_listing_parallelism(
        spark
    ):
        job = LandingIngest(spark, new_temp_path(spark, "stream"), source_dir)
        for delivery_df in _split_into_deliveries(lines_df, upload_date, deliveries):
            write_uploads(delivery_df, source_dir)
            job.drain(stream_text(spark, source_dir))
    return job.result()


def stream_lake_totals(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Incrementally compute the lake's totals per crawl batch and shop from its full transaction log."""
    with data_files(
        read_table(spark, data_dir, "lake_rows")
    ) as read_files, scratch_folder(spark, "log") as source_dir:
        job = LakeTotals(spark, new_temp_path(spark, "stream"), read_files)
        for delivery_df in _split_into_deliveries(
            read_table(spark, data_dir, "lake_actions"), col(VERSION), deliveries
        ):
            delivery_df.write.parquet(source_dir, mode="append")
            job.drain(read_lake_log_stream(spark, source_dir))
    return job.result()


def stream_price_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return the latest price for each listing."""
    return with_hex_keys(_run_on_feed(PriceUpsert, spark, data_dir, deliveries))


def stream_dedup(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Deduplicate observations, keeping the first to arrive."""
    return _run_on_feed(Deduplication, spark, data_dir, deliveries)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Count rows and violations per shop in 24-hour windows that slide every six hours."""
    return _run_on_feed(QualityWindows, spark, data_dir, deliveries)


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return an alert for each drop of 25% or more from a listing's last known price."""
    return with_hex_keys(_run_on_feed(PriceDropAlerts, spark, data_dir, deliveries))


def stream_listing_spells(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Sessionize each listing into periods of continuous availability."""
    return with_hex_keys(_run_on_feed(ListingSpells, spark, data_dir, deliveries))


def stream_undercuts(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return prices below one offered by the other shop in the previous 12 hours, using one stream per shop."""
    job = Undercuts(spark, new_temp_path(spark, "stream"))
    with scratch_folder(spark, "drops") as source_dir:
        for delivery_df in _split_into_deliveries(
            read_feed(spark, data_dir), col(INGEST_DATE), deliveries
        ):
            for shop in SHOPS:
                write_daily_drops(
                    delivery_df.filter(col(SHOP) == shop),
                    f"{source_dir}/{shop}",
                    "parquet",
                )
            job.drain(
                union_batches(
                    read_feed_stream(spark, f"{source_dir}/{shop}", "parquet")
                    for shop in SHOPS
                )
            )
    return with_hex_keys(job.result())


def _run_on_feed(
    job_factory: Callable[[SparkSession, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
) -> DataFrame:
    job = job_factory(spark, new_temp_path(spark, "stream"))
    with scratch_folder(spark, "drops") as source_dir:
        for delivery_df in _split_into_deliveries(
            read_feed(spark, data_dir), col(INGEST_DATE), deliveries
        ):
            write_daily_drops(delivery_df, source_dir, "parquet")
            job.drain(read_feed_stream(spark, source_dir, "parquet"))
    return job.result()


def _split_into_deliveries(
    df: DataFrame, arrival_col: Column, max_deliveries: int
) -> Iterator[DataFrame]:
    """Split `df` into at most `max_deliveries` ascending ranges of `arrival_col`, never splitting a day or version."""
    arrival_values = sorted(collect_distinct_values(df, arrival_col))
    chunk_size = max(1, math.ceil(len(arrival_values) / max_deliveries))
    for start in range(0, len(arrival_values), chunk_size):
        chunk = arrival_values[start : start + chunk_size]
        yield df.filter(arrival_col.between(lit(chunk[0]), lit(chunk[-1])))
