"""Streaming ingestion jobs: upload ingestion, current price upserts and observation deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pricetide.functions.ordering import smallest
from pricetide.functions.stamps import is_unreadable, stamp_day
from pricetide.operators.relational import first_per_key, latest_per_key
from pricetide.plans.cleaning import clean_prices
from pricetide.plans.lake.archive import STAMP_DAY
from pricetide.plans.landing.records import DEFECT, bind_raw_columns, parse_csv_records
from pricetide.plans.loading.merges import get_latest_by_title
from pricetide.schemas import (
    CLEAN_SCHEMA,
    FEED_SCHEMA,
    INGEST_DATE,
    KEY,
    LISTING_KEY,
    NAME,
    OBSERVATION_KEY,
    PRICE,
    RAW_TIMESTAMP,
    EVENT_TIME,
)
from pricetide.sources.landing import FILE, LINE, LINE_NO, add_line_numbers
from pricetide.storage.workspace import materialize, scratch_folder
from pricetide.streaming.job import StreamJob, collect_distinct_values, is_batch_pending
from pricetide.streaming.state import MergeOnReadState


class LandingIngest(StreamJob):
    """Ingests CSV uploads from a landing directory, cleaning valid records and quarantining malformed ones."""

    def __init__(self, spark: SparkSession, folder: str, landing_root: str) -> None:
        super().__init__(spark, folder)
        self.landing_root = landing_root
        self.observations = self.table(
            "observations", StructType([*CLEAN_SCHEMA, StructField(FILE, StringType())])
        )
        self.quarantine = self.table(
            "quarantine",
            f"{FILE} string, {LINE_NO} bigint, {LINE} string, reason string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = bind_raw_columns(
            parse_csv_records(add_line_numbers(batch_df, self.landing_root))
        )
        reject_reason = coalesce(
            DEFECT, when(is_unreadable(RAW_TIMESTAMP), "bad_stamp")
        )
        with scratch_folder(self.spark, "judged") as temp_dir:
            validated_df = materialize(
                parsed_df.withColumn("reason", reject_reason), temp_dir
            )
            if is_batch_pending(self.observations, batch_id):
                self.observations.append(
                    clean_prices(validated_df.filter(isnull("reason")), keep=[FILE]),
                    batch_id=batch_id,
                )
            if is_batch_pending(self.quarantine, batch_id):
                rejected_df = validated_df.filter(isnotnull("reason")).select(
                    FILE, LINE_NO, LINE, "reason"
                )
                self.quarantine.append(rejected_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the accepted and quarantined row counts, product count and latest event time per upload."""
        combined_df = self.observations.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.groupBy(FILE).agg(
            count_if(isnull("reason")).alias("accepted_rows"),
            count("reason").alias("quarantined_rows"),
            count_distinct(KEY).alias("product_count"),
            F.max(EVENT_TIME).alias("newest_time"),
        )


class PriceUpsert(StreamJob):
    """Upserts the latest price of each listing by event time, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        table = self.table("current_prices", CLEAN_SCHEMA)
        self.prices = MergeOnReadState(
            table, lambda df: latest_per_key(df, LISTING_KEY, EVENT_TIME, [PRICE, NAME])
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.prices.table, batch_id):
            self.prices.add(get_latest_by_title(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.prices.read()


class Deduplication(StreamJob):
    """Deduplicates observations, keeping the first to arrive. Daily partitions must arrive in order.

    Duplicates share a timestamp, so each micro-batch is compared only with the stored partitions
    for the dates in its timestamps, regardless of how much history there is.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = self.table(
            "first_sightings",
            StructType([*FEED_SCHEMA, StructField(STAMP_DAY, DateType())]),
            STAMP_DAY,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.seen, batch_id):
            return
        batch_df = batch_df.withColumn(STAMP_DAY, stamp_day(RAW_TIMESTAMP))
        existing_df = self.seen.read(
            partitions=collect_distinct_values(batch_df, STAMP_DAY)
        )
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            batch_df.withColumn("is_new", lit(True))
        )
        deduplicated_df = first_per_key(
            combined_df, OBSERVATION_KEY, "is_new", INGEST_DATE, smallest(PRICE)
        )
        self.seen.append(
            deduplicated_df.filter("is_new").drop("is_new"), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.seen.read().drop(STAMP_DAY)
