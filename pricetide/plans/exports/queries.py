"""Entry points that run the export jobs on an archived dataset. Each reads its output files back for the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetide.operators.relational import preview, union_batches
from pricetide.plans.exports import batches, publishing
from pricetide.schemas import FILE_NAME, INGEST_DATE, PRICE, RAW_SCHEMA, RAW_TIMESTAMP
from pricetide.sinks.csv_files import export_csv_by_batch
from pricetide.sources.dataset import read_feed, read_table
from pricetide.sources.lake import VERSION, Lake
from pricetide.sources.replay import daily_drops
from pricetide.storage.export import Export
from pricetide.storage.workspace import new_temp_path

# The two morning crawls exported by default.
EXPORTED_CRAWLS = ("2025-06-19 3:03:30", "2025-06-20 3:03:30")
# The date those crawls were first published. Late rows kept arriving afterwards.
FIRST_PUBLISH_DATE = date(2025, 6, 20)


def hash_and_split(
    spark: SparkSession, data_dir: str, timestamps: Sequence[str] = EXPORTED_CRAWLS
) -> DataFrame:
    """Export the given crawls with the hash of each raw name, one CSV output per crawl."""
    with daily_drops(read_feed(spark, data_dir)) as root:
        return _read_export_rows(
            batches.hash_and_split(
                spark, root, new_temp_path(spark, "hashed"), timestamps
            )
        )


def dedup_and_split(
    spark: SparkSession, data_dir: str, timestamps: Sequence[str] = EXPORTED_CRAWLS
) -> DataFrame:
    """Export the given crawls with observations deduplicated, one CSV output per crawl."""
    with daily_drops(read_feed(spark, data_dir)) as root:
        return _read_export_rows(
            batches.dedup_and_split(
                spark, root, new_temp_path(spark, "deduplicated"), timestamps
            )
        )


def batch_split_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole feed by batch, which groups late-arriving rows with their crawl, and return the manifest."""
    raw = read_feed(spark, data_dir).select(*RAW_SCHEMA.names)
    return batches.build_batch_manifest(
        export_csv_by_batch(raw, new_temp_path(spark, "batches"), RAW_TIMESTAMP)
    )


def csv_exports_republish(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[str] = EXPORTED_CRAWLS,
    first_publish_date: date = FIRST_PUBLISH_DATE,
) -> DataFrame:
    """Return control totals for the three exports, published without and then with late rows and the latest lake version."""
    feed = read_feed(spark, data_dir)
    lake = Lake.from_dataset(spark, data_dir)
    root = new_temp_path(spark, "exports")
    latest_version = (
        read_table(spark, data_dir, "lake_actions").agg(F.max(VERSION)).first()[0] or 0
    )
    runs = {
        1: (feed.filter(col(INGEST_DATE) <= first_publish_date), latest_version - 1),
        2: (feed, latest_version),
    }
    totals = []
    for run_no, (run_feed, version) in runs.items():
        publishing.publish_exports(run_feed, lake.snapshot(version), root, timestamps)
        totals.append(
            publishing.compute_published_totals(spark, root).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return union_batches(totals)


def feed_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows of the hashed feed in a deterministic order."""
    first_rows = preview(
        read_feed(spark, data_dir),
        num_rows,
        order_by=[INGEST_DATE, FILE_NAME, *RAW_SCHEMA.names],
    )
    return batches.with_raw_hash(first_rows, leading=["row_no"])


def _read_export_rows(export: Export) -> DataFrame:
    """Read an export with prices cast to double; schema inference gives long for whole numbers and string if all are empty."""
    return export.read().withColumn(PRICE, col(PRICE).cast("double"))
