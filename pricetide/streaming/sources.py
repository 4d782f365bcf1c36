"""Streaming file sources. Uploads have their own reader, `sources.landing.stream_text`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import FEED_SCHEMA
from pricetide.sources.csv_files import READ_OPTIONS
from pricetide.sources.dataset import TABLE_SCHEMAS


def read_feed_stream(
    spark: SparkSession, root: str, file_format: str = "csv", **options
) -> DataFrame:
    """The raw rows of the files that arrive in `root/ingest_date=YYYY-MM-DD/`, with that date."""
    options = {**(READ_OPTIONS if file_format == "csv" else {}), **options}
    return spark.readStream.load(root, file_format, FEED_SCHEMA, **options)


def read_lake_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the lake's transaction log (`commit_version`, `action_json`) from Parquet files of complete versions."""
    return spark.readStream.schema(TABLE_SCHEMAS["lake_actions"]).parquet(root)
