"""Readers for an archived dataset: a directory with one Parquet table per source, named `<table>.parquet`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.schemas import CLEAN_SCHEMA, FEED_SCHEMA, INGEST_DATE, RAW_SCHEMA
from pricetide.storage.table import Table
from pricetide.storage.workspace import new_temp_table

_RAW, _FEED, _CLEAN = (
    ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in s)
    for s in (RAW_SCHEMA, FEED_SCHEMA, CLEAN_SCHEMA)
)

# Queries use a separate table name so that they never overwrite the production table's catalog entry.
WORKING_COPY_NAME = "product_prices_working_copy"

TABLE_SCHEMAS = {
    "price_feed": f"{_FEED}, file_name string",
    "stored_prices": _CLEAN,
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "lake_commits": (
        "commit_version bigint, committed_at timestamp, operation string, min_reader_version int, schema_json string"
    ),
    "lake_actions": "commit_version bigint, action_json string",
    "lake_rows": f"data_file string, {_RAW}",
    "match_labels": "pair_id bigint, name_01 string, name_02 string, queued_at timestamp, same_product boolean",
    "load_runs": "run_id bigint, run_started_at timestamp, ingest_date date, full_refresh boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the dataset, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed rows of all daily drops, including each row's ingest date and source file."""
    return read_table(spark, data_dir, "price_feed")


def read_drop(spark: SparkSession, data_dir: str, ingest_date: date) -> DataFrame:
    """Read the raw rows for one ingest date."""
    return (
        read_feed(spark, data_dir)
        .filter(col(INGEST_DATE) == ingest_date)
        .select(*RAW_SCHEMA.names)
    )


def read_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of the price table from before the start of the feed."""
    return read_table(spark, data_dir, "stored_prices")


def create_working_copy(spark: SparkSession, data_dir: str) -> Table:
    """Copy the archived price table to a temporary table that a job can modify."""
    table = new_temp_table(spark, WORKING_COPY_NAME)
    table.replace(read_stored_prices(spark, data_dir))
    return table
