"""Publish results as tables and views that can be queried with SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from pricetide.storage.table import CATALOG_NAME, PARQUET, Table
from pricetide.storage.workspace import new_temp_path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame. No data is stored."""
    df.createOrReplaceTempView(f"`{name}`")
    return df.sparkSession.table(f"`{name}`")


def publish_table(df: DataFrame, target: Table, **notes) -> DataFrame:
    """Overwrite `target` with `df` and register the table in the catalog.

    The catalog entry is a persistent view that is visible to other sessions and updated by every later write.
    """
    target.replace(df, **build_catalog_metadata(target), **notes)
    return target.read()


def read_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Read a table from a new session, which shares the catalog but not this session's temp views or settings."""
    return spark.newSession().table(f"`{spark.catalog.currentDatabase()}`.`{name}`")


def snapshot_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Snapshot a catalog table, as other sessions currently see it, to Parquet and read it in this session."""
    table_df = read_by_name(spark, name)
    snapshot_path = new_temp_path(spark, "snapshot")
    table_df.write.parquet(snapshot_path)
    return spark.read.schema(table_df.schema).parquet(snapshot_path)


def build_catalog_metadata(table: Table) -> dict[str, str]:
    """Build the metadata that registers a table under its directory name, replacing non-word characters with `_`."""
    if table.partition_by or table.file_format != PARQUET:
        raise ValueError(
            "Only an unpartitioned Parquet table can be entered in the catalog"
        )
    return {CATALOG_NAME: re.sub(r"\W", "_", table.name, flags=re.ASCII)}
