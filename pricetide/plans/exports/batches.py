"""File-to-file jobs that union batch files and write one CSV output per batch."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
)

from pricetide.functions.names import raw_hash
from pricetide.operators.relational import dedup_by_key, project_columns
from pricetide.schemas import (
    HASHED_SCHEMA,
    KEY,
    NAME,
    OBSERVATION_KEY,
    PRICE,
    RAW_SCHEMA,
    RAW_TIMESTAMP,
)
from pricetide.session import create_small_df
from pricetide.sinks.csv_files import BATCH, export_csv_by_batch
from pricetide.sources.csv_files import read_csv_inferred
from pricetide.storage.export import Export

log = logging.getLogger(__name__)


def read_batches(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files, directories and earlier exports in a single scan, taking column names from the header."""
    try:
        return read_csv_inferred(spark, paths, text_columns=OBSERVATION_KEY)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        log.warning("There are no CSV files in %s", paths)
        return create_small_df(spark, [], RAW_SCHEMA)


def with_raw_hash(raw: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Select the `leading` columns, the hash of the raw name, and the four raw columns."""
    return project_columns(raw, [*leading, *HASHED_SCHEMA.names], {KEY: raw_hash(NAME)})


def hash_and_split(
    spark: SparkSession,
    paths: str | Sequence[str],
    output_path: str,
    timestamps: Sequence[str] | None = None,
) -> Export:
    """Prepend the raw-name hash and write the batches in `timestamps` (default: all) to `output_path`."""
    return export_csv_by_batch(
        with_raw_hash(read_batches(spark, paths)),
        output_path,
        RAW_TIMESTAMP,
        timestamps,
    )


def dedup_and_split(
    spark: SparkSession,
    paths: str | Sequence[str],
    output_path: str,
    timestamps: Sequence[str] | None = None,
) -> Export:
    """Deduplicate by raw name, timestamp and shop, and write the batches in `timestamps` (default: all) to `output_path`.

    Duplicates may differ in price. The lowest is kept, so that reruns are deterministic.
    """
    return export_csv_by_batch(
        dedup_by_key(read_batches(spark, paths), OBSERVATION_KEY, [PRICE]),
        output_path,
        RAW_TIMESTAMP,
        timestamps,
    )


def build_batch_manifest(export: Export) -> DataFrame:
    """Compute control totals for each batch of an export by reading its files back."""
    return (
        export.read()
        .groupBy(BATCH)
        .agg(
            count("*").alias("row_count"),
            count_distinct(RAW_TIMESTAMP).alias("stamp_spellings"),
            count_if(isnull(NAME)).alias("null_names"),
            coalesce(F.sum(length(NAME)), lit(0)).alias("name_chars"),
        )
    )
