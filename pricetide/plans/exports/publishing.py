"""Publishing of the CSV exports read by downstream tools, and control totals for the published files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, length, lit

from pricetide.operators.relational import dedup_by_key, union_batches
from pricetide.plans.exports.batches import with_raw_hash
from pricetide.schemas import (
    HASHED_SCHEMA,
    NAME,
    OBSERVATION_KEY,
    PRICE,
    RAW_SCHEMA,
    RAW_TIMESTAMP,
)
from pricetide.sinks.csv_files import export_csv_by_batch, export_csv
from pricetide.sources.csv_files import read_csv_typed
from pricetide.storage.workspace import materialize

# Maps each export's directory under the root to its schema.
EXPORT_SCHEMAS = {"hashed": HASHED_SCHEMA, "deduped": RAW_SCHEMA, "lake": RAW_SCHEMA}


def publish_exports(
    feed: DataFrame, lake_snapshot: DataFrame, root: str, timestamps: Sequence[str]
) -> None:
    """Publish the given crawls to `root/hashed` and `root/deduped`, partitioned by batch, and the lake to `root/lake`.

    Each export is replaced only after its new files are fully written.
    """
    raw = feed.select(*RAW_SCHEMA.names)
    export_csv_by_batch(with_raw_hash(raw), f"{root}/hashed", RAW_TIMESTAMP, timestamps)
    export_csv_by_batch(
        dedup_by_key(raw, OBSERVATION_KEY, [PRICE]),
        f"{root}/deduped",
        RAW_TIMESTAMP,
        timestamps,
    )
    export_csv(lake_snapshot.select(*RAW_SCHEMA.names), f"{root}/lake")


def compute_published_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count rows, distinct names and name characters per export and timestamp, over all CSV files under each path.

    Like any plain CSV reader, this uses only those files. The totals are materialized eagerly, so
    that they remain valid after the next publish.
    """

    def read_export(name: str) -> DataFrame:
        df = read_csv_typed(
            spark,
            f"{root}/{name}",
            EXPORT_SCHEMAS[name],
            recursiveFileLookup="true",
            enforceSchema="false",
        )
        return df.select(lit(name).alias("export_name"), RAW_TIMESTAMP, NAME)

    grouped = union_batches(map(read_export, EXPORT_SCHEMAS)).groupBy(
        "export_name", RAW_TIMESTAMP
    )
    return materialize(
        grouped.agg(
            count("*").alias("row_count"),
            count_distinct(NAME).alias("name_count"),
            coalesce(F.sum(length(NAME)), lit(0)).alias("name_chars"),
        )
    )
