"""Base class and helpers for streaming jobs: checkpointing and exactly-once micro-batch writes.

Rows can arrive days late and must still be included, so no job uses a watermark. Without one, state
that grows with the product catalog would never be evicted from Spark's state store. It is kept in
queryable Parquet tables instead, and micro-batches are pre-aggregated before being merged into it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricetide.session import settings
from pricetide.storage.table import Table


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under a single `folder`."""

    output_mode = "append"
    # Spark session config overrides for this job's query.
    query_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all input processed so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        with settings(self.spark, self.query_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        return Table(
            self.spark, f"{self.folder}/{name}", partition_by, initial_schema=schema
        )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return True if this micro-batch is not yet committed to the table. Writers commit `batch_id` with the data."""
    return table.current().notes.get("batch_id", -1) < batch_id


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a micro-batch's dates or file names."""
    return [value for (value,) in df.select(column).distinct().collect()]
