"""Read multiple daily drops in one scan and profile them before loading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros
from pyspark.sql.types import StringType, StructField, StructType

from pricetide.functions.stamps import try_parse_timestamp
from pricetide.schemas import FEED_SCHEMA, INGEST_DATE, PRICE, RAW_TIMESTAMP
from pricetide.sources.csv_files import read_csv_typed, get_partition_path

_MALFORMED_PREFIX = "_malformed"


@dataclass(frozen=True)
class DropProfile:
    """Summary statistics for one daily drop. `newest_micros` is the maximum event time in epoch microseconds."""

    rows: int = 0
    prices: int = 0
    malformed_rows: int = 0
    unreadable_stamps: int = 0
    newest_micros: int | None = None

    @property
    def defect(self) -> str | None:
        """The reason to reject the drop, or None if it can be loaded."""
        if self.malformed_rows:
            return f"{self.malformed_rows} of {self.rows} rows are malformed"
        if self.unreadable_stamps:
            return f"{self.unreadable_stamps} of {self.rows} stamps are unreadable"
        return None


def read_drops(
    spark: SparkSession,
    root: str,
    days: Sequence[date],
    schema: StructType = FEED_SCHEMA,
    **options,
) -> DataFrame:
    """Read the raw rows for the given days, including the `ingest_date` partition column."""
    return read_csv_typed(
        spark,
        [get_partition_path(root, day) for day in days],
        schema,
        basePath=root,
        **options,
    )


def profile_drops(
    spark: SparkSession, root: str, days: Sequence[date], **options
) -> dict[date, DropProfile]:
    """Profile the given days in one scan. Counting the prices forces Spark to parse and validate them."""
    schema = StructType([*FEED_SCHEMA, StructField(_MALFORMED_PREFIX, StringType())])
    raw_df = read_drops(
        spark,
        root,
        days,
        schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_MALFORMED_PREFIX,
        **options,
    )
    event_time = try_parse_timestamp(RAW_TIMESTAMP)
    daily_stats_df = raw_df.groupBy(INGEST_DATE).agg(
        count("*"),
        count(PRICE),
        count(_MALFORMED_PREFIX),
        count(RAW_TIMESTAMP) - count(event_time),
        unix_micros(F.max(event_time)),
    )
    profiles = {day: DropProfile(*stats) for day, *stats in daily_stats_df.collect()}
    return {day: profiles.get(day, DropProfile()) for day in days}
