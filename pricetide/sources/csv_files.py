"""Readers for machine-generated CSV files: explicit and inferred schemas, daily partitions and external tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pricetide.schemas import INGEST_DATE, RAW_SCHEMA
from pricetide.storage import files

# Quotes are escaped by doubling. If unset, charToEscapeQuoteEscaping is NUL, which drops NULs from quoted fields.
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

READ_OPTIONS = {
    **CSV_DIALECT,
    "pathGlobFilter": "*.csv",
    # Titles can contain line breaks. This makes files unsplittable, so producers should avoid large files.
    "multiLine": "true",
    # Use a sentinel, because the default would also read a quoted empty field as null.
    "nullValue": "<null:0f6c1d7e-unquoted-empty-field>",
    "mode": "FAILFAST",
    # With pruning, rows with too few or too many fields go undetected when only some columns are read.
    "columnPruning": "false",
}

# For feeds whose titles never contain line breaks, so that large files can be split across tasks.
SPLITTABLE_OPTIONS = {"multiLine": "false"}


def read_csv_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = RAW_SCHEMA,
    **options,
) -> DataFrame:
    """Read `*.csv` files, applying `schema` by position and skipping headers. Reading a malformed value fails the query."""
    return (
        spark.read.schema(schema)
        .options(**{**READ_OPTIONS, **options})
        .csv(_as_list(paths))
    )


def read_csv_inferred(
    spark: SparkSession, paths: str | Sequence[str], text_columns: Sequence[str] = ()
) -> DataFrame:
    """Recursively read the `*.csv` files under `paths`, taking column names from the header and inferring types.

    Types are normalized to long, double, boolean or string. Dates and timestamps remain strings to
    preserve their original format on export, and `text_columns` are always read as strings. A file
    whose header differs from the others fails the query.
    """
    options = {**READ_OPTIONS, "recursiveFileLookup": "true", "enforceSchema": "false"}
    inferred_schema = (
        spark.read.options(**options, inferSchema="true").csv(_as_list(paths)).schema
    )
    fields = [
        StructField(
            field.name,
            (
                StringType()
                if field.name in text_columns
                else _normalize_inferred_type(field.dataType)
            ),
        )
        for field in inferred_schema
    ]
    return read_csv_typed(spark, paths, StructType(fields), **options)


def read_daily_partition(
    spark: SparkSession,
    root: str,
    schema: StructType = RAW_SCHEMA,
    ingest_date: date | None = None,
) -> DataFrame:
    """Read the partition for `ingest_date` (default: today in UTC) without listing other partitions."""
    return read_csv_typed(
        spark,
        get_partition_path(root, ingest_date or datetime.now(timezone.utc).date()),
        schema,
    )


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType = RAW_SCHEMA,
    run_started_at: datetime | None = None,
    **options,
) -> DataFrame:
    """Create or replace the external table `name` over the CSV files in `path`, and return it as a DataFrame.

    No data is copied. Raises ValueError if `name` exists and is not an external table, since dropping
    a managed table would delete its files.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    started_at = run_started_at or datetime.now(timezone.utc)
    description = f"CSV drop read by the run that started at {started_at.isoformat()}"
    # The catalog would resolve a relative path against the warehouse directory, resulting in an empty table.
    location = files.qualify_path(spark, path)
    return spark.catalog.createTable(
        name, location, "csv", schema, description, **{**READ_OPTIONS, **options}
    )


def get_partition_path(root: str, ingest_date: date) -> str:
    return f"{root}/{INGEST_DATE}={ingest_date.isoformat()}"


def has_drop(spark: SparkSession, root: str, ingest_date: date) -> bool:
    """Return whether the partition for `ingest_date` contains any CSV files."""
    return any(
        name.endswith(".csv")
        for name in files.list_names(spark, get_partition_path(root, ingest_date))
    )


def list_partition_dates(spark: SparkSession, root: str) -> list[date]:
    """Return the partition dates under `root` in ascending order."""
    matches = (
        re.fullmatch(rf"{INGEST_DATE}=(\d{{4}}-\d\d-\d\d)", name)
        for name in files.list_names(spark, root)
    )
    return [date.fromisoformat(match[1]) for match in matches if match]


def _normalize_inferred_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, BooleanType) else StringType()


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
