"""Read manual uploads from the landing directory as numbered lines of text.

An upload is normally a single file, identified by its path relative to the landing directory. A large upload
may instead be split into parts, stored as `part=<percent-encoded path>@<first line number>/<any name>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    when,
)

from pricetide.functions.paths import percent_decode, relative_path
from pricetide.operators.skew import number_rows
from pricetide.session import limit_listing_parallelism, create_small_df
from pricetide.storage import files

FILE = "file_path"
LINE_NO = "line_no"
LINE = "line_text"
PART = "part"

# Only LF and CRLF end a line. By default, Spark would also split on a lone CR inside a title.
_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_PART_PATH_PATTERN = rf"\A{PART}=([^/]*)@(-?\d+)/[^/]+\z"


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all uploads as one row per line, with `file_path`, a 1-based `line_no` and `line_text`."""
    with limit_listing_parallelism(spark):
        return add_line_numbers(
            _with_position(spark.read.options(**_TEXT_OPTIONS).text(root)), root
        )


def find_skipped_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Return the `file_path` and `reason` for each `*.csv` file that produces no lines.

    Spark skips files that are 'empty' or 'hidden' (a file or directory name starts with `_` or `.`).
    """
    csv_paths = [
        (path,) for path in files.list_leaf_paths(spark, root) if path.endswith(".csv")
    ]
    with limit_listing_parallelism(spark):
        readable_files_df = spark.read.load(
            root, "binaryFile", recursiveFileLookup=True
        ).filter(col("length") > 0)
    readable_paths_df = readable_files_df.select(
        relative_path("_metadata.file_path", files.absolute_path(spark, root)).alias(
            FILE
        )
    )
    reason = when(col(FILE).rlike(r"(\A|/)[_.]"), "hidden").otherwise("empty")
    return (
        create_small_df(spark, csv_paths, f"{FILE} string")
        .join(readable_paths_df, FILE, "left_anti")
        .withColumn("reason", reason)
    )


def stream_text(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the text of uploads as they arrive. Pass each micro-batch to `add_line_numbers`."""
    reader = spark.readStream.options(**_TEXT_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_position(reader.text(root))


def add_line_numbers(text_df: DataFrame, root: str) -> DataFrame:
    """Add the upload path and line number to each line of text, processing each file split separately."""
    path = relative_path("_source", files.absolute_path(text_df.sparkSession, root))
    encoded_path, first_line_no = (
        regexp_extract(path, _PART_PATH_PATTERN, group) for group in (1, 2)
    )
    per_file_columns = {
        FILE: when(first_line_no == "", path).otherwise(percent_decode(encoded_path)),
        "_lines_before": coalesce(first_line_no.try_cast("long") - 1, lit(0)),
    }
    indexed_df = text_df.withColumn("_order", monotonically_increasing_id())
    numbered_df = number_rows(
        indexed_df, ["_source"], "_split", "_order", LINE_NO, **per_file_columns
    )
    line_no = col("_lines_before") + col(LINE_NO)
    return numbered_df.select(
        FILE, line_no.alias(LINE_NO), regexp_replace("value", r"\r\z", "").alias(LINE)
    )


def _with_position(text_df: DataFrame) -> DataFrame:
    metadata = col("_metadata")
    return text_df.select(
        "value",
        metadata["file_path"].alias("_source"),
        metadata["file_block_start"].alias("_split"),
    )
