"""Rebuild source files from archived tables so that file-based jobs can be replayed.

No rows are added or modified. Large daily partitions, uploads and data files are written by multiple tasks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    first,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    regexp_extract,
    repeat,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_millis,
    when,
)

from pricetide.functions.csv_records import BYTE_ORDER_MARK
from pricetide.operators.skew import join_lookup
from pricetide.schemas import FEED_SCHEMA, INGEST_DATE
from pricetide.session import limit_listing_parallelism
from pricetide.sinks.csv_files import MAX_ROWS_PER_FILE, WRITE_OPTIONS
from pricetide.sources.lake import DATA_FILE, VERSION, Lake
from pricetide.sources.landing import FILE, LINE, LINE_NO, PART
from pricetide.storage import files
from pricetide.storage.workspace import scratch_folder

MIN_ROWS_PER_FILE = 20_000
LINES_PER_PART = 100_000


def write_daily_drops(
    feed: DataFrame, root: str, file_format: str = "csv", **options
) -> None:
    """Add feed rows to `root/ingest_date=YYYY-MM-DD/`, as CSV files with headers or as Parquet."""
    writer = (
        feed.select(*FEED_SCHEMA.names)
        .hint("rebalance", INGEST_DATE)
        .write.partitionBy(INGEST_DATE)
    )
    writer.options(**(WRITE_OPTIONS if file_format == "csv" else {})).save(
        root, file_format, "append", **options
    )


@contextmanager
def daily_drops(feed: DataFrame) -> Iterator[str]:
    """Yield a temporary directory containing the feed as CSV files partitioned by ingest date.

    Each CSV file is read by a single task, so files are sized to give one file per core per day for a month of data.
    """
    target_rows = feed.count() // (
        31 * feed.sparkSession.sparkContext.defaultParallelism
    )
    with scratch_folder(feed.sparkSession, "drops") as root:
        write_daily_drops(
            feed,
            root,
            maxRecordsPerFile=min(
                max(target_rows, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
            ),
        )
        yield root


def write_uploads(
    lines_df: DataFrame, root: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append uploads to a landing directory as part files, filling gaps in line numbers with empty lines."""
    # File creation dominates the write cost, so set the partition count to stop AQE from coalescing small partitions.
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines_df = lines_df.withColumn(
        "chunk", floor(col(LINE_NO) / lines_per_part)
    ).repartition(num_partitions, FILE, "chunk")
    chunk_window = Window.partitionBy(FILE, "chunk").orderBy(LINE_NO)
    skipped_lines = (col(LINE_NO) - lag(LINE_NO).over(chunk_window) - 1).cast("int")
    # Readers strip a file's leading BOM, so prepend one to each part to preserve any BOM in the original text.
    text = concat(
        coalesce(repeat(lit("\n"), skipped_lines), lit(BYTE_ORDER_MARK)), LINE
    )
    part_name = concat_ws("@", FILE, first(LINE_NO).over(chunk_window))
    sorted_df = lines_df.select(
        part_name.alias(PART), LINE_NO, text.alias(LINE)
    ).sortWithinPartitions(PART, LINE_NO)
    sorted_df.drop(LINE_NO).write.mode("append").partitionBy(PART).text(
        root, lineSep="\r\n"
    )


def write_lake(lake: Lake, path: str) -> None:
    """Write an archived lake as a Delta table, renumbering its versions from 0.

    Archived data files with identical log actions are compacted into one or more Parquet files, and the
    actions are repeated for each output file. Every version keeps its rows, and files are balanced by size.
    """
    spark = lake.rows.sparkSession
    lake = _compact_data_files(lake)
    lake.rows.hint("rebalance", DATA_FILE).write.partitionBy(DATA_FILE).parquet(path)
    with limit_listing_parallelism(spark):
        written_df = spark.read.schema(lake.rows.schema).parquet(path)
    part_files_df = written_df.select(
        DATA_FILE, "_metadata.file_path", "_metadata.file_size"
    ).distinct()

    first_version = lake.commits.agg(F.min(VERSION)).first()[0] or 0
    initial_schema = when(
        col(VERSION) == first_version, lake.rows.drop(DATA_FILE).schema.json()
    )
    commits_df = lake.commits.withColumn(
        "schema_json", coalesce("schema_json", initial_schema)
    )
    actions_df = lake.actions.join(
        commits_df.select(VERSION, "committed_at"), VERSION
    ).join(part_files_df, DATA_FILE)
    log_df = _build_commit_lines(commits_df).unionByName(
        _build_action_lines(actions_df)
    )

    # Delta requires one log file per version, with a name that Spark's writer cannot set, so stage and rename.
    staging_dir = f"{path}/_log_drafts"
    log_df = log_df.withColumn(VERSION, col(VERSION) - first_version)
    log_df.repartition(VERSION).write.partitionBy(VERSION).option(
        "maxRecordsPerFile", 0
    ).text(staging_dir)
    for folder in files.list_names(spark, staging_dir):
        if folder.startswith(f"{VERSION}="):
            (part_file,) = (
                name
                for name in files.list_names(spark, f"{staging_dir}/{folder}")
                if name.startswith("part-")
            )
            files.move(
                spark,
                f"{staging_dir}/{folder}/{part_file}",
                f"{path}/_delta_log/{int(folder.split('=')[1]):020d}.json",
            )


@contextmanager
def lake_folder(lake: Lake) -> Iterator[str]:
    """Yield a temporary directory containing the lake as a Delta table."""
    with scratch_folder(lake.rows.sparkSession, "lake") as temp_dir:
        write_lake(lake, f"{temp_dir}/prices")
        yield f"{temp_dir}/prices"


@contextmanager
def data_files(lake_rows: DataFrame) -> Iterator[Callable[[list[str]], DataFrame]]:
    """Yield a function that reads only the named data files. It is valid until the `with` block exits.

    Empty files are not recorded in the archived rows, so an unknown name is treated as an empty file.
    """
    spark = lake_rows.sparkSession
    with scratch_folder(spark, "files") as temp_dir:
        hashed_df = lake_rows.withColumn("file", sha2(DATA_FILE, 256))
        hashed_df.hint("rebalance", "file").write.partitionBy("file").parquet(
            temp_dir, mode="append"
        )
        written_names = set(files.list_names(spark, temp_dir))

        def read_files(file_names: list[str]) -> DataFrame:
            partitions = written_names & {
                f"file={hashlib.sha256(name.encode()).hexdigest()}"
                for name in file_names
            }
            with limit_listing_parallelism(spark):
                return spark.read.schema(lake_rows.schema).parquet(
                    *[f"{temp_dir}/{name}" for name in sorted(partitions)]
                )

        yield read_files


def _compact_data_files(lake: Lake) -> Lake:
    """Merge data files that have the same add/remove history. Files absent from the log are merged into one."""
    history = sort_array(collect_set(struct(VERSION, "is_add"))).alias("history")
    history_df = (
        lake.actions.groupBy(DATA_FILE)
        .agg(history)
        .withColumn("bundle", sha2(to_json("history"), 256))
    )
    actions_df = history_df.select(
        col("bundle").alias(DATA_FILE), inline("history")
    ).distinct()
    rows_df = join_lookup(
        lake.rows,
        history_df.select(DATA_FILE, col("bundle").alias("_bundle")),
        [DATA_FILE],
        "left",
    )
    rows_df = rows_df.withColumn(DATA_FILE, coalesce("_bundle", lit("unlogged"))).drop(
        "_bundle"
    )
    return Lake(lake.commits, actions_df, rows_df)


def _build_commit_lines(commits_df: DataFrame) -> DataFrame:
    commit_info = _action_to_json(
        "commitInfo", timestamp=unix_millis("committed_at"), operation=col("operation")
    )
    protocol = _action_to_json(
        "protocol", minReaderVersion=col("min_reader_version"), minWriterVersion=lit(2)
    )
    metadata = _action_to_json(
        "metaData",
        id=lit(str(uuid.uuid4())),
        format=struct(lit("parquet").alias("provider")),
        schemaString=col("schema_json"),
        partitionColumns=array().cast("array<string>"),
    )
    log_entries = array(
        commit_info,
        when(isnotnull("min_reader_version"), protocol),
        when(isnotnull("schema_json"), metadata),
    )
    return commits_df.select(VERSION, explode(array_compact(log_entries)).alias("line"))


def _build_action_lines(actions_df: DataFrame) -> DataFrame:
    common_fields = {
        "path": regexp_extract("file_path", r"[^/]+/[^/]+\z", 0),
        "partitionValues": create_map().cast("map<string, string>"),
        "size": col("file_size"),
        "dataChange": lit(True),
    }
    add_action = _action_to_json(
        "add", **common_fields, modificationTime=unix_millis("committed_at")
    )
    remove_action = _action_to_json(
        "remove", **common_fields, deletionTimestamp=unix_millis("committed_at")
    )
    return actions_df.select(
        VERSION, when(col("is_add"), add_action).otherwise(remove_action).alias("line")
    )


def _action_to_json(action: str, **fields: Column) -> Column:
    return to_json(
        struct(
            struct(*[value.alias(name) for name, value in fields.items()]).alias(action)
        )
    )
