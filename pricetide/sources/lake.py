"""Read-only access to the lake, a Delta-format table, without the Delta connector.

Reading the directory as plain Parquet would include deleted rows, so the transaction log determines which
files are active. The log is replayed as a Spark aggregation because it grows with the number of files.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    from_json,
    inline,
    isnotnull,
    lit,
    max_by,
    nullif,
    raise_error,
    struct,
    substring,
    timestamp_millis,
    when,
)
from pyspark.sql.types import StructType

from pricetide.functions.paths import relative_path
from pricetide.operators.relational import first_per_key, union_batches
from pricetide.operators.skew import join_lookup
from pricetide.session import limit_listing_parallelism, create_small_df
from pricetide.sources.dataset import read_table
from pricetide.storage import files

VERSION = "commit_version"
DATA_FILE = "data_file"

# Later protocol versions add column mapping and deletion vectors, which change how data files are interpreted.
MAX_READER_VERSION = 1

_FILE_ACTIONS_SCHEMA = "add struct<path: string, partitionValues: map<string, string>>, remove struct<path: string>"
_LOG_SCHEMA = (
    f"{_FILE_ACTIONS_SCHEMA}, protocol struct<minReaderVersion: int>, "
    "metaData struct<schemaString: string, partitionColumns: array<string>>, "
    "commitInfo struct<timestamp: bigint, operation: string>"
)


class UnreadableLakeError(ValueError):
    """Raised when the transaction log is incomplete, references a missing file or requires unsupported features."""


@dataclass(frozen=True)
class Lake:
    """The Delta table's history as DataFrames.

    `commits` has `commit_version`, `committed_at` and `operation` columns; `actions` has the schema returned
    by `parse_file_actions`; and `rows` holds the rows of every `data_file`, whether active or removed.
    """

    commits: DataFrame
    actions: DataFrame
    rows: DataFrame

    @classmethod
    def from_dataset(cls, spark: SparkSession, data_dir: str) -> Lake:
        commits_df, log_df, rows_df = (
            read_table(spark, data_dir, f"lake_{name}")
            for name in ("commits", "actions", "rows")
        )
        return cls(commits_df, parse_file_actions(log_df), rows_df)

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> Lake:
        """Load the history of the Delta table at `path`, which must still have all its commits and data files."""
        log_df = _read_log(spark, path, use_checkpoints=False)
        commits_df = log_df.groupBy(VERSION).agg(
            timestamp_millis(F.max("commitInfo.timestamp")).alias("committed_at"),
            F.max("commitInfo.operation").alias("operation"),
        )
        actions_df = _extract_file_actions(log_df)
        rows_df = _read_data(path, log_df, actions_df.filter("is_add"), with_file=True)
        relative_file_path = relative_path(DATA_FILE, files.absolute_path(spark, path))
        return cls(
            commits_df,
            actions_df.select(VERSION, relative_file_path.alias(DATA_FILE), "is_add"),
            rows_df,
        )

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return the rows of the files that are active at `version` (default: latest)."""
        actions_df = (
            self.actions
            if version is None
            else self.actions.filter(col(VERSION) <= version)
        )
        active_files_df = last_actions(actions_df).filter("is_add").select(DATA_FILE)
        return join_lookup(self.rows, active_files_df, [DATA_FILE], "left_semi").drop(
            DATA_FILE
        )


def parse_file_actions(log_df: DataFrame) -> DataFrame:
    """Parse log entries (`commit_version`, `action_json`) into `commit_version`, `data_file` and `is_add`."""
    parsed_df = log_df.select(
        VERSION, from_json("action_json", _FILE_ACTIONS_SCHEMA).alias("action")
    )
    return _extract_file_actions(parsed_df.select(VERSION, "action.*")).drop(
        "partition_values"
    )


def last_actions(actions: DataFrame, *by: str) -> DataFrame:
    """Return the latest action for each file and `by` group. Within a version, an add takes precedence over a remove."""
    return first_per_key(actions, [DATA_FILE, *by], -col(VERSION), ~col("is_add"))


def delta_scan(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the Delta table at `path` as of `version` (default: latest), using the schema from its transaction log.

    Only active files are read, from the paths recorded in the log. Raises if any of them is missing.
    """
    log_df = _read_log(spark, path, version)
    return _read_data(
        path, log_df, last_actions(_extract_file_actions(log_df)).filter("is_add")
    )


def _read_data(
    path: str, log_df: DataFrame, add_actions_df: DataFrame, with_file: bool = False
) -> DataFrame:
    """Read the files in `add_actions_df`, adding their logged partition values and, if `with_file`, their path.

    Spark needs a file list to plan any scan, so the file paths, but no data rows, are collected to the driver.
    """
    spark = log_df.sparkSession
    schema, partition_columns = _get_schema_from_log(path, log_df)
    columns = [DATA_FILE, *schema.names] if with_file else schema.names
    add_actions_df = add_actions_df.dropDuplicates([DATA_FILE])
    file_paths = [
        _resolve_data_file_path(path, name)
        for name in add_actions_df.select(DATA_FILE).toArrow()[DATA_FILE].to_pylist()
    ]
    if not file_paths:
        return (
            create_small_df(spark, [], schema)
            .withColumn(DATA_FILE, lit(""))
            .select(*columns)
        )

    reader = spark.read.schema(
        StructType([field for field in schema if field.name not in partition_columns])
    )
    try:
        with limit_listing_parallelism(spark):
            df = reader.option("ignoreMissingFiles", False).parquet(
                *file_paths, recursiveFileLookup=True
            )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise UnreadableLakeError(
            f"A live file of {path} is absent: {error.getMessageParameters()['path']}"
        ) from error
    if not partition_columns and not with_file:
        return df

    root = files.absolute_path(spark, path)
    df = df.withColumn(DATA_FILE, relative_path("_metadata.file_path", root))
    if not partition_columns:
        return df.select(*columns)
    add_actions_df = add_actions_df.select(
        relative_path(DATA_FILE, root).alias(DATA_FILE), "partition_values"
    )
    partition_values = coalesce(
        "partition_values",
        raise_error(format_string("No partition values for %s", DATA_FILE)),
    )
    partition_exprs = {
        name: nullif(partition_values[name], lit("")).cast(schema[name].dataType)
        for name in partition_columns
    }
    return (
        join_lookup(df, add_actions_df, [DATA_FILE], "left")
        .withColumns(partition_exprs)
        .select(*columns)
    )


def _get_schema_from_log(path: str, log_df: DataFrame) -> tuple[StructType, list[str]]:
    """Return the latest schema and partition columns, after checking that the latest reader protocol is supported."""
    reader_version, metadata = log_df.agg(
        _last_non_null("protocol.minReaderVersion"), _last_non_null("metaData")
    ).first()
    if (reader_version or 1) > MAX_READER_VERSION:
        raise UnreadableLakeError(f"{path} needs reader protocol {reader_version}")
    if metadata is None:
        raise UnreadableLakeError(f"The log of {path} states no schema")
    return (
        StructType.fromJson(json.loads(metadata.schemaString)),
        metadata.partitionColumns or [],
    )


def _read_log(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    use_checkpoints: bool = True,
) -> DataFrame:
    """Read the latest complete checkpoint and the commits that follow it, up to `version`."""
    log_dir = f"{path}/_delta_log"
    file_names = files.list_names(spark, log_dir)
    commits = {
        int(name[:20]): name
        for name in file_names
        if re.fullmatch(r"\d{20}\.json", name)
    }
    checkpoints = _find_complete_checkpoints(file_names) if use_checkpoints else {}
    if version is None:
        version = max([*commits, *checkpoints], default=0)
    checkpoint_version = max((v for v in checkpoints if v <= version), default=-1)
    required_versions = range(checkpoint_version + 1, version + 1)
    missing_version = next((v for v in required_versions if v not in commits), None)
    if missing_version is not None:
        raise UnreadableLakeError(
            f"Version {missing_version} is missing from {log_dir}"
        )

    log_dfs = []
    if checkpoint_version in checkpoints:
        log_dfs.append(
            spark.read.schema(_LOG_SCHEMA).parquet(
                *[f"{log_dir}/{name}" for name in checkpoints[checkpoint_version]]
            )
        )
    if required_versions:
        log_dfs.append(
            spark.read.schema(_LOG_SCHEMA).json(
                [f"{log_dir}/{commits[v]}" for v in required_versions], mode="FAILFAST"
            )
        )
    commit_version = substring("_metadata.file_name", 1, 20).cast("long")
    return union_batches(df.withColumn(VERSION, commit_version) for df in log_dfs)


def _find_complete_checkpoints(file_names: list[str]) -> dict[int, list[str]]:
    checkpoint_parts = defaultdict(list)
    for name in file_names:
        if match := re.fullmatch(
            r"(\d{20})\.checkpoint(?:\.\d{10}\.(\d{10}))?\.parquet", name
        ):
            checkpoint_parts[int(match[1]), int(match[2] or 1)].append(name)
    return {
        version: parts
        for (version, expected_count), parts in checkpoint_parts.items()
        if len(parts) == expected_count
    }


def _extract_file_actions(log_df: DataFrame) -> DataFrame:
    action_structs = [
        struct(
            col(f"{action_type}.path").alias(DATA_FILE),
            lit(action_type == "add").alias("is_add"),
        )
        for action_type in ("add", "remove")
    ]
    actions_df = log_df.select(
        VERSION,
        inline(array(*action_structs)),
        col("add.partitionValues").alias("partition_values"),
    )
    return actions_df.filter(isnotnull(DATA_FILE))


def _last_non_null(field: str) -> Column:
    return max_by(field, when(isnotnull(field), col(VERSION)))


def _resolve_data_file_path(table_path: str, logged_path: str) -> str:
    """Resolve a file path from the log, escaping it so that Spark does not treat it as a glob pattern."""
    escaped_path = files.escape_glob(unquote(logged_path))
    return (
        escaped_path
        if urlparse(logged_path).scheme or escaped_path.startswith("/")
        else f"{table_path}/{escaped_path}"
    )
