"""Versioned tables with atomic commits.

Overwriting a plain directory deletes the old data before the new data is written, and fails when
a job reads the path it overwrites. Instead, each write goes to a new subdirectory and is committed
by creating a numbered manifest that lists the table's subdirectories:

    product_prices/_versions/0000000002.json
    product_prices/write=<uuid>/part-00000-*.parquet

A run that fails before committing publishes nothing, and readers still see the complete previous version.
This module never deletes data; `superseded_folders` lists the directories a retention job can remove.
"""

from __future__ import annotations

import dataclasses
import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pricetide.session import limit_listing_parallelism, create_small_df
from pricetide.storage import files

# Key in `Version.notes` that stores the table's catalog name.
CATALOG_NAME = "catalog_name"

_WRITE = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the write and read options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class Version:
    """A table snapshot. `notes` holds metadata, such as job progress, that is committed with the data."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    format: str = PARQUET.name
    read_options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A directory-backed table with atomic updates. Concurrent writers are not supported.

    Readers only need the path. Partition values should be dates, numbers or simple strings. If
    `initial_schema` is set, reads return an empty DataFrame until the first write.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: FileFormat = PARQUET
    initial_schema: StructType | str | None = None

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        latest_manifest = files.find_last_match(
            self.spark, f"{self.path}/_versions/[0-9]*.json"
        )
        return (
            Version(**json.loads(files.read_text(self.spark, latest_manifest)))
            if latest_manifest
            else Version()
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [f"{self.path}/{folder}" for folder in self.current().folders]

    def superseded_folders(self) -> list[str]:
        """Return the directories not referenced by the current version, including any write still in progress."""
        referenced_dirs = {folder.split("/")[0] for folder in self.current().folders}
        write_dirs = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(f"{_WRITE}=")
        ]
        return [
            f"{self.path}/{name}" for name in write_dirs if name not in referenced_dirs
        ]

    def read(
        self, version: Version | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally pruned to `partitions`. Later writes do not affect the result."""
        version = version or self.current()
        schema = (
            StructType.fromJson(version.schema)
            if version.schema
            else self.initial_schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        folders = version.folders
        if partitions is not None:
            selected_partitions = self._partition_names(partitions)
            folders = [
                folder
                for folder in folders
                if posixpath.basename(folder) in selected_partitions
            ]
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_WRITE, StringType())])
        )
        reader = reader.format(version.format).options(
            basePath=self.path, **version.read_options
        )
        with limit_listing_parallelism(self.spark):
            df = reader.load([f"{self.path}/{folder}" for folder in folders])
        return df.select(*[f"`{name}`" for name in schema.names])

    def draft(self, df: DataFrame, **notes) -> Version:
        """Stage `df` as the next version without committing it."""
        previous_version = self.current()
        folder = f"{_WRITE}={uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        else:
            writer = df.write
        writer.format(self.file_format.name).options(
            **self.file_format.write_options
        ).save(f"{self.path}/{folder}")
        return Version(
            number=previous_version.number + 1,
            schema=df.schema.jsonValue(),
            folders=self._partitions(folder) if self.partition_by else [folder],
            notes={**previous_version.notes, **notes},
            format=self.file_format.name,
            read_options=dict(self.file_format.read_options),
        )

    def publish(self, staged_version: Version, keeping: Iterable[str] = ()) -> None:
        """Commit a staged version. Fails if another writer has committed since staging began."""
        version = dataclasses.replace(
            staged_version, folders=[*keeping, *staged_version.folders]
        )
        manifest_json = json.dumps(dataclasses.asdict(version))
        files.create_text_file(
            self.spark,
            f"{self.path}/_versions/{version.number:010d}.json",
            manifest_json,
        )
        self.renew_name(version)

    def renew_name(self, version: Version | None = None) -> None:
        """Refresh the table's catalog view, if it has one, to point at the current or given version."""
        version = version or self.current()
        if view_name := version.notes.get(CATALOG_NAME):
            root = files.escape_glob(files.qualify_path(self.spark, self.path)).replace(
                "`", "``"
            )
            union_query = " UNION ALL ".join(
                f"SELECT * FROM parquet.`{root}/{folder}`" for folder in version.folders
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW `{view_name}` AS {union_query}")

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with `df`."""
        self.publish(self.draft(df, **notes))

    def append(self, df: DataFrame, **notes) -> None:
        """Append `df`, which must have the same columns as the table."""
        existing_folders = self.current().folders
        self.publish(self.draft(df, **notes), keeping=existing_folders)

    def replace_partitions(self, df: DataFrame, values: Iterable = (), **notes) -> None:
        """Overwrite the partitions present in `df` or listed in `values`, leaving the others unchanged."""
        existing_folders = self.current().folders
        staged_version = self.draft(df, **notes)
        replaced_partitions = {
            posixpath.basename(folder) for folder in staged_version.folders
        } | self._partition_names(values)
        self.publish(
            staged_version,
            keeping=[
                folder
                for folder in existing_folders
                if posixpath.basename(folder) not in replaced_partitions
            ],
        )

    def _partition_names(self, values: Iterable) -> set[str]:
        return {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _partitions(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]
