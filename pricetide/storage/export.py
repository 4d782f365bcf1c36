"""Export directories for external tools, with stable paths and no stale files.

    prices/part-00000-*.csv                  an unpartitioned export
    crawls/batch=20250620T030330/part-*.csv  a partitioned export

Files are staged in a hidden directory, then each target directory is swapped with its staged copy.
A run that fails while writing leaves the export unchanged. Replaced files stay in the hidden
directory, `history`, until a retention job removes them.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetide.session import limit_listing_parallelism
from pricetide.storage import files
from pricetide.storage.table import FileFormat

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Export:
    """An output directory that standard file readers can load. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    @property
    def history(self) -> str:
        parent, name = posixpath.split(files.qualify_path(self.spark, self.path))
        return f"{parent}/.{name}.history"

    def folders(self) -> list[str]:
        """Return the partition directories, or the export root if there are none."""
        partitions = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if "=" in name
        ]
        return partitions or [self.path]

    def read(self) -> DataFrame:
        """Read the export using the schema it was written with."""
        layout = json.loads(files.read_text(self.spark, f"{self.path}/{_LAYOUT_FILE}"))
        schema = StructType.fromJson(layout["schema"])
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.load(
                self.path, layout["format"], schema, **layout["options"]
            )
        return df.select(*[f"`{name}`" for name in schema.names])

    def replace(self, df: DataFrame, file_format: FileFormat) -> None:
        """Overwrite the export with `df`. Raises `FileExistsError` if the directory is non-empty and not an export."""
        if (
            names := files.list_names(self.spark, self.path)
        ) and _LAYOUT_FILE not in names:
            raise FileExistsError(
                f"{self.path} is not empty and holds no earlier export"
            )
        run_dir = self._draft(df, file_format)
        self._swap([(self.path, f"{run_dir}/old"), (f"{run_dir}/new", self.path)])

    def replace_partitions(
        self,
        df: DataFrame,
        file_format: FileFormat,
        partition_col: str,
        values: Iterable = (),
    ) -> None:
        """Overwrite the partitions present in `df` or listed in `values`, leaving the others unchanged."""
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        run_dir = self._draft(
            df.hint("rebalance", partition_col), file_format, partition_col
        )
        staged_partitions = {
            name
            for name in files.list_names(self.spark, f"{run_dir}/new")
            if name.startswith(f"{partition_col}=")
        }
        existing_names = set(files.list_names(self.spark, self.path))
        moves = []
        for name in sorted(
            {
                _LAYOUT_FILE,
                *staged_partitions,
                *(f"{partition_col}={value}" for value in values),
            }
        ):
            moves += (
                [(f"{self.path}/{name}", f"{run_dir}/old/{name}")]
                if name in existing_names
                else []
            )
            moves.append((f"{run_dir}/new/{name}", f"{self.path}/{name}"))
        self._swap(moves)

    def _draft(self, df: DataFrame, file_format: FileFormat, *partition_by: str) -> str:
        run_dir = f"{self.history}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).save(
            f"{run_dir}/new", file_format.name, **file_format.write_options
        )
        layout = {
            "schema": df.schema.jsonValue(),
            "format": file_format.name,
            "options": file_format.read_options,
        }
        files.create_text_file(
            self.spark, f"{run_dir}/new/{_LAYOUT_FILE}", json.dumps(layout)
        )
        return run_dir

    def _swap(self, moves: list[tuple[str, str]]) -> None:
        """Apply the moves in order, skipping missing sources. On failure, roll back the completed moves."""
        completed_moves = []
        try:
            for source, target in moves:
                if files.exists(self.spark, source):
                    files.move(self.spark, source, target)
                    completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                files.move(self.spark, target, source)
            raise
