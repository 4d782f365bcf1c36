"""Working folders and intermediate tables under the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricetide.session import settings
from pricetide.storage import files
from pricetide.storage.table import Table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Subdirectory of the shared directory that holds all of this process's temporary data.
_RUN_ID = f"pricetide-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetide-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(
        get_shared_folder(spark), _RUN_ID, f"{purpose}-{uuid.uuid4().hex}"
    )


def clean_up(spark: SparkSession) -> None:
    """Delete this process's temporary directories. Call only when no results will be read again."""
    fs, hadoop_path = files.resolve(
        spark, posixpath.join(get_shared_folder(spark), _RUN_ID)
    )
    fs.delete(hadoop_path, True)


def new_temp_table(
    spark: SparkSession, name: str, partition_by: str | None = None
) -> Table:
    """Return a `Table` at a new temporary path, without writing anything."""
    return Table(
        spark, posixpath.join(new_temp_path(spark, "table"), name), partition_by
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new temporary directory and delete it when the `with` block exits."""
    temp_dir = new_temp_path(spark, purpose)
    fs, hadoop_path = files.resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, within: str | None = None) -> DataFrame:
    """Write `df` as Parquet under `within` (by default, the shared directory) and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual data size instead of an estimate. Spark deletes the shuffle files as soon as the write
    finishes, so peak disk usage for a chain of steps is that of the largest step, not their sum.
    """
    spark = df.sparkSession
    path = (
        posixpath.join(within, uuid.uuid4().hex)
        if within
        else new_temp_path(spark, "step")
    )
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
