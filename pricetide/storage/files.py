"""Directory listing and small text file utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        map(posixpath.basename, _extract_paths(spark, fs.listStatus(hadoop_path)))
    )


def list_leaf_paths(spark: SparkSession, root: str) -> list[str]:
    """Return the relative paths of all files and empty directories under `root`, including hidden ones.

    Makes one glob call per depth level, regardless of the number of directories.
    """
    root = qualify_path(spark, root).rstrip("/")
    pattern, all_paths = escape_glob(root), set()
    while True:
        fs, hadoop_path = resolve(spark, pattern := f"{pattern}/*")
        if not (level_paths := _extract_paths(spark, fs.globStatus(hadoop_path))):
            return sorted(
                path[len(root) + 1 :]
                for path in all_paths - set(map(posixpath.dirname, all_paths))
            )
        all_paths.update(level_paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, or None, without fetching the other matches from the JVM."""
    fs, hadoop_path = resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. An existing file is never overwritten."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises `FileExistsError` if the target already exists."""
    fs, target_path = resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths in a `FileStatus` array, fetched as one string to avoid a Py4J call per entry."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
