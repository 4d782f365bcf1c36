"""CSV exports that round-trip losslessly and overwrite earlier exports at the same paths."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from pricetide.functions.stamps import BATCH_LABEL_FORMAT, TIMESTAMP_FORMAT, batch_label
from pricetide.operators.relational import filter_batches
from pricetide.sources.csv_files import CSV_DIALECT, READ_OPTIONS
from pricetide.storage.export import Export
from pricetide.storage.table import FileFormat

BATCH = "batch"

# Multiline CSV files are not splittable, so limit each file to about 100 MB.
MAX_ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
}


def csv_format(sep: str = ",", **write_options: str) -> FileFormat:
    return FileFormat(
        "csv",
        {**WRITE_OPTIONS, "sep": sep, **write_options},
        {**READ_OPTIONS, "sep": sep},
    )


def export_csv(
    df: DataFrame, path: str, sep: str = ",", single_file: bool = False
) -> Export:
    """Write `df` as CSV files with headers. `single_file` uses one task, so it is for small results only."""
    file_format = (
        csv_format(sep, maxRecordsPerFile="0") if single_file else csv_format(sep)
    )
    export = Export(df.sparkSession, path)
    export.replace(df.repartition(1) if single_file else df, file_format)
    return export


def export_csv_by_batch(
    df: DataFrame,
    root: str,
    timestamp_col: str,
    timestamps: Sequence[str] | None = None,
) -> Export:
    """Write one CSV partition per batch, named `batch=YYYYMMDDTHHMMSS`, in a single pass.

    If `timestamps` is given, only rows that exactly match one of those strings are written; otherwise, all rows
    with a parseable timestamp are. Partitions for these batches are overwritten, and all others are preserved.
    """
    labels = [
        datetime.strptime(ts.strip(" "), TIMESTAMP_FORMAT).strftime(BATCH_LABEL_FORMAT)
        for ts in timestamps or ()
    ]
    filtered_df = (
        df if timestamps is None else filter_batches(df, timestamp_col, *timestamps)
    )
    labelled_df = filtered_df.select(
        batch_label(timestamp_col).alias(BATCH), "*"
    ).filter(isnotnull(BATCH))
    export = Export(df.sparkSession, root)
    export.replace_partitions(labelled_df, csv_format(), BATCH, labels)
    return export
