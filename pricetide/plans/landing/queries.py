"""Entry points that run the upload jobs on an archived dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetide.plans.cleaning import with_hex_keys
from pricetide.plans.landing import inspection, readers
from pricetide.schemas import CLEAN_SCHEMA
from pricetide.sources.dataset import read_table
from pricetide.sources.landing import FILE, LINE_NO, read_lines
from pricetide.sources.replay import write_uploads
from pricetide.storage.workspace import new_temp_table, scratch_folder


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a landing folder and return the rows of all CSV uploads that have no invalid lines."""
    with scratch_folder(spark, "landing") as root:
        write_uploads(_read_landing_lines(spark, data_dir), root)
        return readers.scan_csv_strict(
            read_lines(spark, root), new_temp_table(spark, "refused_uploads")
        )


def csv_union_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all CSV uploads that have the expected columns, mapping fields by header name."""
    return readers.union_by_header(
        _read_landing_lines(spark, data_dir), new_temp_table(spark, "upload_losses")
    )


def landing_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads and return each line's outcome, read back from the clean and quarantine tables."""
    target = new_temp_table(spark, "uploaded_prices")
    quarantine_table = new_temp_table(spark, "quarantine")
    readers.load_with_quarantine(
        _read_landing_lines(spark, data_dir), target, quarantine_table
    )
    loaded_df = target.read().select(
        FILE, LINE_NO, lit("loaded").alias("outcome"), *CLEAN_SCHEMA.names
    )
    quarantined_df = quarantine_table.read().select(
        FILE, LINE_NO, col("reason").alias("outcome")
    )
    return with_hex_keys(
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every CSV upload and flag schema drift."""
    return inspection.infer_schemas(_read_landing_lines(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per uploaded file."""
    return inspection.audit_files(_read_landing_lines(spark, data_dir))


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
