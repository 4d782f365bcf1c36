"""Ingestion strategies for uploads: strict validation, union by header name, and load with quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from pricetide.functions.stamps import is_unreadable
from pricetide.operators.skew import join_lookup
from pricetide.plans.cleaning import clean_prices
from pricetide.plans.landing.records import (
    DEFECT,
    bind_raw_columns,
    parse_csv_records,
    parse_headers,
    is_csv,
    is_data_line,
)
from pricetide.plans.quality.price_table import has_invalid_price, has_unknown_shop
from pricetide.schemas import RAW_SCHEMA, RAW_TIMESTAMP
from pricetide.sources.landing import FILE, LINE, LINE_NO
from pricetide.storage.table import Table
from pricetide.storage.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


def scan_csv_strict(lines_df: DataFrame, rejects_table: Table) -> DataFrame:
    """Return the raw rows of CSV uploads that have no invalid lines, mapping fields by position.

    All lines are validated eagerly, so an invalid price rejects its file even if the caller never
    selects the price column. Rejected files are recorded in `rejects_table` with their first invalid line.
    """
    parsed_df = materialize(bind_raw_columns(parse_csv_records(lines_df)).drop(LINE))
    rejects_table.replace(
        parsed_df.filter(isnotnull(DEFECT))
        .groupBy(FILE)
        .agg(
            count("*").alias("bad_lines"),
            F.min(LINE_NO).alias(LINE_NO),
            min_by(DEFECT, LINE_NO).alias(DEFECT),
        )
    )
    rejected_files_df = rejects_table.read()
    if rejected_count := rejected_files_df.count():
        log.error(
            "Refused %d uploads with malformed lines; see %s",
            rejected_count,
            rejects_table.path,
        )
    return parsed_df.join(rejected_files_df, FILE, "left_anti").select(
        FILE, *RAW_SCHEMA.names
    )


def union_by_header(lines_df: DataFrame, rejects_table: Table) -> DataFrame:
    """Return the raw rows of CSV uploads whose header has exactly the four raw columns, in any order.

    Other uploads are rejected and invalid lines are dropped. `rejects_table` gets one row per affected file.
    """
    valid_headers_df = parse_headers(lines_df).filter(
        array_sort("column_names") == lit(sorted(RAW_SCHEMA.names))
    )
    positions = [
        (array_position("column_names", name) - 1).cast("int")
        for name in RAW_SCHEMA.names
    ]
    parsed_df = bind_raw_columns(
        join_lookup(parse_csv_records(lines_df), valid_headers_df, [FILE]), positions
    )
    parsed_df = materialize(parsed_df.select(FILE, *RAW_SCHEMA.names, DEFECT))

    valid_df = parsed_df.filter(isnull(DEFECT)).drop(DEFECT)
    file_stats_df = (
        lines_df.filter(is_csv())
        .groupBy(FILE)
        .agg(count_if(is_data_line()).alias("data_lines"))
        .join(valid_headers_df, FILE, "left")
        .join(valid_df.groupBy(FILE).count(), FILE, "left")
    )
    dropped_per_file = col("data_lines") - coalesce("count", lit(0))
    report_df = file_stats_df.select(
        FILE,
        isnull("column_names").alias("refused"),
        dropped_per_file.alias("lines_left_out"),
    )
    rejects_table.replace(
        report_df.filter(col("refused") | (col("lines_left_out") > 0))
    )
    rejected_file_count, dropped_line_count = (
        rejects_table.read().agg(count_if("refused"), F.sum("lines_left_out")).first()
    )
    if rejected_file_count or dropped_line_count:
        log.error(
            "Refused %d uploads for their header and left out %d lines; see %s",
            rejected_file_count,
            dropped_line_count,
            rejects_table.path,
        )
    return valid_df


def load_with_quarantine(
    lines_df: DataFrame, target: Table, quarantine_table: Table
) -> None:
    """Clean and append valid CSV lines to `target`, and write the rest to `quarantine_table` with a reason.

    The load is idempotent: each table skips files it already contains, so a rerun appends only what
    is missing, even after a failure between the two writes.
    """
    reason = coalesce(
        DEFECT,
        when(is_unreadable(RAW_TIMESTAMP), "bad_stamp")
        .when(greatest(*[isnull(name) for name in RAW_SCHEMA.names]), "null_value")
        .when(has_invalid_price(), "price_range")
        .when(has_unknown_shop(), "unknown_shop"),
    )
    with scratch_folder(lines_df.sparkSession, "judged") as scratch_dir:
        validated_df = materialize(
            bind_raw_columns(parse_csv_records(lines_df)).withColumn("reason", reason),
            scratch_dir,
        )
        _append_new_files(
            target,
            clean_prices(
                validated_df.filter(isnull("reason")),
                strict=False,
                keep=[FILE, LINE_NO],
            ),
        )
        _append_new_files(
            quarantine_table,
            validated_df.filter(isnotnull("reason")).select(
                FILE, LINE_NO, LINE, "reason"
            ),
        )


def _append_new_files(table: Table, df: DataFrame) -> None:
    if table.exists():
        df = join_lookup(
            df, table.read().select(FILE).distinct(), [FILE], "left_anti"
        ).select(*df.columns)
    table.append(df)
