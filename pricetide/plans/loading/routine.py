"""Orchestration for the daily load: run it with data quality checks, or replay it from a run log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from pricetide.plans.loading.daily import LoadReport, price_load
from pricetide.plans.quality.price_table import CheckReport, validate
from pricetide.schemas import INGEST_DATE, EVENT_TIME
from pricetide.session import create_small_df
from pricetide.storage.table import Table

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_RUN_REPORT_SCHEMA = (
    "run_id bigint, load_date date, status string, rows_read bigint, rows_loaded bigint, "
    "table_rows bigint, high_water_mark timestamp"
)


@dataclass(frozen=True)
class CheckedLoadReport:
    """A load report with pre-load and post-load check results. Each is None if the table did not exist yet."""

    load: LoadReport
    before: CheckReport | None
    after: CheckReport | None

    @property
    def succeeded(self) -> bool:
        return self.load.succeeded and self.after.passed


def load_and_check(
    spark: SparkSession,
    root: str,
    target: Table,
    ingest_date: date | None = None,
    **load_options,
) -> CheckedLoadReport:
    """Load one day and validate the resulting table. Failed checks fail the run but do not roll back the load."""
    pre_load_checks = CheckReport.of(target.read()) if target.exists() else None
    report = price_load(spark, root, target, ingest_date, **load_options)
    return CheckedLoadReport(
        report, pre_load_checks, validate(target.read()) if target.exists() else None
    )


def replay_runs(runs_df: DataFrame, root: str, target: Table) -> DataFrame:
    """Replay logged load runs in start time order and report the table's state after each.

    `runs_df` has one row per run: `run_id`, `run_started_at`, `ingest_date` and `full_refresh`.
    """
    spark = runs_df.sparkSession
    runs = runs_df.select(
        unix_micros("run_started_at"), "run_id", INGEST_DATE, "full_refresh"
    ).collect()
    table_stats = _get_row_count_and_watermark(target)
    results = []
    for start_micros, run_id, ingest_date, full_refresh in sorted(
        runs, key=lambda run: run[:2]
    ):
        report = price_load(
            spark,
            root,
            target,
            ingest_date,
            full_refresh=full_refresh,
            run_started_at=_time(start_micros),
        )
        if report.rows_loaded or full_refresh:
            table_stats = _get_row_count_and_watermark(target)
        results.append(
            (
                run_id,
                report.load_date,
                report.status,
                report.rows_read,
                report.rows_loaded,
                *table_stats,
            )
        )
    return create_small_df(spark, results, _RUN_REPORT_SCHEMA)


def _get_row_count_and_watermark(table: Table) -> tuple[int, datetime | None]:
    if not table.exists():
        return 0, None
    row_count, watermark_micros = (
        table.read().agg(count("*"), unix_micros(F.max(EVENT_TIME))).first()
    )
    return row_count, None if watermark_micros is None else _time(watermark_micros)


def _time(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)
