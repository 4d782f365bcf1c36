"""Load, validate, export and analyse crawled web-shop prices. Exits with 1 if a job or a check fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from pricetide.operators.relational import filter_batches
from pricetide.plans.exports import batches
from pricetide.plans.lake.history import delta_to_csv, compute_row_changes
from pricetide.plans.landing import inspection, readers
from pricetide.plans.loading import daily, merges, routine
from pricetide.plans.loading.catch_up import catch_up
from pricetide.plans.loading.drops import read_drops
from pricetide.plans.quality import price_table
from pricetide.plans.quality.stamp_repair import QUARANTINED, TimestampRepairJob
from pricetide.reports import discover_queries
from pricetide.schemas import FEED_SCHEMA, FILE_NAME, KEY, LISTING_KEY, RAW_TIMESTAMP
from pricetide.session import build_session
from pricetide.sources import landing
from pricetide.sources.csv_files import (
    read_csv_typed,
    read_daily_partition,
    list_partition_dates,
)
from pricetide.sources.lake import VERSION, Lake, UnreadableLakeError
from pricetide.storage import files
from pricetide.storage.table import Table
from pricetide.storage.workspace import clean_up
from pricetide.streaming import ingest, listings, monitors
from pricetide.streaming.sources import read_feed_stream

log = logging.getLogger(__name__)

FEED_STREAMS = {
    "prices": ingest.PriceUpsert,
    "dedup": ingest.Deduplication,
    "quality": monitors.QualityWindows,
    "alerts": listings.PriceDropAlerts,
    "undercuts": listings.Undercuts,
    "spells": listings.ListingSpells,
}

_PATH_ARG_HELP = {
    "drops": "folder that holds ingest_date=YYYY-MM-DD/*.csv",
    "table": "folder of the price table",
    "uploads": "landing folder of hand-made uploads",
    "lake": "folder of a Delta-format table",
    "data": "folder of an archived dataset",
    "out": "folder for the output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A caller that passes `spark` is responsible for cleanup."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricetide").setLevel(logging.INFO)
    session = spark or build_session(args.master)
    try:
        return 0 if args.run(session, args) else 1
    except (FileExistsError, FileNotFoundError, UnreadableLakeError) as exc:
        log.error("%s", exc)
        return 1
    finally:
        if spark is None:
            clean_up(session)


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Load one daily partition into the price table."""
    job = routine.load_and_check if args.check else daily.price_load
    report = job(
        spark,
        args.drops,
        Table(spark, args.table),
        args.date,
        full_refresh=args.full_refresh,
        latest_by=LISTING_KEY if args.keep_every_shop else [KEY],
        dedup=args.dedup,
        split_files=args.split_files,
    )
    return report.succeeded


def _catch_up(spark: SparkSession, args: Namespace) -> bool:
    """Load all pending daily partitions in date order."""
    return not catch_up(
        spark,
        args.drops,
        Table(spark, args.table),
        args.days_per_commit,
        args.split_files,
    )


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Merge all daily partitions into the price table, including late-arriving rows."""
    merges.backfill(
        read_csv_typed(spark, args.drops, FEED_SCHEMA), Table(spark, args.table)
    )
    return True


def _load_per_shop(spark: SparkSession, args: Namespace) -> bool:
    """Load one day with a high-water mark per shop, writing invalid rows to the output folder."""
    ingest_date = args.date or datetime.now(timezone.utc).date()
    daily_df = read_daily_partition(spark, args.drops, ingest_date=ingest_date)
    merges.load_per_shop(
        daily_df, Table(spark, args.table), Table(spark, args.out), ingest_date
    )
    return True


def _force_batch(spark: SparkSession, args: Namespace) -> bool:
    """Merge one crawl batch regardless of its timestamp, writing rejected rows to the output folder."""
    batch_df = filter_batches(
        read_csv_typed(spark, args.drops, FEED_SCHEMA), RAW_TIMESTAMP, args.stamp
    )
    return (
        merges.force_batch(batch_df, Table(spark, args.table), Table(spark, args.out))
        == 0
    )


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the eight data quality checks on the price table."""
    report = price_table.validate(Table(spark, args.table).read())
    for name, failures in sorted(report.failures.items()):
        print(f"{'FAIL' if failures else 'pass'}  {name}: {failures}")
    return report.passed


def _repair_table(spark: SparkSession, args: Namespace) -> bool:
    """Rewrite the price table so that it passes its checks, writing removed rows to the output folder."""
    price_table.repair(Table(spark, args.table), Table(spark, args.out))
    return True


def _repair_timestamps(spark: SparkSession, args: Namespace) -> bool:
    """Copy daily partitions to <out>/drops, restoring invalid timestamps from file names or quarantining the rows."""
    job = TimestampRepairJob(spark, args.out)
    if files.qualify_path(spark, job.drops.path) == files.qualify_path(
        spark, args.drops
    ):
        raise FileExistsError(
            f"The repaired drops would replace the originals in {args.drops}"
        )
    days = [
        day
        for day in list_partition_dates(spark, args.drops)
        if args.date in (None, day)
    ]
    if not days:
        raise FileNotFoundError(f"There is no drop to repair in {args.drops}")
    outcome_counts = job.run(
        read_drops(spark, args.drops, days).select("*", f"_metadata.{FILE_NAME}"), days
    )
    print(
        *(f"{outcome}: {count}" for outcome, count in outcome_counts.items()), sep="\n"
    )
    return not outcome_counts[QUARANTINED]


def _hash_and_split(spark: SparkSession, args: Namespace) -> bool:
    """Union CSV files, add a hash of the raw name, and write one output per batch."""
    print(
        *batches.hash_and_split(spark, args.paths, args.out, args.stamp).folders(),
        sep="\n",
    )
    return True


def _dedup_and_split(spark: SparkSession, args: Namespace) -> bool:
    """Union CSV files, deduplicate observations, and write one output per batch."""
    print(
        *batches.dedup_and_split(spark, args.paths, args.out, args.stamp).folders(),
        sep="\n",
    )
    return True


def _export_lake(spark: SparkSession, args: Namespace) -> bool:
    """Export a snapshot of a Delta-format table as CSV."""
    print(*delta_to_csv(spark, args.lake, args.out, args.version).folders(), sep="\n")
    return True


def _export_lake_changes(spark: SparkSession, args: Namespace) -> bool:
    """Export the rows inserted and deleted by each version of a Delta-format table."""
    Table(spark, args.out, partition_by=VERSION).replace(
        compute_row_changes(Lake.from_folder(spark, args.lake))
    )
    return True


def _audit_uploads(spark: SparkSession, args: Namespace) -> bool:
    """Inspect every upload without loading it."""
    Table(spark, args.out).replace(
        inspection.audit_files(landing.read_lines(spark, args.uploads))
    )
    return _check_all_uploads_read(spark, args.uploads, args.out)


def _load_uploads(spark: SparkSession, args: Namespace) -> bool:
    """Clean and load the valid lines of new uploads, and quarantine the rest."""
    loaded = Table(spark, f"{args.out}/loaded")
    quarantine = Table(spark, f"{args.out}/quarantine")
    readers.load_with_quarantine(
        landing.read_lines(spark, args.uploads), loaded, quarantine
    )
    return _check_all_uploads_read(spark, args.uploads, args.out)


def _check_all_uploads_read(
    spark: SparkSession, uploads_dir: str, output_dir: str
) -> bool:
    skipped_table = Table(spark, f"{output_dir}/unread")
    skipped_table.replace(landing.find_skipped_uploads(spark, uploads_dir))
    if count := skipped_table.read().count():
        log.error(
            "%d uploads are empty or have hidden names, and were not read; see %s",
            count,
            skipped_table.path,
        )
    return not count


def _run_stream(spark: SparkSession, args: Namespace) -> bool:
    """Start or resume a streaming job on a folder of daily partitions or, for `uploads`, a landing folder."""
    is_complete = args.job != "uploads" or _check_all_uploads_read(
        spark, args.watch, args.out
    )
    if args.job == "uploads":
        job = ingest.LandingIngest(spark, args.out, args.watch)
        stream = landing.stream_text(spark, args.watch)
    else:
        job = FEED_STREAMS[args.job](spark, args.out)
        stream = read_feed_stream(spark, args.watch)
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.drain(stream)
    return is_complete


def _run_report(spark: SparkSession, args: Namespace) -> bool:
    """Run a query on an archived dataset, and show its first rows or write the full result as Parquet."""
    result = discover_queries()[args.query](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricetide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[4]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    load_cmd = add_command("load", _load, "drops", "table")
    load_cmd.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the table from this day alone",
    )
    load_cmd.add_argument(
        "--dedup",
        action="store_true",
        help="keep one row per listing when building the table",
    )
    load_cmd.add_argument(
        "--keep-every-shop",
        action="store_true",
        help="update all shops' prices of a product",
    )
    load_cmd.add_argument(
        "--check", action="store_true", help="validate the table afterwards"
    )
    catch_up_cmd = add_command("catch-up", _catch_up, "drops", "table")
    catch_up_cmd.add_argument(
        "--days-per-commit",
        type=int,
        default=31,
        help="how many days to publish at once",
    )
    for cmd in (load_cmd, catch_up_cmd):
        cmd.add_argument(
            "--split-files",
            action="store_true",
            help="for huge files without breaks in titles",
        )
    add_command("backfill", _backfill, "drops", "table")
    per_shop_cmd = add_command("load-per-shop", _load_per_shop, "drops", "table", "out")
    for cmd in (load_cmd, per_shop_cmd):
        cmd.add_argument(
            "--date",
            type=date.fromisoformat,
            help="the day to load; today in UTC by default",
        )
    force_cmd = add_command("force-batch", _force_batch, "drops", "table", "out")
    force_cmd.add_argument("--stamp", required=True, help="exact stamp of the crawl")
    add_command("check", _check, "table")
    add_command("repair", _repair_table, "table", "out")
    repair_timestamps_cmd = add_command(
        "repair-stamps", _repair_timestamps, "drops", "out"
    )
    repair_timestamps_cmd.add_argument(
        "--date", type=date.fromisoformat, help="the day to repair; all by default"
    )
    for name, handler in (
        ("hash-split", _hash_and_split),
        ("dedup-split", _dedup_and_split),
    ):
        split_cmd = add_command(name, handler, "out")
        split_cmd.add_argument(
            "paths", nargs="+", help="CSV files, folders of them, or earlier exports"
        )
        split_cmd.add_argument(
            "--stamp",
            action="append",
            help="exact stamp of a batch to write; all by default",
        )
    add_command("export-lake", _export_lake, "lake", "out").add_argument(
        "--version", type=int, help="latest by default"
    )
    add_command("lake-changes", _export_lake_changes, "lake", "out")
    add_command("audit-uploads", _audit_uploads, "uploads", "out")
    add_command("load-uploads", _load_uploads, "uploads", "out")

    stream_cmd = add_command("stream", _run_stream, "out")
    stream_cmd.add_argument("job", choices=["uploads", *FEED_STREAMS])
    stream_cmd.add_argument(
        "--watch", required=True, help="the folder in which files arrive"
    )
    stream_cmd.add_argument(
        "--every",
        help="keep running with this interval, such as '5 minutes'; else stop when done",
    )

    queries = discover_queries()
    report_cmd = add_command("report", _run_report, "data")
    report_cmd.add_argument("query", choices=queries, metavar="query")
    report_cmd.add_argument("--out", help="a new folder for the result")
    report_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    report_cmd.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(query)}" for name, query in queries.items()
    )
    return parser
