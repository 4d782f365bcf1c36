"""Tests for timestamp repair. The invalid timestamps and file names are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, length, lit, sha2, struct, to_json, unhex

from pricetide.cli import main
from pricetide.plans.loading import daily
from pricetide.plans.quality.stamp_repair import TimestampRepairJob, repair_timestamps
from pricetide.schemas import FILE_NAME, NAME, RAW_SCHEMA, RAW_TIMESTAMP
from pricetide.session import create_small_df
from pricetide.sources.dataset import TABLE_SCHEMAS
from pricetide.storage.table import Table
from tests.support import (
    assert_rows,
    failing_publish,
    get_physical_plan,
    rows,
    write_drop,
)

DAY = date(2025, 6, 9)
NEXT_DAY = date(2025, 6, 10)
CRAWL_FILE_NAME = "crawl_20250609T030330.csv"

# (input timestamp, file name, expected fault, expected outcome, expected timestamp)
TIMESTAMP_REPAIR_CASES = [
    ("2025-6-9 23:59:59 ", CRAWL_FILE_NAME, None, "kept", "2025-6-9 23:59:59 "),
    ("2025-05-01 3:03:30", "no time.csv", None, "kept", "2025-05-01 3:03:30"),
    (None, CRAWL_FILE_NAME, "missing", "repaired", "2025-06-09 3:03:30"),
    (None, CRAWL_FILE_NAME, "missing", "repaired", "2025-06-09 3:03:30"),
    ("pending", CRAWL_FILE_NAME, "unreadable", "repaired", "2025-06-09 3:03:30"),
    ("", "20250601T000000.csv", "unreadable", "repaired", "2025-06-01 0:00:00"),
    (
        "2025-06-10 0:00:00",
        "a_20250609T235959.csv",
        "future",
        "repaired",
        "2025-06-09 23:59:59",
    ),
    (
        "2025-06-10 0:00:00",
        "a_20250610T000000.csv",
        "future",
        "quarantined",
        "2025-06-10 0:00:00",
    ),
    (None, "a_20250230T030330.csv", "missing", "quarantined", None),
    (None, "a_20250608T240000.csv", "missing", "quarantined", None),
    (None, "a_20250608T235960.csv", "missing", "quarantined", None),
    ("", f"{CRAWL_FILE_NAME}.tmp", "unreadable", "quarantined", ""),
    ("", f"{CRAWL_FILE_NAME}\n", "unreadable", "quarantined", ""),
]


def create_feed_df(spark, *records):
    """Create a price feed DataFrame from (name, timestamp, ingest date, file name) tuples."""
    feed_rows = [
        (name, 5.0, timestamp, "ecommerce_01", day, file_name)
        for name, timestamp, day, file_name in records
    ]
    return create_small_df(spark, feed_rows, TABLE_SCHEMAS["price_feed"])


@pytest.fixture
def repair(spark, tmp_path) -> TimestampRepairJob:
    return TimestampRepairJob(spark, str(tmp_path / "out"))


def test_all_invalid_timestamps_are_repaired_or_quarantined(spark, repair):
    outcome_counts = repair.run(
        create_feed_df(
            spark,
            *(
                ("Soap", timestamp, DAY, file_name)
                for timestamp, file_name, *_ in TIMESTAMP_REPAIR_CASES
            ),
        )
    )
    assert outcome_counts == {"kept": 2, "repaired": 5, "quarantined": 6}
    assert_rows(
        repair.read().select(
            "original_stamp", FILE_NAME, "fault", "outcome", RAW_TIMESTAMP
        ),
        TIMESTAMP_REPAIR_CASES,
    )
    second_pass_df = repair_timestamps(
        repair.drops.read().withColumn(FILE_NAME, lit(""))
    )
    assert_rows(second_pass_df.select("fault"), [(None,)] * 7)


def test_rerun_overwrites_only_its_partition_and_failed_run_changes_nothing(
    spark, repair
):
    repair.run(
        create_feed_df(
            spark,
            *(
                (name, None, day, name)
                for name in (CRAWL_FILE_NAME, "lost")
                for day in (DAY, NEXT_DAY)
            ),
        )
    )
    with failing_publish("journal"):
        repair.run(create_feed_df(spark, ("new", None, DAY, CRAWL_FILE_NAME)))
    assert_rows(repair.drops.read().select(NAME), [(CRAWL_FILE_NAME,)] * 2)
    repair.run(create_feed_df(spark, ("new", None, DAY, CRAWL_FILE_NAME)))
    assert_rows(
        repair.read().select("ingest_date", NAME),
        [(DAY, "new"), (NEXT_DAY, CRAWL_FILE_NAME), (NEXT_DAY, "lost")],
    )


def test_repair_command_makes_rejected_day_loadable(spark, repair, tmp_path):
    drops_dir = tmp_path / "drops"
    table = Table(spark, str(tmp_path / "restored_prices"))
    write_drop(
        drops_dir,
        DAY.isoformat(),
        "Soap,5,pending,ecommerce_01",
        "Gel,6,,ecommerce_02",
        name=CRAWL_FILE_NAME,
    )
    original_files = {
        path: path.read_bytes() for path in drops_dir.rglob("*") if path.is_file()
    }
    assert daily.price_load(spark, str(drops_dir), table, DAY).status == daily.REFUSED

    assert (
        main(
            ["repair-stamps", "--drops", str(drops_dir), "--out", str(tmp_path)], spark
        )
        == 1
    )
    assert (
        main(
            [
                "repair-stamps",
                "--drops",
                str(drops_dir),
                "--out",
                repair.path,
                "--date",
                "2020-01-01",
            ],
            spark,
        )
        == 1
    )
    assert (
        main(["repair-stamps", "--drops", str(drops_dir), "--out", repair.path], spark)
        == 0
    )
    assert daily.price_load(spark, repair.drops.path, table, DAY).rows_loaded == 2
    assert original_files == {
        path: path.read_bytes() for path in drops_dir.rglob("*") if path.is_file()
    }


def test_duplicates_share_journal_entry_and_drops_are_shuffled_once(spark, repair):
    feed_df = create_feed_df(
        spark,
        *[("Soap", None, DAY, CRAWL_FILE_NAME)] * 300,
        ("Soap", None, DAY, f"b{CRAWL_FILE_NAME}"),
        (None, "", DAY, CRAWL_FILE_NAME),
    )
    repair.run(feed_df)
    assert_rows(
        repair.journal.read().select("copies", length("row_digest")),
        [(300, 12), (1, 12), (1, 12)],
    )
    assert_rows(repair.read(), rows(repair_timestamps(feed_df)))
    plan = get_physical_plan(repair.read())
    assert (plan.count("FileScan csv"), plan.count("Exchange")) == (1, 2)


def test_reads_legacy_journal_with_full_digests_and_no_counts(spark, repair):
    feed_df = create_feed_df(
        spark,
        *[("Soap", None, DAY, CRAWL_FILE_NAME)] * 2,
        ("Gel", None, NEXT_DAY, CRAWL_FILE_NAME),
    )
    repair.run(feed_df)
    digest = unhex(sha2(to_json(struct(*RAW_SCHEMA.names)), 256))
    repair.journal.replace(
        repair_timestamps(feed_df)
        .withColumn("row_digest", digest)
        .drop(*RAW_SCHEMA.names)
    )
    assert_rows(repair.read(), rows(repair_timestamps(feed_df)))
    repair.run(feed_df.filter(col(NAME) == "Gel"))
    assert_rows(repair.read(), rows(repair_timestamps(feed_df)))
