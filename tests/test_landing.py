from __future__ import annotations

import pytest

from pricetide.plans.landing import inspection, readers
from pricetide.session import settings
from pricetide.sources.dataset import read_table
from pricetide.sources.landing import read_lines
from pricetide.sources.replay import write_uploads
from pricetide.storage.table import Table
from tests.support import HEADER, assert_rows, failing_publish, rows, write_file

VALID_LINE = "Soap,5,2025-03-01 3:03:30,ecommerce_01"
BAD_PRICE_LINE = "Soap,five,2025-03-01 3:03:30,ecommerce_01"


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing zone+1"
    write_file(
        root / "day=1" / "good file.csv", HEADER, VALID_LINE, "", VALID_LINE, end="\r\n"
    )
    write_file(root / "bad.csv", HEADER, VALID_LINE, BAD_PRICE_LINE, "cut,off")
    write_file(root / "renamed.csv", "title,price,when,shop", VALID_LINE)
    write_file(root / "notes.txt", "notes", "nothing to load")
    return root


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line\r{number}" for number in range(1, 501)]
    write_file(tmp_path / "a" / "long.csv", *lines)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows(
            read_lines(spark, str(tmp_path)),
            [("a/long.csv", *line) for line in enumerate(lines, start=1)],
        )


def test_uploads_written_in_parts_round_trip(spark, awkward_data, tmp_path):
    lines_df = read_table(spark, awkward_data, "landing_lines")
    write_uploads(lines_df, str(tmp_path), lines_per_part=6)
    assert_rows(
        read_lines(spark, str(tmp_path)).filter("line_text != ''"),
        rows(lines_df.filter("line_text != ''")),
    )


def test_strict_scan_reports_rejected_files_even_if_invalid_column_is_pruned(
    spark, landing, tmp_path
):
    rejected_files = Table(spark, str(tmp_path / "refusals"))
    accepted_df = readers.scan_csv_strict(
        read_lines(spark, str(landing)), rejected_files
    ).select("file_path")
    assert_rows(
        accepted_df,
        [("day=1/good file.csv",), ("day=1/good file.csv",), ("renamed.csv",)],
    )
    assert_rows(rejected_files.read(), [("bad.csv", 2, 3, "bad_price")])


def test_union_by_header_reports_dropped_rows(spark, landing, tmp_path):
    dropped_report = Table(spark, str(tmp_path / "losses"))
    assert (
        readers.union_by_header(read_lines(spark, str(landing)), dropped_report).count()
        == 3
    )
    assert_rows(
        dropped_report.read(), [("bad.csv", False, 2), ("renamed.csv", True, 1)]
    )


def test_quarantine_load_writes_no_duplicates_after_failure_or_rerun(
    spark, landing, tmp_path
):
    target, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("loaded", "quarantine")
    )
    with failing_publish("quarantine"):
        readers.load_with_quarantine(
            read_lines(spark, str(landing)), target, quarantine
        )
    write_file(landing / "later.csv", HEADER, VALID_LINE)
    for _ in range(2):
        readers.load_with_quarantine(
            read_lines(spark, str(landing)), target, quarantine
        )
    assert target.read().count() == 5
    assert_rows(
        quarantine.read(),
        [
            ("bad.csv", 3, BAD_PRICE_LINE, "bad_price"),
            ("bad.csv", 4, "cut,off", "malformed"),
        ],
    )


def test_audit_is_independent_of_chunk_size(spark, awkward_data):
    lines_df = read_table(spark, awkward_data, "landing_lines")
    audit_df = inspection.audit_files(lines_df, lines_per_chunk=2)
    assert_rows(audit_df, rows(inspection.audit_files(lines_df)))
    duplicate_of = dict(rows(audit_df.select("file_path", "copy_of")))
    assert (duplicate_of["resent_with_gaps.csv"], duplicate_of["shuffled.csv"]) == (
        "original.csv",
        None,
    )
