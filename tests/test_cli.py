from __future__ import annotations

import os
import shlex

import pytest

from pricetide.cli import main
from pricetide.sources.lake import Lake
from pricetide.sources.replay import write_lake
from pricetide.storage.table import Table
from tests.support import assert_rows, write_drop


@pytest.fixture
def run(spark, tmp_path):
    """Write two daily CSV drops and return a CLI runner that expands `@name` to the relative path of `tmp_path / name`."""
    write_drop(
        tmp_path / "drops",
        "2025-03-01",
        *["Soap,5,2025-03-01 3:03:30,ecommerce_01"] * 2,
    )
    second_day_lines = [
        "Soap,6,2025-03-02 3:03:30,ecommerce_01",
        "Late,7,2025-01-01 0:0:0,ecommerce_02",
    ]
    write_drop(tmp_path / "drops", "2025-03-02", *second_day_lines)
    return lambda command: main(
        [
            arg.replace("@", f"{os.path.relpath(tmp_path)}/")
            for arg in shlex.split(command)
        ],
        spark,
    )


def test_price_table_lifecycle(spark, run, tmp_path, capsys):
    assert run("check --table @prices") == 1
    assert run("load --drops @drops --table @prices --date 2020-01-01") == 1
    assert run("load --drops @drops --table @prices --date 2025-03-01 --check") == 1
    assert run("check --table @prices") == 1
    assert "FAIL  unique_key_shop: 1" in capsys.readouterr().out
    assert run("repair --table @prices --out @removed") == 0
    assert run("catch-up --drops @drops --table @prices") == 0
    assert run("backfill --drops @drops --table @prices") == 0
    assert run("check --table @prices") == 0
    prices_df = Table(spark, str(tmp_path / "prices")).read()
    assert_rows(
        prices_df.select("product_name", "sale_price"), [("soap", 6.0), ("late", 7.0)]
    )


def test_alternative_merge_commands(spark, run, tmp_path):
    path_args = "--drops @drops --table @prices"
    assert run(f"load {path_args} --date 2025-03-01 --dedup") == 0
    assert (
        run(f"force-batch {path_args} --out @rejects --stamp '2025-03-01 3:03:30'") == 1
    )
    assert run(f"load-per-shop {path_args} --out @aside --date 2025-03-02") == 0
    assert_rows(
        Table(spark, str(tmp_path / "prices")).read().select("sale_price"),
        [(6.0,), (7.0,)],
    )


@pytest.mark.parametrize("command", ["hash-split", "dedup-split"])
def test_export_commands_print_partition_paths(run, capsys, command):
    assert run(f"{command} @drops --out @export") == 0
    batch_labels = [line.rsplit("=")[-1] for line in capsys.readouterr().out.split()]
    assert batch_labels == ["20250101T000000", "20250301T030330", "20250302T030330"]


def test_lake_export(spark, run, awkward_data, tmp_path):
    write_lake(Lake.from_dataset(spark, awkward_data), str(tmp_path / "lake"))
    assert run("export-lake --lake @lake --out @export --version 1") == 0
    assert run("lake-changes --lake @lake --out @changes") == 0
    assert run("export-lake --lake @drops --out @export") == 1


@pytest.mark.parametrize(
    ("line", "table", "size"),
    [
        ("audit-uploads --uploads @drops --out @out", "out", 2),
        ("load-uploads --uploads @drops --out @out", "out/loaded", 4),
        ("stream uploads --watch @drops --out @out", "out/observations", 4),
        ("stream dedup --watch @drops --out @out", "out/first_sightings", 3),
    ],
)
def test_commands_populate_output_table(spark, run, tmp_path, line, table, size):
    assert run(line) == 0
    assert Table(spark, str(tmp_path / table)).read().count() == size


def test_report_command_writes_parquet(spark, run, awkward_data, tmp_path):
    assert run(f"report price_table_checks --data {awkward_data} --out @report") == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 8


@pytest.mark.parametrize(
    "command",
    ["audit-uploads --uploads", "load-uploads --uploads", "stream uploads --watch"],
)
def test_reports_hidden_and_empty_files_skipped_by_spark(spark, run, tmp_path, command):
    write_drop(tmp_path / "drops", "2025-03-01", "Soap,5,,", name="_june.csv")
    write_drop(tmp_path / "drops" / ".old", "2025-03-01", "Soap,5,,", name="a b.csv")
    write_drop(tmp_path / "drops", "2025-03-01", "Soap,5,,", name="read + loaded.csv")
    (tmp_path / "drops" / "nothing.csv").touch()
    assert run(f"{command} @drops --out @out") == 1
    hidden_files = [
        ("ingest_date=2025-03-01/_june.csv", "hidden"),
        (".old/ingest_date=2025-03-01/a b.csv", "hidden"),
    ]
    assert_rows(
        Table(spark, str(tmp_path / "out" / "unread")).read(),
        [*hidden_files, ("nothing.csv", "empty")],
    )
