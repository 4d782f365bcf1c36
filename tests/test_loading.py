from __future__ import annotations

from datetime import date, timedelta, timezone

import pytest

from pricetide.plans.loading import merges
from pricetide.plans.loading.catch_up import catch_up
from pricetide.plans.loading.daily import (
    EXTERNAL_TABLE,
    price_load,
    run_incremental_load,
    run_initial_load,
)
from pricetide.plans.loading.routine import load_and_check
from pricetide.plans.quality.price_table import repair, validate
from pricetide.schemas import CLEAN_SCHEMA, KEY, LISTING_KEY, NAME, PRICE, RAW_SCHEMA
from pricetide.session import settings, create_small_df
from pricetide.sources.csv_files import read_daily_partition
from pricetide.sources.dataset import read_stored_prices, create_working_copy
from pricetide.storage.table import Table
from tests.support import assert_rows, failing_publish, rows, utc, write_drop

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))

EXPECTED_AFTER_TWO_DAYS = [
    ("aqua gel (50ml)", 90.0, "ecommerce_01", utc("2025-03-02 10:00:00")),
    ("aqua gel 50ml", 110.0, "ecommerce_02", utc("2025-03-01 03:03:30")),
    ("mint soap", 20.0, "ecommerce_02", utc("2025-03-02 03:03:30")),
    ("zinc tabs", 60.0, "ecommerce_01", utc("2025-03-02 03:03:30")),
    ("zinc tabs", 60.0, "ecommerce_01", utc("2025-03-02 03:03:30")),
]


@pytest.fixture
def drops(tmp_path):
    root = tmp_path / "drops"
    write_drop(
        root,
        "2025-03-01",
        "Aqua Gel 50ML,100.0,2025-03-01 3:03:30,ecommerce_01",
        "Aqua Gel 50ml,110.0,2025-03-01 3:03:30,ecommerce_02",
        "Zinc Tabs,50.0,2025-03-01 3:03:30,ecommerce_01",
        "ZINC TABS!,55.0,2025-03-01 3:03:30,ecommerce_01",
    )
    write_drop(
        root,
        "2025-03-02",
        "Aqua Gel (50ml),90.0,2025-03-02 10:00:00,ecommerce_01",
        "Aqua Gel 50ml,95.0,2025-03-02 9:00:00,ecommerce_01",
        "Aqua Gel 50ml,105.0,2025-03-02 3:03:30,ecommerce_02",
        "Zinc Tabs,60.0,2025-03-02 3:03:30,ecommerce_01",
        "Mint Soap,20.0,2025-03-02 3:03:30,ecommerce_02",
        "Edge Balm,30.0,2025-03-01 3:03:30,ecommerce_01",
        "Late Balm,40.0,2025-02-28 3:03:30,ecommerce_01",
        "Blank Balm,45.0,,ecommerce_01",
    )
    return root


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "prices"))


@pytest.fixture
def loaded(spark, drops, table) -> Table:
    price_load(spark, str(drops), table, FIRST)
    return table


def test_full_load_then_incremental_load(spark, drops, table):
    first, second = (
        run_incremental_load(spark, str(drops), table, day) for day in (FIRST, SECOND)
    )
    assert (first.status, first.rows_read, first.rows_loaded) == ("full", 4, 4)
    assert (second.status, second.rows_read, second.rows_loaded) == (
        "incremental",
        8,
        3,
    )
    assert spark.table("prices").schema == CLEAN_SCHEMA
    assert_rows(spark.table("prices").drop(KEY), EXPECTED_AFTER_TWO_DAYS)

    assert [
        price_load(spark, str(drops), table, day).rows_loaded for day in (SECOND, FIRST)
    ] == [0, 0]
    assert_rows(table.read().drop(KEY), EXPECTED_AFTER_TWO_DAYS)


def test_load_date_defaults_to_utc_run_start_date(spark, drops, table):
    started_at = utc("2025-03-01 23:30").astimezone(timezone(timedelta(hours=7)))
    assert (
        price_load(spark, str(drops), table, run_started_at=started_at).load_date
        == FIRST
    )
    assert (
        "2025-03-01T23:30:00+00:00"
        in spark.catalog.getTable(EXTERNAL_TABLE).description
    )


def test_dedup_options_keep_one_row_per_product_and_shop(spark, drops, table):
    assert (
        run_initial_load(spark, str(drops), table, FIRST, dedup=True).rows_loaded == 3
    )
    run_incremental_load(spark, str(drops), table, SECOND, latest_by=LISTING_KEY)
    assert_rows(table.read().select(PRICE), [(90.0,), (105.0,), (20.0,), (60.0,)])


def test_empty_table_loads_no_rows_until_full_refresh(spark, drops, table, caplog):
    table.replace(create_small_df(spark, [], CLEAN_SCHEMA))
    assert price_load(spark, str(drops), table, FIRST).rows_loaded == 0
    assert "full refresh" in caplog.text
    assert (
        price_load(spark, str(drops), table, FIRST, full_refresh=True).rows_loaded == 4
    )


@pytest.mark.parametrize("full_refresh", [False, True])
@pytest.mark.parametrize(
    ("line", "status"),
    [
        (None, "missing"),
        ("Soap,1,pending,ecommerce_01", "refused"),
        ("Soap,cheap,2020-01-01 0:00:00,ecommerce_01", "refused"),
        ("Soap,1,2025-03-03 3:03:30", "refused"),
        ("Soap,1,2025-03-03 3:03:30,ecommerce_01,THB", "refused"),
    ],
)
def test_bad_partition_is_reported_and_leaves_table_unchanged(
    spark, drops, loaded, caplog, line, status, full_refresh
):
    if line:
        write_drop(drops, "2025-03-03", "Balm,1,2025-03-03 3:03:30,ecommerce_01", line)
    before = loaded.current()
    report = price_load(spark, str(drops), loaded, THIRD, full_refresh=full_refresh)
    assert (report.status, report.succeeded) == (status, False)
    assert report.reason in caplog.text
    assert loaded.current() == before


def test_split_files_load_same_rows_and_detect_missing_fields(spark, drops, table):
    write_drop(
        drops,
        "2025-03-03",
        "Balm,1,2025-03-03 3:03:30,ecommerce_01",
        "Soap,1,2025-03-03 3:03:30",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        skipped = catch_up(spark, str(drops), table, split_files=True)
        assert spark.table(EXTERNAL_TABLE).rdd.getNumPartitions() > 1
    assert [report.load_date for report in skipped] == [THIRD]
    assert_rows(table.read().drop(KEY), EXPECTED_AFTER_TWO_DAYS)


def test_interrupted_load_is_logged_and_can_be_retried(spark, drops, loaded, caplog):
    with failing_publish("prices"):
        price_load(spark, str(drops), loaded, SECOND)
    assert "stopped" in caplog.text and loaded.read().count() == 4
    price_load(spark, str(drops), loaded, SECOND)
    assert_rows(loaded.read().drop(KEY), EXPECTED_AFTER_TWO_DAYS)


def test_failed_checks_fail_the_run_without_rolling_back_the_load(spark, drops, loaded):
    report = load_and_check(spark, str(drops), loaded, SECOND)
    assert report.load.succeeded and not report.succeeded
    assert report.after.failed == {"unique_key_shop": 1}
    assert_rows(loaded.read().drop(KEY), EXPECTED_AFTER_TWO_DAYS)


def test_catch_up_matches_daily_loads_even_when_interrupted(
    spark, drops, table, tmp_path
):
    write_drop(drops, "2025-02-28", "Soap,1,junk,ecommerce_01")
    write_drop(
        drops,
        "2025-03-03",
        ",1,2025-03-03 1:00:00,ecommerce_01",
        "Soap,2,2025-03-04 2:00:00,",
    )
    write_drop(
        drops,
        "2025-03-04",
        ",3,2025-03-04 3:00:00,ecommerce_01",
        "Mint Soap,4,2025-03-04 1:00:00,ecommerce_02",
    )
    write_drop(drops, "2025-03-05", "Zinc Tabs,free,2025-03-09 1:00:00,ecommerce_01")
    write_drop(
        drops,
        "2025-03-06",
        "Zinc Tabs,5,2025-03-06 1:00:00,ecommerce_01",
        "Soap,6,2025-03-06 1:00:00,",
    )
    daily_table, catch_up_table = (
        Table(spark, str(tmp_path / name)) for name in ("day_by_day", "at_once")
    )
    for offset in range(-1, 6):
        price_load(spark, str(drops), daily_table, FIRST + timedelta(days=offset))

    skipped = catch_up(spark, str(drops), catch_up_table)
    assert [report.load_date for report in skipped] == [
        date(2025, 2, 28),
        date(2025, 3, 5),
    ]
    assert_rows(catch_up_table.read(), rows(daily_table.read()))

    with failing_publish("prices", after=2):
        catch_up(spark, str(drops), table, days_per_commit=2)
    assert table.current().notes == {
        "loaded_through": "2025-03-03",
        "catalog_name": "prices",
    }
    catch_up(spark, str(drops), table, days_per_commit=1)
    assert_rows(table.read(), rows(daily_table.read()))


def test_force_batch_rejects_multiple_source_rows_matching_one_listing(
    spark, drops, loaded, tmp_path
):
    rejects = Table(spark, str(tmp_path / "rejects"))
    assert (
        merges.force_batch(
            read_daily_partition(spark, str(drops), RAW_SCHEMA, SECOND), loaded, rejects
        )
        == 2
    )
    assert_rows(rejects.read().select(PRICE), [(90.0,), (95.0,)])
    assert sorted(price for (price,) in rows(loaded.read().select(PRICE))) == [
        20,
        30,
        40,
        45,
        60,
        60,
        100,
        105,
    ]


def test_load_per_shop_quarantines_invalid_rows_and_is_idempotent(
    spark, drops, loaded, tmp_path
):
    batch_df = read_daily_partition(spark, str(drops), RAW_SCHEMA, SECOND)
    quarantine = Table(spark, str(tmp_path / "aside"))
    assert [
        merges.load_per_shop(batch_df, loaded, quarantine, SECOND) for _ in range(2)
    ] == [4, 0]
    assert_rows(
        quarantine.read().select(NAME, "reason"), [("Blank Balm", "null_stamp")]
    )


def test_quarantined_and_rejected_rows_from_other_days_are_preserved(
    spark, loaded, tmp_path
):
    quarantine = Table(spark, str(tmp_path / "aside"))
    rejects = Table(spark, str(tmp_path / "rejects"))
    for day in (SECOND, THIRD, SECOND):
        merges.load_per_shop(
            create_small_df(spark, [(f"{day}", 1.0, None, "s")], RAW_SCHEMA),
            loaded,
            quarantine,
            day,
        )
        duplicates = [
            ("Zinc Tabs", float(day.day), f"{day} 1:00:00", "ecommerce_01")
        ] * 2
        assert (
            merges.force_batch(
                create_small_df(spark, duplicates, RAW_SCHEMA), loaded, rejects
            )
            == 2
        )
    assert_rows(quarantine.read().select(NAME), [("2025-03-02",), ("2025-03-03",)])
    assert_rows(rejects.read().select(PRICE), [(2.0,), (2.0,), (3.0,), (3.0,)])


def test_catalog_table_reflects_every_write_across_sessions(
    spark, drops, loaded, tmp_path
):
    other_session = spark.newSession()
    batch_df = read_daily_partition(spark, str(drops), RAW_SCHEMA, SECOND)
    writes = [
        lambda: None,
        lambda: repair(loaded, Table(spark, str(tmp_path / "removed"))),
        lambda: merges.backfill(batch_df, loaded),
        lambda: merges.force_batch(
            batch_df, loaded, Table(spark, str(tmp_path / "rejects"))
        ),
        lambda: Table(spark, loaded.path).append(loaded.read()),
        lambda: loaded.replace(loaded.read().limit(0)),
    ]
    for write in writes:
        write()
        for session in (spark, other_session):
            assert_rows(session.sql("SELECT * FROM prices"), rows(loaded.read()))


def test_repair_loses_no_rows_recovers_from_failure_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    table = create_working_copy(spark, awkward_data)
    removed = Table(spark, str(tmp_path / "removed"))
    with failing_publish(table.name):
        repair(table, removed)
    assert not validate(table.read()).passed
    for _ in range(2):
        repair(table, removed)
        assert validate(table.read()).passed
        assert_rows(
            table.read().union(removed.read().drop("reason")),
            rows(read_stored_prices(spark, awkward_data)),
        )
    reasons_df = removed.read().select("reason").distinct()
    assert_rows(
        reasons_df,
        [("duplicate",), ("null_value",), ("price_range",), ("unknown_shop",)],
    )
