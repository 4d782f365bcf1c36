"""Test that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetide.schemas import INGEST_DATE, KEY, SHOP
from pricetide.session import create_small_df
from pricetide.sources.dataset import read_feed
from pricetide.sources.replay import data_files, write_daily_drops
from pricetide.storage.table import Table
from pricetide.streaming import queries
from pricetide.streaming.ingest import PriceUpsert
from pricetide.streaming.job import StreamJob
from pricetide.streaming.listings import ListingSpells, PriceDropAlerts, Undercuts
from pricetide.streaming.monitors import LakeTotals, QualityWindows
from pricetide.streaming.sources import read_feed_stream
from pricetide.streaming.state import MergeOnReadState
from tests.support import (
    assert_matches_definition,
    assert_rows,
    failing_publish,
    get_physical_plan,
    rows,
    utc,
    write_drop,
)

# Maps each job to the table it publishes last. A crash there leaves the micro-batch partially committed.
LAST_WRITTEN_TABLES = {
    queries.stream_landing_ingest: "quarantine",
    queries.stream_price_upsert: "current_prices",
    queries.stream_dedup: "first_sightings",
    queries.stream_quality_windows: "quality_windows",
    queries.stream_price_drop_alerts: "last_known_prices",
    queries.stream_undercuts: "undercuts",
    queries.stream_listing_spells: "spells",
    queries.stream_lake_totals: "batch_totals",
}


@pytest.mark.parametrize("query", LAST_WRITTEN_TABLES, ids=lambda query: query.__name__)
def test_recovers_from_crashes_during_and_after_each_micro_batch(
    spark, awkward_data, query
):
    original_drain = StreamJob.drain

    def drain_with_crashes(job, stream):
        def process_then_crash(batch_df, batch_id):
            type(job).process(job, batch_df, batch_id)
            raise OSError("simulated crash")

        with failing_publish(LAST_WRITTEN_TABLES[query]):
            original_drain(job, stream)
        with mock.patch.object(job, "process", process_then_crash), pytest.raises(
            Exception, match="simulated crash"
        ):
            original_drain(job, stream)
        original_drain(job, stream)

    with mock.patch.object(StreamJob, "drain", drain_with_crashes):
        assert_matches_definition(spark, query, awkward_data, deliveries=2)


@pytest.mark.parametrize(
    "query", [queries.stream_price_drop_alerts, queries.stream_lake_totals]
)
def test_one_day_or_version_per_micro_batch(spark, awkward_data, query):
    assert_matches_definition(spark, query, awkward_data, deliveries=100)


@pytest.mark.parametrize(
    "job_type", [PriceUpsert, QualityWindows, Undercuts, ListingSpells]
)
def test_result_is_independent_of_arrival_order(
    spark, awkward_data, tmp_path, job_type
):
    feed_df = read_feed(spark, awkward_data)
    drops_dir = str(tmp_path / "drops")
    out_of_order_job, single_batch_job = (
        job_type(spark, str(tmp_path / name)) for name in ("shuffled", "at_once")
    )
    in_first_batch = col(INGEST_DATE).isin(
        [date(2025, 6, day) for day in (1, 3, 5, 15, 20, 23)]
    )
    for batch_df in (feed_df.filter(in_first_batch), feed_df.filter(~in_first_batch)):
        write_daily_drops(batch_df, drops_dir)
        out_of_order_job.drain(read_feed_stream(spark, drops_dir))
    single_batch_job.drain(read_feed_stream(spark, drops_dir))
    assert_rows(out_of_order_job.result(), rows(single_batch_job.result()))


def ingest_daily_batch(job, drops_dir, day, *lines):
    write_drop(drops_dir, day, *lines)
    job.drain(read_feed_stream(job.spark, str(drops_dir)))
    return job.result().drop(KEY, SHOP)


def test_late_row_retracts_undercut(spark, tmp_path):
    job = Undercuts(spark, str(tmp_path / "job"))
    drops_dir = tmp_path / "drops"
    offers = [
        "Soap,10,2025-03-01 15:00:00,ecommerce_01",
        "Soap,8,2025-03-02 3:00:00,ecommerce_02",
    ]
    expected_undercut = utc("2025-03-02 03:00"), utc("2025-03-01 15:00"), 8.0, 10.0
    assert_rows(
        ingest_daily_batch(job, drops_dir, "2025-03-02", *offers), [expected_undercut]
    )
    assert_rows(
        ingest_daily_batch(
            job, drops_dir, "2025-03-09", "Soap,8,2025-03-01 15:00:00,ecommerce_01"
        ),
        [],
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = ListingSpells(spark, str(tmp_path / "job"))
    drops_dir = tmp_path / "drops"
    observations = [
        "Soap,,2025-03-01 0:00:00,ecommerce_01",
        "Soap,,2025-03-06 0:00:00,ecommerce_01",
    ]
    assert ingest_daily_batch(job, drops_dir, "2025-03-06", *observations).count() == 2
    merged_df = ingest_daily_batch(
        job, drops_dir, "2025-03-09", "Soap,,2025-03-03 12:00:00,ecommerce_01"
    )
    assert_rows(merged_df, [(utc("2025-03-01"), utc("2025-03-06"), 3)])


def test_late_row_does_not_trigger_or_update_alert(spark, tmp_path):
    job = PriceDropAlerts(spark, str(tmp_path / "job"))
    drops_dir = tmp_path / "drops"
    ingest_daily_batch(
        job, drops_dir, "2025-03-02", "Soap,100,2025-03-02 0:00:00,ecommerce_01"
    )
    offers = [
        "Soap,1,2025-03-02 0:00:00,ecommerce_01",
        "Soap,75,2025-03-03 0:00:00,ecommerce_01",
    ]
    assert_rows(
        ingest_daily_batch(job, drops_dir, "2025-03-03", *offers),
        [(utc("2025-03-03"), 75.0, utc("2025-03-02"), 100.0)],
    )


def test_job_started_on_empty_folder_processes_new_files(spark, tmp_path):
    job = PriceDropAlerts(spark, str(tmp_path / "job"))
    drops_dir = tmp_path / "drops"
    drops_dir.mkdir()
    streaming_query = job.start(read_feed_stream(spark, str(drops_dir)))
    try:
        for day, price in (("2025-03-01", 100), ("2025-03-02", 10)):
            write_drop(tmp_path, day, f"Soap,{price},{day} 0:00:00,ecommerce_01")
            (tmp_path / f"ingest_date={day}").rename(drops_dir / f"ingest_date={day}")
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert job.result().count() == 1


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (PriceUpsert, "current_prices"),
        (ListingSpells, "spells"),
        (PriceDropAlerts, "last_known_prices"),
    ],
)
def test_single_row_batch_writes_single_state_row(spark, tmp_path, job_type, name):
    job = job_type(spark, str(tmp_path))
    drops_dir = tmp_path / "drops"
    state_table = Table(spark, str(tmp_path / name))
    ingest_daily_batch(
        job,
        drops_dir,
        "2025-03-01",
        *[f"Soap {i},9,2025-03-01 0:00:00,ecommerce_01" for i in range(500)],
    )
    (initial_folder,) = state_table.folders()
    ingest_daily_batch(
        job, drops_dir, "2025-03-02", "Soap 7,5,2025-03-02 0:00:00,ecommerce_01"
    )
    base_folder, delta_folder = state_table.folders()
    assert (
        base_folder == initial_folder and spark.read.parquet(delta_folder).count() == 1
    )


def test_small_deltas_are_compacted_without_rewriting_base(spark, tmp_path):
    state = MergeOnReadState(
        Table(spark, str(tmp_path)),
        lambda changes_df: changes_df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    state.add(spark.range(20_000).withColumn("n", lit(1)), 0)
    (base_folder,) = state.table.folders()
    for batch_id in range(1, 8):
        state.add(spark.range(1).withColumn("n", lit(1)), batch_id)
    assert state.table.folders()[0] == base_folder and len(state.table.folders()) <= 6
    assert_rows(state.read(spark.range(2)), [(0, 8), (1, 1)])


def test_lake_totals_reads_only_files_added_by_commit(spark, tmp_path):
    columns = [
        "string(id) data_file",
        "double(id) sale_price",
        "'t' ingest_timestamp_utc",
        "'s' ecommerce_name",
    ]
    with data_files(spark.range(9).selectExpr(*columns)) as read_files:
        read_spy = mock.Mock(side_effect=read_files)
        job = LakeTotals(spark, str(tmp_path), read_spy)
        commits = [
            [(name, True) for name in "1238"],
            [("8", False), ("4", True)],
            [("1", False)],
        ]
        for version, actions in enumerate(commits):
            log_rows = [(version, *action) for action in actions]
            job.process(
                create_small_df(
                    spark,
                    log_rows,
                    "commit_version long, data_file string, is_add boolean",
                ),
                version,
            )
        assert [
            len(read_files(*call.args).inputFiles()) for call in read_spy.call_args_list
        ] == [4, 1, 0]
    assert_rows(job.result(), [("t", "s", 3, 3, 3.0, 4.0)])


def test_undercuts_avoid_join_explosion_for_title_observed_every_second(
    spark, tmp_path
):
    def format_offer(second, price, shop):
        return f"Soap,{price},2025-03-01 {second // 3600}:{second // 60 % 60}:{second % 60},ecommerce_0{shop}"

    constant_price_offers = [
        format_offer(second, 10, shop) for second in range(50_000) for shop in (1, 2)
    ]
    job = Undercuts(spark, str(tmp_path / "job"))
    undercuts_df = ingest_daily_batch(
        job,
        tmp_path / "drops",
        "2025-03-01",
        *constant_price_offers,
        format_offer(45_000, 9, 2),
    )
    assert undercuts_df.count() == 12 * 3600 + 1


def test_undercuts_shuffle_price_points_once(spark, tmp_path):
    job = Undercuts(spark, str(tmp_path / "job"))
    evening_offers = [
        "Soap,9,2025-03-01 20:00:00,ecommerce_01",
        "Soap,8,2025-03-01 21:00:00,ecommerce_02",
    ]
    undercuts_df = ingest_daily_batch(
        job,
        tmp_path / "drops",
        "2025-03-02",
        *evening_offers,
        "Soap,7,2025-03-02 3:00:00,ecommerce_02",
    )
    assert_rows(
        undercuts_df.select("sale_price", "rival_price"), [(8.0, 9.0), (7.0, 9.0)]
    )
    points_df = job.points.read()
    pairs_df = job._pairs(
        points_df, [day for (day,) in rows(points_df.select("epoch_day").distinct())]
    )
    final_plan = get_physical_plan(pairs_df, run=True).split("Initial Plan")[0]
    assert final_plan.count("- Exchange") == 1
