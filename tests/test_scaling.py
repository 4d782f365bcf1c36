"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pricetide.operators.incremental import merge_upsert
from pricetide.operators.skew import join_lookup, salted_join, tiled_join
from pricetide.reports import discover_queries
from pricetide.session import settings
from tests.support import get_dataset_path, get_physical_plan

QUERIES = discover_queries()

# Simulate a multi-gigabyte hot key on a cluster by scaling the thresholds down to kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

EXPECTED_SHUFFLE_COUNTS = {
    "clean_prices_view": 0,
    "check_not_null": 0,
    "feed_preview": 0,
    "latest_per_key": 1,
    "daily_price_bars": 1,
    "unit_prices": 1,
    "approx_price_quantiles": 1,
    "rolling_price_stats": 2,
    "promotion_episodes": 2,
    "rival_price_as_of": 2,
    "cross_shop_price_gap": 2,
    "top_price_drops": 3,
}


def get_query_plan(spark, query_name: str) -> str:
    return get_physical_plan(QUERIES[query_name](spark, get_dataset_path("sf0.001")))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_single_scan_no_joins_and_partial_aggregation_before_first_shuffle(
    spark, name
):
    plan = get_query_plan(spark, name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        EXPECTED_SHUFFLE_COUNTS[name],
    )
    assert not re.search("Join|Cartesian|Python|Arrow", plan)
    if EXPECTED_SHUFFLE_COUNTS[name]:
        assert "partial_" in plan.rsplit("Exchange", 1)[1]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(spark, "daily_price_bars")
    assert re.search(
        r"PushedFilters: \[[^\n]*LessThanOrEqual\(sale_price,10000.0\)", plan
    )
    assert "file_name" not in plan and "ingest_date" not in plan


def test_names_and_timestamps_are_parsed_once_per_row(spark):
    plan = get_query_plan(spark, "rolling_price_stats")
    assert (plan.count("sha2("), plan.count("RLIKE")) == (1, 1)


def test_top_price_drops_uses_partial_window_group_limit(spark):
    assert re.search(
        r"WindowGroupLimit[^\n]*Partial", get_query_plan(spark, "top_price_drops")
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value")


def test_join_lookup_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, skewed
):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_physical_plan(joined_df, run=True)


def test_merge_upsert_uses_skew_join_for_hot_key_in_target(spark, skewed):
    source_df = spark.range(0, 200_000, 50).select(
        col("id").alias("key"), lit("new").alias("value")
    )
    with settings(spark, LARGE_DATA_CONF):
        merged_df = merge_upsert(skewed, source_df, ["key"])
        assert "skew=true" in get_physical_plan(merged_df, run=True)
        assert merged_df.filter("key = 0 AND value = 'new'").count() == 30_000


def count_rows_per_partition(spark, df) -> list[int]:
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        return [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, skewed):
    lookup_df = spark.range(0, 90_000, 2).toDF("key")
    counts = count_rows_per_partition(
        spark, salted_join(skewed, lookup_df, ["key"], "value", "left")
    )
    assert sum(counts) == 90_000 and max(counts) < 9_000


def test_tiled_join_distributes_hot_key_and_emits_each_pair_once(spark):
    left_df, right_df = (
        spark.range(2500).selectExpr("if(id < 2000, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    counts = count_rows_per_partition(
        spark, tiled_join(left_df, right_df, ["key"], "a", "b", slice_rows=200)
    )
    assert sum(counts) == 2000**2 + 500 and max(counts) < sum(counts) / 8
