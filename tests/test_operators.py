from __future__ import annotations

import random
import statistics

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, floor

from pricetide.operators import quality, relational
from pricetide.operators.incremental import (
    AmbiguousMergeError,
    filter_by_high_water_mark,
    merge_upsert,
)
from pricetide.operators.medians import exact_median
from pricetide.operators.skew import number_rows
from pricetide.plans.quality.queries import check_price_range
from pricetide.session import create_small_df
from tests.support import assert_rows, utc, write_dataset

NAN = float("nan")


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def test_merge_updates_all_matching_rows_and_never_matches_null_keys(spark):
    target_df = pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("d", 9))
    source_df = pairs(spark, ("a", 5), ("c", 6), ("c", 6), (None, 7), ("d", None))
    expected = [
        ("a", 5),
        ("a", 5),
        ("b", 3),
        ("c", 6),
        ("c", 6),
        ("d", None),
        (None, 4),
        (None, 7),
    ]
    assert_rows(merge_upsert(target_df, source_df, ["key"]), expected)


def test_merge_raises_when_multiple_source_rows_match_a_target_row(spark):
    with pytest.raises(AmbiguousMergeError):
        merge_upsert(pairs(spark, ("a", 1)), pairs(spark, ("a", 2), ("a", 2)), ["key"])


ROW_STRATEGY = st.tuples(
    st.sampled_from(["a", "b", "c", None]), st.none() | st.integers(0, 9)
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(ROW_STRATEGY, min_size=1),
    st.lists(ROW_STRATEGY, min_size=1, unique_by=lambda row: row[0]),
)
def test_merge_matches_sql_merge(spark, target, source):
    with duckdb.connect() as connection:
        for name, rows in (("target", target), ("source", source)):
            connection.execute(f"CREATE TABLE {name} (key VARCHAR, value INTEGER)")
            connection.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
        connection.execute(
            "MERGE INTO target USING source USING (key) WHEN MATCHED THEN UPDATE WHEN NOT MATCHED THEN INSERT"
        )
        expected = connection.sql("FROM target").fetchall()
    assert_rows(
        merge_upsert(pairs(spark, *target), pairs(spark, *source), ["key"]), expected
    )


def test_high_water_mark_filter_is_exclusive_and_returns_no_rows_for_empty_target(
    spark,
):
    df = pairs(spark, ("older", 1), ("equal", 2), ("newer", 3), ("none", None))
    assert_rows(
        filter_by_high_water_mark(df, pairs(spark, ("x", 2), ("y", None)), "value"),
        [("newer", 3)],
    )
    assert_rows(filter_by_high_water_mark(df, pairs(spark), "value"), [])


def test_latest_per_key_sorts_nulls_last_and_nan_after_numbers(spark):
    old, new = utc("2025-01-01"), utc("2025-01-02")
    rows = [
        ("a", old, 1.0),
        ("a", new, None),
        ("a", new, NAN),
        ("a", None, 0.0),
        (None, None, NAN),
        (None, None, 5.0),
    ]
    df = create_small_df(spark, rows, "key string, time timestamp, price double")
    assert_rows(
        relational.latest_per_key(df, ["key"], "time", ["price"]),
        [("a", new, NAN), (None, None, 5.0)],
    )


def test_dedup_keeps_whole_rows(spark):
    rows = [("a", 2, "x"), ("a", 1, "y"), ("a", None, "w"), ("A", 3, "z")]
    df = create_small_df(spark, rows, "k string, n int, s string")
    assert_rows(
        relational.dedup_by_key(df, ["k"], ["n"]), [("a", 1, "y"), ("A", 3, "z")]
    )
    deduplicated = relational.dedup_by_key(df, ["k"]).collect()
    assert len(deduplicated) == 2 and set(deduplicated) <= set(df.collect())


def test_union_matches_columns_by_name_and_raises_on_schema_mismatch(spark):
    df = pairs(spark, ("a", 1))
    assert_rows(
        relational.union_batches([df, df.select("value", "key")]), [("a", 1), ("a", 1)]
    )
    with pytest.raises(AnalysisException):
        relational.union_batches([df, df.toDF("key", "other")])


def test_preview_without_ordering_limits_rows(spark):
    assert relational.preview(spark.range(100)).count() == 5


def test_range_check_detects_nan_missing_from_file_statistics(spark, tmp_path):
    stored_prices = [
        (None, None, price, None, None) for price in (0.0, NAN, 10000.0, None)
    ]
    data_dir = write_dataset(tmp_path, stored_prices=stored_prices)
    assert_rows(check_price_range(spark, data_dir), [(None, None, NAN, None, None)])


def test_suite_runs_checks_that_require_separate_scans(spark):
    df = pairs(spark, ("a", 1), ("a", 2), ("b", 2), (None, 9), (None, 9))
    checks = [
        quality.UniqueCombination("both", ("key", "value")),
        quality.UniqueCombination("key", ("key",)),
        quality.AcceptedValues("known", "key", ("b",)),
        quality.Between("small", "value", 1, 2),
        quality.NotNull("filled", "value"),
    ]
    expected = [
        ("both", 1, False),
        ("key", 2, False),
        ("known", 1, False),
        ("small", 2, False),
        ("filled", 0, True),
    ]
    assert_rows(quality.run_checks(df, checks).drop("row_count"), expected)


def test_exact_median_matches_python_median(spark):
    rng = random.Random(0)
    samplers = [
        lambda: rng.choice([1.0, 2.0, 900.0]),
        lambda: 100 + rng.random() / 50,
        lambda: rng.uniform(-9, 9),
    ]
    groups = {
        key: [samplers[key % 3]() for _ in range(key // 3 + 1)] for key in range(60)
    }
    df = create_small_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(exact_median(df, ["key"], "value", "median"), expected)


def test_rows_are_numbered_across_chunks(spark):
    df = pairs(spark, *[("a", value) for value in (31, 2, 7, 30, 95)], ("b", 50))
    numbered_df = number_rows(
        df.withColumn("chunk", floor(col("value") / 10)), ["key"], "chunk", "value", "n"
    )
    assert_rows(
        numbered_df.select("value", "n"),
        [(2, 1), (7, 2), (30, 3), (31, 4), (95, 5), (50, 1)],
    )
