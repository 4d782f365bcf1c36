from __future__ import annotations

import csv

import pytest
from pyspark.sql.functions import raise_error

from pricetide.plans.exports.publishing import EXPORT_SCHEMAS, publish_exports
from pricetide.schemas import NAME, RAW_SCHEMA
from pricetide.session import create_small_df

CRAWL_TIMESTAMPS = ["2025-06-19 3:03:30", "2025-06-20 3:03:30"]


def test_plain_csv_reader_sees_last_successful_export(spark, tmp_path):
    def read_exported_rows() -> list[tuple]:
        paths = [
            path for name in EXPORT_SCHEMAS for path in (tmp_path / name).rglob("*.csv")
        ]
        records = (
            (path, row)
            for path in paths
            for row in csv.DictReader(path.read_text().splitlines())
        )
        return sorted(
            (str(path.parent.relative_to(tmp_path)), row[NAME]) for path, row in records
        )

    old_df = create_small_df(
        spark,
        [("Old", 5.0, timestamp, "ecommerce_01") for timestamp in CRAWL_TIMESTAMPS],
        RAW_SCHEMA,
    )
    new_df = create_small_df(
        spark,
        [("New, large", 5.0, CRAWL_TIMESTAMPS[1], "ecommerce_01")] * 2,
        RAW_SCHEMA,
    )
    failing_df = new_df.repartition(2).withColumn(
        NAME, raise_error("simulated crash").cast("string")
    )
    publish_exports(old_df, old_df, str(tmp_path), CRAWL_TIMESTAMPS)
    publish_exports(new_df, new_df, str(tmp_path), CRAWL_TIMESTAMPS)
    for feed_df, lake_df in ((failing_df, new_df), (new_df, failing_df)):
        with pytest.raises(Exception, match="simulated crash"):
            publish_exports(feed_df, lake_df, str(tmp_path), CRAWL_TIMESTAMPS)
    expected_folders = [
        "deduped/batch=20250620T030330",
        *["hashed/batch=20250620T030330"] * 2,
        "lake",
        "lake",
    ]
    assert read_exported_rows() == [
        (folder, "New, large") for folder in expected_folders
    ]
