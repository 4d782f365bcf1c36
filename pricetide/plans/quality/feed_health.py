"""Data quality reports for the crawler feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnan,
    isnotnull,
    lit,
    percentile,
    sequence,
    when,
    xxhash64,
)

from pricetide.functions.names import name_key
from pricetide.functions.stamps import stamp_day, try_parse_timestamp, to_utc_date
from pricetide.operators.quality import run_checks
from pricetide.operators.skew import join_lookup
from pricetide.plans.cleaning import clean_prices
from pricetide.plans.quality.price_table import PRICE_TABLE_CHECKS
from pricetide.schemas import (
    INGEST_DATE,
    KEY,
    LISTING_KEY,
    NAME,
    OBSERVATION_KEY,
    PRICE,
    SHOP,
    SHOPS,
    RAW_TIMESTAMP,
    EVENT_TIME,
)
from pricetide.storage.workspace import materialize


def compute_daily_check_trend(feed: DataFrame) -> DataFrame:
    """Run the price table checks per ingest date to show when each kind of defect arrived."""
    return run_checks(
        clean_prices(feed, strict=False, keep=[INGEST_DATE]),
        PRICE_TABLE_CHECKS,
        by=[INGEST_DATE],
    )


def find_duplicate_price_conflicts(feed: DataFrame) -> DataFrame:
    """Find duplicate observations with conflicting prices, for which deduplication would keep an arbitrary one.

    Distinct counts are expensive and conflicts are rare, so a first pass over key hashes selects the candidates.
    """
    price = when(~isnan(PRICE), col(PRICE))
    hashed = feed.withColumn("_hash", xxhash64(*OBSERVATION_KEY))
    candidate_hashes = (
        hashed.groupBy("_hash")
        .agg((F.min(price) < F.max(price)).alias("varies"))
        .filter("varies")
    )
    candidate_rows = join_lookup(hashed, candidate_hashes, ["_hash"], "left_semi")
    observation_stats = candidate_rows.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("row_count"),
        count_distinct(price).alias("price_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        count_distinct(INGEST_DATE).alias("folder_count"),
    )
    return observation_stats.filter(col("price_count") > 1)


def compute_feed_completeness(feed: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each shop's row count on every calendar day with the median of the preceding `baseline_days`.

    A day is 'missing' if it has no on-time rows, and 'thin' if its row count is below half that median.
    """
    delay_days = datediff(INGEST_DATE, stamp_day(RAW_TIMESTAMP))
    known_shop = when(col(SHOP).isin(*SHOPS), col(SHOP))
    daily_counts = materialize(
        feed.groupBy(INGEST_DATE, known_shop.alias(SHOP)).agg(
            count("*").alias("row_count"),
            count_if(delay_days > 0).alias("late_rows"),
            greatest(F.max(delay_days), lit(0)).alias("max_delay_days"),
        )
    )
    date_spine = (
        daily_counts.agg(sequence(F.min(INGEST_DATE), F.max(INGEST_DATE)).alias("days"))
        .select(explode("days").alias(INGEST_DATE))
        .withColumn(SHOP, explode(lit(list(SHOPS))))
    )
    baseline_window = (
        Window.partitionBy(SHOP).orderBy(INGEST_DATE).rowsBetween(-baseline_days, -1)
    )
    status = (
        when(col("row_count") == col("late_rows"), "missing")
        .when(col("row_count") < col("usual_rows") / 2, "thin")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, [INGEST_DATE, SHOP], "left")
        .fillna(0)
        .withColumn("usual_rows", percentile("row_count", 0.5).over(baseline_window))
        .withColumn("status", status)
    )


def find_stale_prices(
    stored_prices: DataFrame, feed: DataFrame, max_days_unseen: int = 7
) -> DataFrame:
    """Find stored listings not seen for more than `max_days_unseen`. The load never deletes, so these accumulate."""
    titles = feed.groupBy(NAME, SHOP).agg(
        F.max(try_parse_timestamp(RAW_TIMESTAMP)).alias(EVENT_TIME)
    )
    feed_observations = titles.select(
        name_key(NAME).alias(KEY), SHOP, EVENT_TIME, lit(False).alias("is_stored")
    )
    stored_observations = stored_prices.select(
        *LISTING_KEY, EVENT_TIME, lit(True).alias("is_stored")
    ).dropna(subset=list(LISTING_KEY))
    listings = (
        stored_observations.unionByName(feed_observations)
        .groupBy(*LISTING_KEY)
        .agg(
            F.max(EVENT_TIME).alias("last_seen"),
            bool_or("is_stored").alias("is_stored"),
            bool_or(~col("is_stored") & isnotnull(EVENT_TIME)).alias("in_feed"),
        )
        .withColumn(
            "days_unseen",
            datediff(feed.agg(F.max(INGEST_DATE)).scalar(), to_utc_date("last_seen")),
        )
    )
    is_stale = coalesce(col("days_unseen") > max_days_unseen, lit(True))
    return listings.filter(col("is_stored") & is_stale).select(
        *LISTING_KEY, "last_seen", "days_unseen", "in_feed"
    )
