"""Read-only audits of the daily load: the changes it would make and the rows it would discard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from pricetide.functions.names import name_key
from pricetide.functions.ordering import first_by, newest, smallest
from pricetide.functions.stamps import is_unreadable, try_parse_timestamp
from pricetide.operators.incremental import high_water_mark
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.plans.cleaning import clean_prices
from pricetide.plans.loading.daily import select_new_prices
from pricetide.schemas import (
    INGEST_DATE,
    KEY,
    LISTING_KEY,
    NAME,
    PRICE,
    SHOP,
    RAW_TIMESTAMP,
    EVENT_TIME,
)
from pricetide.storage.workspace import materialize


def build_change_report(raw_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Dry-run the load of one daily drop and return each insert and update with its old and new price."""
    is_loadable = raw_df.agg(count_if(is_unreadable(RAW_TIMESTAMP)) == 0).scalar()
    batch_df = select_new_prices(
        clean_prices(raw_df, strict=False).filter(is_loadable), target_df
    )
    old_prices_df = target_df.groupBy(*LISTING_KEY).agg(
        count("*").alias("matched_rows"),
        first_by(PRICE, newest(EVENT_TIME), smallest(PRICE)).alias("old_price"),
    )
    change_kind = (
        when(isnull("matched_rows"), "insert")
        .when(col("old_price").eqNullSafe(col(PRICE)), "same_price")
        .otherwise("new_price")
    )
    return batch_df.join(old_prices_df, list(LISTING_KEY), "left").select(
        *LISTING_KEY,
        change_kind.alias("change_kind"),
        coalesce("matched_rows", lit(0)).alias("matched_rows"),
        "old_price",
        col(PRICE).alias("new_price"),
        col(EVENT_TIME).alias("new_time"),
    )


def audit_dropped_rows(feed_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count feed rows by ingest date and load outcome (`fate`), assuming the days are loaded in order.

    A row is 'refused' if its whole day is rejected, 'no_time' if it has no timestamp, and 'late' if it
    is not past the watermark. The rest are deduplicated per product: one row is 'loaded', others from
    the same shop are 'superseded', and those from other shops are 'lost_to_other_shop'.
    """
    watermarked_df = feed_df.join(
        broadcast(materialize(_compute_daily_watermarks(feed_df, target_df))),
        INGEST_DATE,
    )
    watermarked_df = with_column_no_pushdown(
        watermarked_df, "_time", try_parse_timestamp(RAW_TIMESTAMP)
    )
    discard_reason = (
        when(col("refused"), "refused")
        .when(isnull("_time"), "no_time")
        .when(isnull("mark") | (col("_time") <= col("mark")), "late")
    )
    listing_counts_df = watermarked_df.groupBy(
        INGEST_DATE,
        discard_reason.alias("dropped_as"),
        when(discard_reason.isNull(), name_key(NAME)).alias(KEY),
        SHOP,
    ).agg(count("*").alias("rows"), F.max("_time").alias("_time"))
    product_counts_df = listing_counts_df.groupBy(KEY, INGEST_DATE, "dropped_as").agg(
        F.sum("rows").alias("rows"),
        first_by("rows", newest("_time"), smallest(SHOP)).alias("winning_shop_rows"),
    )
    dedup_counts = create_map(
        lit("loaded"),
        lit(1),
        lit("superseded"),
        col("winning_shop_rows") - 1,
        lit("lost_to_other_shop"),
        col("rows") - col("winning_shop_rows"),
    )
    outcome_counts = when(isnull("dropped_as"), dedup_counts).otherwise(
        create_map("dropped_as", "rows")
    )
    outcomes_df = product_counts_df.select(
        INGEST_DATE, explode(outcome_counts).alias("fate", "rows")
    ).filter(col("rows") > 0)
    return outcomes_df.groupBy(INGEST_DATE, "fate").agg(
        F.sum("rows").alias("row_count")
    )


def _compute_daily_watermarks(feed_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row per day with its rejection flag (`refused`) and the watermark its load would use (`mark`)."""
    event_time = try_parse_timestamp(RAW_TIMESTAMP)
    daily_stats_df = feed_df.groupBy(INGEST_DATE).agg(
        (count(RAW_TIMESTAMP) > count(event_time)).alias("refused"),
        F.max(event_time).alias("newest"),
    )
    prior_days_window = Window.orderBy(INGEST_DATE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_time = F.max(when(~col("refused"), col("newest"))).over(prior_days_window)
    daily_stats_df = daily_stats_df.withColumn(
        "stored_mark", high_water_mark(target_df, EVENT_TIME).scalar()
    )
    watermark = when(isnotnull("stored_mark"), greatest("stored_mark", prior_max_time))
    return daily_stats_df.select(INGEST_DATE, "refused", watermark.alias("mark"))
