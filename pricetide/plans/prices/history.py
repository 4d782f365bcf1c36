"""Price history per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    unix_date,
    when,
)

from pricetide.functions.stamps import SECONDS_PER_DAY, period_index
from pricetide.plans.prices import series
from pricetide.plans.prices.series import PRICE_DAY
from pricetide.schemas import LISTING_KEY, PRICE, EVENT_TIME
from pricetide.storage.workspace import materialize


def build_price_intervals(
    feed: DataFrame, period_days: int = series.PERIOD_DAYS
) -> DataFrame:
    """Build the SCD Type 2 history that the upsert overwrites: one validity interval per run of an unchanged price.

    Runs are detected per period. Only a period's first and last run can cross its boundaries, so
    only those are regrouped by listing and merged across periods.
    """
    period_runs = _find_price_runs(
        series.price_points(feed).withColumn(
            "period", period_index(EVENT_TIME, period_days * SECONDS_PER_DAY)
        )
    )
    is_interior_run = isnotnull("previous_price") & isnotnull("valid_to")
    time_window = Window.partitionBy(*LISTING_KEY, "period").orderBy("valid_from")
    period_runs = (
        period_runs.withColumn("period", when(is_interior_run, col("period")))
        .withColumns(
            {
                "previous_price": coalesce(
                    "previous_price", lag(PRICE).over(time_window)
                ),
                "valid_to": coalesce("valid_to", lead("valid_from").over(time_window)),
            }
        )
        .withColumn(
            "run", count_if(col(PRICE) != col("previous_price")).over(time_window)
        )
    )
    merged_runs = period_runs.groupBy(*LISTING_KEY, "period", "run").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.min(PRICE).alias(PRICE),
        min_by("previous_price", "valid_from").alias("previous_price"),
        F.sum("times_seen").alias("times_seen"),
    )
    return merged_runs.drop("period", "run")


def _find_price_runs(price_points: DataFrame) -> DataFrame:
    """Find the price runs in each period. The first run has a null `previous_price` and the last a null `valid_to`."""
    period_window = Window.partitionBy(*LISTING_KEY, "period")
    time_window = period_window.orderBy(EVENT_TIME)
    price_points = price_points.withColumns(
        {
            "previous_price": lag(PRICE).over(time_window),
            "position": row_number().over(time_window),
            "past_end": count("*").over(period_window) + 1,
        }
    )
    return price_points.filter(~col(PRICE).eqNullSafe(col("previous_price"))).select(
        *LISTING_KEY,
        "period",
        col(EVENT_TIME).alias("valid_from"),
        lead(EVENT_TIME).over(time_window).alias("valid_to"),
        PRICE,
        "previous_price",
        (
            coalesce(lead("position").over(time_window), "past_end") - col("position")
        ).alias("times_seen"),
    )


def compute_daily_bars(feed: DataFrame) -> DataFrame:
    """Compute the open, high, low and close (OHLC) prices per listing and day."""
    return (
        series.offers(feed)
        .groupBy(*LISTING_KEY, PRICE_DAY)
        .agg(
            series.opening_price().alias("open_price"),
            series.closing_price().alias("close_price"),
            F.min(PRICE).alias("low_price"),
            F.max(PRICE).alias("high_price"),
            count("*").alias("row_count"),
        )
    )


def forward_fill_prices(feed: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Forward-fill each daily price until the next price or the end of the feed, for at most `max_age_days`."""
    daily_prices = materialize(series.daily_prices(feed))
    last_feed_day = daily_prices.agg(F.max(PRICE_DAY)).scalar()
    daily_prices = daily_prices.withColumn(
        "next_day", lead(PRICE_DAY).over(series.listing_day_window())
    )
    fill_days = least(
        datediff("next_day", PRICE_DAY) - 1,
        datediff(last_feed_day, PRICE_DAY),
        lit(max_age_days),
    )
    filled = daily_prices.withColumn("last_age", fill_days).withColumn(
        "age_days", explode(sequence(lit(0), "last_age"))
    )
    return filled.select(
        *LISTING_KEY,
        date_add(PRICE_DAY, "age_days").alias(PRICE_DAY),
        PRICE,
        "age_days",
    )


def compute_rolling_stats(feed: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each listing's price statistics over the preceding `lookback_days` calendar days and flag new lows."""
    lookback_window = (
        Window.partitionBy(*LISTING_KEY)
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    daily_prices = series.daily_prices(feed).withColumn(
        "day_number", unix_date(PRICE_DAY)
    )
    rolling_stats = daily_prices.select(
        *LISTING_KEY,
        PRICE_DAY,
        PRICE,
        count("*").over(lookback_window).alias("prior_days"),
        F.min(PRICE).over(lookback_window).alias("prior_low"),
        F.max(PRICE).over(lookback_window).alias("prior_high"),
        avg(PRICE).over(lookback_window).alias("prior_mean"),
    )
    return rolling_stats.withColumn(
        "is_new_low", coalesce(col(PRICE) < col("prior_low"), lit(False))
    )
