"""Detect price events: large price drops, promotions and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from pricetide.operators.medians import exact_median
from pricetide.operators.skew import salted_join
from pricetide.plans.prices import series
from pricetide.plans.prices.series import PRICE_DAY
from pricetide.schemas import KEY, LISTING_KEY, PRICE, SHOP, EVENT_TIME
from pricetide.storage.workspace import materialize


def find_top_price_drops(feed_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest relative day-over-day price drops per shop and day.

    Each task keeps only its local top N before the shuffle.
    """
    previous_price = series.value_at_day_offset(PRICE, -1, series.listing_day_window())
    price_drops_df = (
        series.daily_prices(feed_df)
        .withColumn("previous_price", previous_price)
        .filter(col(PRICE) < col("previous_price"))
        .withColumn("price_ratio", col(PRICE) / col("previous_price"))
    )
    rank = row_number().over(
        Window.partitionBy(SHOP, PRICE_DAY).orderBy("price_ratio", KEY)
    )
    ranked_df = price_drops_df.select(
        SHOP,
        PRICE_DAY,
        rank.alias("drop_rank"),
        KEY,
        "previous_price",
        PRICE,
        "price_ratio",
    )
    return ranked_df.filter(col("drop_rank") <= top_n)


def promotion_episodes(feed_df: DataFrame, sale_ratio: float = 0.9) -> DataFrame:
    """Find runs of consecutive daily prices below `sale_ratio` times the listing's most frequent daily price."""
    listing_window = Window.partitionBy(*LISTING_KEY)
    is_on_sale = col(PRICE) < sale_ratio * col("regular_price")
    daily_df = (
        series.daily_prices(feed_df)
        # Repartition by listing once so that all windows and the final aggregation reuse the shuffle.
        .repartition(*LISTING_KEY)
        .withColumn(
            "days_at_price", count("*").over(Window.partitionBy(*LISTING_KEY, PRICE))
        )
        .withColumn(
            "regular_price",
            max_by(PRICE, struct("days_at_price", PRICE)).over(listing_window),
        )
        .withColumn("listed_until", F.max(PRICE_DAY).over(listing_window))
        .withColumn("episode", count_if(~is_on_sale).over(series.listing_day_window()))
    )
    episode_groups = daily_df.filter(is_on_sale).groupBy(*LISTING_KEY, "episode")
    return episode_groups.agg(
        F.min(PRICE_DAY).alias("first_day"),
        F.max(PRICE_DAY).alias("last_day"),
        count("*").alias("sale_days"),
        F.max("regular_price").alias("regular_price"),
        F.min(PRICE).alias("lowest_price"),
        (F.max(PRICE_DAY) < F.max("listed_until")).alias("has_ended"),
    ).drop("episode")


def find_outliers(
    feed_df: DataFrame, factor: float = 4, min_rows: int = 5
) -> DataFrame:
    """Return offers priced more than `factor` times above or below their listing's median price."""
    offers_df = materialize(
        series.offers(feed_df).select(
            *LISTING_KEY, EVENT_TIME, PRICE, monotonically_increasing_id().alias("id")
        )
    )
    # The median lies between a listing's min and max, so only listings with a wide price range can have outliers.
    is_candidate = (count("*") >= min_rows) & (F.max(PRICE) > factor * F.min(PRICE))
    candidates_df = (
        offers_df.groupBy(*LISTING_KEY)
        .agg(is_candidate.alias("is_suspect"))
        .filter("is_suspect")
    )
    offers_df = materialize(
        salted_join(offers_df, candidates_df, LISTING_KEY, "id", "left_semi")
    )
    with_median_df = salted_join(
        offers_df,
        exact_median(offers_df, LISTING_KEY, PRICE, "median_price"),
        LISTING_KEY,
        "id",
    ).drop("id")
    median = col("median_price")
    direction = when(col(PRICE) > factor * median, "high").when(
        col(PRICE) < median / factor, "low"
    )
    return with_median_df.withColumn("direction", direction).filter(
        isnotnull("direction")
    )
