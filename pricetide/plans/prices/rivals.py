"""Competitor price comparisons between the two shops.

Each product's prices are pivoted to one column per shop during aggregation, so comparing them,
even across time, needs only a window over one short series and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    sequence,
    signum,
    struct,
    unix_seconds,
    when,
)

from pricetide.functions.stamps import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    later,
    period_index,
)
from pricetide.plans.prices import series
from pricetide.plans.prices.series import PRICE_DAY
from pricetide.schemas import KEY, PRICE, SHOP, SHOPS, EVENT_TIME

COMPETITOR_BY_SHOP = dict(zip(SHOPS, reversed(SHOPS), strict=True))


def compute_price_gaps(feed: DataFrame) -> DataFrame:
    """Compute how often and by how much each shop was cheaper per product, over the days when both priced it."""
    price_01, price_02 = map(col, SHOPS)
    return (
        _pivot_daily_prices_by_shop(feed)
        .dropna(subset=list(SHOPS))
        .groupBy(KEY)
        .agg(
            count("*").alias("days_compared"),
            count_if(price_01 < price_02).alias("days_01_cheaper"),
            count_if(price_02 < price_01).alias("days_02_cheaper"),
            avg(price_01 / price_02).alias("mean_ratio"),
            F.max(PRICE_DAY).alias("last_day"),
            max_by(price_01, PRICE_DAY).alias("price_01"),
            max_by(price_02, PRICE_DAY).alias("price_02"),
        )
    )


def join_competitor_prices(
    feed: DataFrame, max_age_hours: int = 72, period_days: int = series.PERIOD_DAYS
) -> DataFrame:
    """As-of join each price to the competitor's latest price for the product, if at most `max_age_hours` old.

    Each period is processed independently, with the prices of the preceding `max_age_hours` replicated into it.
    """
    max_age_seconds = max_age_hours * SECONDS_PER_HOUR
    period_seconds = period_days * SECONDS_PER_DAY
    event_period = period_index(EVENT_TIME, period_seconds)
    min_prices = [
        F.min(when(col(SHOP) == shop, col(PRICE))).alias(shop) for shop in SHOPS
    ]
    pivoted = series.offers(feed).groupBy(KEY, EVENT_TIME).agg(*min_prices)
    pivoted = pivoted.withColumn(
        "period",
        explode(
            sequence(
                event_period,
                period_index(later(EVENT_TIME, max_age_seconds), period_seconds),
            )
        ),
    )
    as_of_window = (
        Window.partitionBy(KEY, "period")
        .orderBy(EVENT_TIME)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_shop_struct(shop: str) -> Column:
        competitor = COMPETITOR_BY_SHOP[shop]
        competitor_offer = when(
            isnotnull(competitor),
            struct(
                col(EVENT_TIME).alias("rival_time"),
                col(competitor).alias("rival_price"),
            ),
        )
        latest_offer = last(competitor_offer, ignorenulls=True).over(as_of_window)
        return struct(
            lit(shop).alias(SHOP), col(shop).alias(PRICE), latest_offer.alias("rival")
        )

    pivoted = pivoted.withColumn("sides", array(*map(build_shop_struct, SHOPS))).filter(
        col("period") == event_period
    )
    unpivoted = pivoted.select(KEY, EVENT_TIME, inline("sides"))
    is_recent = (
        unix_seconds(EVENT_TIME) - unix_seconds("rival.rival_time") <= max_age_seconds
    )
    prices = unpivoted.filter(isnotnull(PRICE)).withColumn(
        "rival", when(is_recent, col("rival"))
    )
    return prices.select(KEY, SHOP, EVENT_TIME, PRICE, "rival.*")


def compute_follow_lags(feed: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Count each shop's day-over-day price changes by the days until its competitor moves in the same direction.

    `lag_days` ranges from 1 to `max_lag_days`, and is null if the competitor does not follow in that time.
    """
    product_window = Window.partitionBy(KEY).orderBy(PRICE_DAY)
    change_signs = {
        shop: signum(col(shop) - series.value_at_day_offset(shop, -1, product_window))
        for shop in SHOPS
    }

    def build_change_struct(shop: str) -> Column:
        candidate_lags = []
        for offset in range(1, max_lag_days + 1):
            lag_days = datediff(lead(PRICE_DAY, offset).over(product_window), PRICE_DAY)
            is_same_direction = lead(COMPETITOR_BY_SHOP[shop], offset).over(
                product_window
            ) == col(shop)
            candidate_lags.append(
                when(is_same_direction & (lag_days <= max_lag_days), lag_days)
            )
        direction = when(col(shop) > 0, "up").when(col(shop) < 0, "down")
        return struct(
            lit(shop).alias("leading_shop"),
            direction.alias("direction"),
            coalesce(*candidate_lags).alias("lag_days"),
        )

    price_changes = (
        _pivot_daily_prices_by_shop(feed)
        .withColumns(change_signs)
        .select(array(*map(build_change_struct, SHOPS)).alias("moves"))
        .select(inline("moves"))
        .filter(isnotnull("direction"))
    )
    lag_counts = price_changes.groupBy("leading_shop", "direction", "lag_days").agg(
        count("*").alias("moves")
    )
    shop_direction_window = Window.partitionBy("leading_shop", "direction")
    return lag_counts.withColumn(
        "move_share", col("moves") / F.sum("moves").over(shop_direction_window)
    )


def _pivot_daily_prices_by_shop(feed: DataFrame) -> DataFrame:
    """Return one row per product and day, with one column per shop holding its closing price or null."""
    closing_prices = [
        series.closing_price(among=col(SHOP) == shop).alias(shop) for shop in SHOPS
    ]
    return series.offers(feed).groupBy(KEY, PRICE_DAY).agg(*closing_prices)
