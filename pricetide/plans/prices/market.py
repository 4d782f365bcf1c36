"""Market analytics: assortment churn, brand price levels and unit prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from pricetide.functions.names import first_word
from pricetide.functions.pack_sizes import pack_size
from pricetide.operators.medians import exact_median
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.plans.prices import series
from pricetide.plans.prices.series import KEY_TEXT, PRICE_DAY
from pricetide.schemas import KEY, LISTING_KEY, NAME, PRICE, SHOP, EVENT_TIME
from pricetide.storage.workspace import materialize

ROLLUP_LEVELS = {
    "brand_shop": ("brand", SHOP),
    "brand": ("brand",),
    "shop": (SHOP,),
    "total": (),
}


def compute_assortment_churn(feed: DataFrame) -> DataFrame:
    """How many products each shop continued, added, brought back and dropped since its last crawled day."""
    listing_days = (
        series.get_listing_observations(feed).select(*LISTING_KEY, PRICE_DAY).distinct()
    )
    transitions = listing_days.withColumn(
        "seen_before", lag(PRICE_DAY).over(series.listing_day_window())
    )
    transitions = (
        transitions.groupBy(SHOP, PRICE_DAY, "seen_before")
        .count()
        .withColumn("day_before", series.previous_shop_day())
    )

    def count_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    daily_counts = transitions.groupBy(SHOP, col(PRICE_DAY).alias("stamp_day")).agg(
        F.sum("count").alias("listed"),
        count_where(col("seen_before") == col("day_before")).alias("continued"),
        count_where(isnull("seen_before")).alias("first_listed"),
        count_where(col("seen_before") < col("day_before")).alias("came_back"),
    )
    previous_count = lag("listed", default=0).over(
        Window.partitionBy(SHOP).orderBy("stamp_day")
    )
    return daily_counts.withColumn("dropped", previous_count - col("continued"))


def compute_brand_rollup(feed: DataFrame) -> DataFrame:
    """Aggregate the latest prices by brand and shop, by brand, by shop and overall, with exact medians."""
    titles = series.aggregate_by_title(
        feed, F.max(EVENT_TIME).alias(EVENT_TIME), series.closing_price().alias(PRICE)
    )
    by_listing = titles.groupBy(*LISTING_KEY, first_word(KEY_TEXT).alias("brand"))
    latest_prices = materialize(by_listing.agg(series.closing_price().alias(PRICE)))
    grouping_sets = [
        struct(
            lit(level).alias("group_level"),
            *[
                (col(name) if name in group_columns else lit(None))
                .cast("string")
                .alias(name)
                for name in ("brand", SHOP)
            ],
        )
        for level, group_columns in ROLLUP_LEVELS.items()
    ]
    exploded = latest_prices.select(
        explode(array(*grouping_sets)).alias("group"), KEY, PRICE
    )
    summary = exploded.groupBy("group").agg(
        count("*").alias("listings"),
        count_distinct(KEY).alias("products"),
        F.min(PRICE).alias("min_price"),
        avg(PRICE).alias("mean_price"),
        F.max(PRICE).alias("max_price"),
    )
    return summary.join(
        exact_median(exploded, ["group"], PRICE, "median_price"), "group"
    ).select(
        "group.*",
        "listings",
        "products",
        "min_price",
        "median_price",
        "mean_price",
        "max_price",
    )


def unit_prices(feed: DataFrame) -> DataFrame:
    """Return the latest price per raw title and shop, and per millilitre, gram or piece if the title has a pack size."""
    latest_prices = (
        series.offers(feed).groupBy(NAME, SHOP).agg(series.closing_price().alias(PRICE))
    )
    with_pack_size = with_column_no_pushdown(
        latest_prices, "size", pack_size(NAME)
    ).select(NAME, SHOP, PRICE, "size.*")
    return with_pack_size.withColumn("unit_price", col(PRICE) / col("quantity"))
