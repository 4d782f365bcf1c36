"""Approximate distinct counts, quantiles, heavy hitters and overlaps, computed without a product-level shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    weekday,
    xxhash64,
)

from pricetide.functions.names import key_text, text_key
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.plans.prices.series import KEY_TEXT, PRICE_DAY, get_listing_observations
from pricetide.schemas import INGEST_DATE, KEY, NAME, PRICE, SHOP, SHOPS
from pricetide.storage.workspace import materialize

# 2^14 registers: 8 kB per sketch and a standard error of 0.8%.
HLL_BITS = 14
# 2^12 sampled keys: 32 kB per sketch and a standard error of at most 0.008 for an overlap estimate.
THETA_BITS = 12
# Limits the rank error to 0.1%.
QUANTILE_ACCURACY = 1000


def build_daily_product_sketches(feed_df: DataFrame) -> DataFrame:
    """Return the exact `row_count` and a HyperLogLog `sketch` of observed products for each shop and day."""
    grouped = get_listing_observations(feed_df).groupBy(SHOP, PRICE_DAY)
    return grouped.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(KEY_TEXT), HLL_BITS).alias("sketch"),
    )


def estimate_distinct_products(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct products per shop by day, by week (starting Monday) and overall."""
    period_starts = {
        "day": col(PRICE_DAY),
        "week": date_sub(PRICE_DAY, weekday(PRICE_DAY)),
        "all": lit(None),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches_df.select("*", explode(periods).alias("period_kind", "period_start"))
        .groupBy(SHOP, "period_kind", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_products"),
        )
    )


def estimate_price_quantiles(
    feed_df: DataFrame, percent_levels: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of finite prices per shop and ingest date, including out-of-range prices."""
    finite_prices_df = feed_df.filter(
        col(SHOP).isin(*SHOPS) & (F.abs(PRICE) < float("inf"))
    )
    quantiles = percentile_approx(
        PRICE, [level / 100 for level in percent_levels], QUANTILE_ACCURACY
    )
    daily_df = finite_prices_df.groupBy(SHOP, INGEST_DATE).agg(
        count("*").alias("row_count"), quantiles.alias("quantiles")
    )
    levels = explode(map_from_arrays(lit(list(percent_levels)), "quantiles"))
    return daily_df.select("*", levels.alias("percent_level", "approx_price")).select(
        SHOP, INGEST_DATE, "percent_level", "row_count", "approx_price"
    )


def find_frequent_names(
    feed_df: DataFrame, inverse_support: int = 2000, bucket_multiplier: int = 16
) -> DataFrame:
    """Return the product keys that account for at least `1 / inverse_support` of the rows with a non-null name.

    To avoid counting every title, the first pass counts rows in a fixed number of hash buckets.
    A frequent title's bucket must also meet the threshold, and at most `inverse_support` buckets can,
    so the second pass counts only the titles in those buckets. There are no false negatives.
    """
    names_df = with_column_no_pushdown(
        feed_df.filter(isnotnull(NAME)), KEY_TEXT, key_text(NAME)
    )
    names_df = names_df.withColumn(
        "bucket", pmod(F.hash(KEY_TEXT), inverse_support * bucket_multiplier)
    )
    bucket_counts_df = materialize(names_df.groupBy("bucket").count())
    total_rows = bucket_counts_df.agg(F.sum("count")).first()[0] or 0
    frequent_buckets_df = broadcast(
        bucket_counts_df.filter(col("count") * inverse_support >= total_rows)
    )
    name_counts_df = (
        names_df.join(frequent_buckets_df, "bucket", "left_semi")
        .groupBy(KEY_TEXT)
        .agg(count("*").alias("approx_rows"))
    )
    return name_counts_df.filter(
        col("approx_rows") * inverse_support >= total_rows
    ).select(text_key(KEY_TEXT).alias(KEY), "*")


def estimate_assortment_overlap(feed_df: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of each shop's products for every pair of days, using daily theta sketches."""
    shop_window = Window.partitionBy(SHOP)
    sketches_df = materialize(
        get_listing_observations(feed_df)
        .groupBy(SHOP, PRICE_DAY)
        .agg(theta_sketch_agg(xxhash64(KEY_TEXT), THETA_BITS).alias("sketch"))
    )
    later_days = collect_list(PRICE_DAY).over(
        shop_window.orderBy(PRICE_DAY).rowsBetween(1, Window.unboundedFollowing)
    )
    pairs_df = (
        sketches_df.select(
            SHOP,
            col(PRICE_DAY).alias("day_a"),
            col("sketch").alias("a"),
            later_days.alias("later"),
        )
        .withColumn("day_b", explode("later"))
        .join(sketches_df.toDF(SHOP, "day_b", "b"), [SHOP, "day_b"])
    )
    pairs_df = with_column_no_pushdown(
        pairs_df.repartition("day_a", "day_b"),
        "either",
        theta_union("a", "b", THETA_BITS),
    )
    # Restrict the intersection to the union's sample so that both estimates are based on the same sample.
    intersection = theta_intersection(theta_intersection("a", "b"), "either")
    overlap = theta_sketch_estimate(intersection) / theta_sketch_estimate("either")
    return pairs_df.select(SHOP, "day_a", "day_b", overlap.alias("approx_overlap"))
