"""Daily price indexes per shop, normalized to 100 on the base day: the day with the most priced listings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lag,
    log,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from pricetide.plans.prices import series
from pricetide.plans.prices.series import PRICE_DAY
from pricetide.schemas import LISTING_KEY, PRICE, SHOP
from pricetide.session import create_small_df
from pricetide.storage.workspace import materialize, scratch_folder


def compute_chained_index(feed: DataFrame) -> DataFrame:
    """Compute a chained Jevons index, linking each day to the shop's previous one via the listings priced on both."""
    listing_window = series.listing_day_window()
    log_ratios = series.daily_prices(feed).select(
        SHOP,
        PRICE_DAY,
        lag(PRICE_DAY).over(listing_window).alias("priced_before"),
        log(col(PRICE) / lag(PRICE).over(listing_window)).alias("log_ratio"),
    )
    log_ratios = log_ratios.groupBy(SHOP, PRICE_DAY, "priced_before").agg(
        count("*").alias("listings"), avg("log_ratio").alias("log_ratio")
    )
    log_ratios = log_ratios.withColumn(
        "is_link", col("priced_before") == series.previous_shop_day()
    )
    daily_links = log_ratios.groupBy(SHOP, PRICE_DAY).agg(
        F.sum("listings").alias("listings"),
        F.sum(when(col("is_link"), col("listings")).otherwise(0)).alias(
            "matched_listings"
        ),
        F.sum(when(col("is_link"), col("log_ratio")).otherwise(0)).alias("log_link"),
    )
    shop_window = Window.partitionBy(SHOP)
    daily_links = daily_links.withColumn(
        "level", F.sum("log_link").over(shop_window.orderBy(PRICE_DAY))
    )
    base_level = min_by("level", struct(-col("listings"), PRICE_DAY)).over(shop_window)
    price_index = 100 * exp(col("level") - base_level)
    return daily_links.select(
        SHOP,
        PRICE_DAY,
        "matched_listings",
        exp("log_link").alias("daily_link"),
        price_index.alias("price_index"),
    )


def compute_fixed_effects_index(feed: DataFrame) -> DataFrame:
    """Compute a time-product-dummy index: a least-squares fit of log price on listing and day fixed effects.

    Demeaning by listing removes the listing effects exactly (Frisch-Waugh-Lovell). Spark aggregates
    the remaining normal equations, which have one unknown per day regardless of the number of
    listings, and only those are solved on the driver. Days that are not connected to the base day
    through shared listings get a null index.
    """
    spark = feed.sparkSession
    log_price_series = sort_array(
        collect_list(struct(PRICE_DAY, log(PRICE).alias("log_price")))
    )
    listings = (
        series.daily_prices(feed)
        .groupBy(*LISTING_KEY)
        .agg(log_price_series.alias("path"), avg(log(PRICE)).alias("mean"))
    )
    with scratch_folder(spark, "index") as scratch_dir:
        listings = materialize(listings.select(SHOP, "path", "mean"), scratch_dir)
        day_totals, pair_weights = (
            aggregate(listings).toArrow().to_pandas()
            for aggregate in (_compute_day_totals, _compute_day_pair_weights)
        )
    rows = [
        (shop, *index_row)
        for shop, shop_totals in day_totals.groupby(SHOP)
        for index_row in _solve_shop_index(
            shop_totals.sort_values(PRICE_DAY), pair_weights[pair_weights[SHOP] == shop]
        )
    ]
    return create_small_df(
        spark,
        rows,
        f"{SHOP} string, {PRICE_DAY} date, listings bigint, price_index double",
    )


def _compute_day_totals(listings: DataFrame) -> DataFrame:
    """Compute the listing count and the sum of demeaned log prices per shop and day."""
    daily_log_prices = listings.select(SHOP, "mean", inline("path"))
    deviation = F.sum(col("log_price") - col("mean"))
    return daily_log_prices.groupBy(SHOP, PRICE_DAY).agg(
        count("*").alias("listings"), deviation.alias("deviation")
    )


def _compute_day_pair_weights(listings: DataFrame) -> DataFrame:
    """Count the listings priced on both days, per shop and day pair, weighting each by 1 / its number of priced days.

    Listings with the same set of days are pre-aggregated before the set is exploded into pairs.
    """
    day_sets = listings.groupBy(SHOP, col(f"path.{PRICE_DAY}").alias("days")).count()
    weight = (col("count") / size("days")).alias("weight")
    exploded_days = day_sets.select(
        SHOP, weight, "days", posexplode("days").alias("position", "later")
    )
    day_pairs = exploded_days.withColumn(
        "earlier", explode(F.slice("days", 1, col("position")))
    )
    return day_pairs.groupBy(SHOP, "earlier", "later").agg(
        F.sum("weight").alias("weight")
    )


def _solve_shop_index(
    day_totals: pd.DataFrame, pair_weights: pd.DataFrame
) -> Iterator[tuple]:
    """Solve one shop's normal equations and return (day, listings, index) tuples.

    The coefficient matrix is the Laplacian of the weighted graph of day pairs.
    """
    dates = pd.Index(day_totals[PRICE_DAY])
    adjacency = np.zeros((len(dates), len(dates)))
    adjacency[
        dates.get_indexer(pair_weights["earlier"]),
        dates.get_indexer(pair_weights["later"]),
    ] = pair_weights["weight"]
    adjacency += adjacency.T

    is_base = np.arange(len(dates)) == day_totals["listings"].argmax()
    is_connected = frontier = is_base
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~is_connected
        is_connected = is_connected | frontier

    is_unknown = is_connected & ~is_base
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    day_effects = np.zeros(len(dates))
    day_effects[is_unknown] = np.linalg.solve(
        laplacian[np.ix_(is_unknown, is_unknown)],
        day_totals["deviation"].to_numpy()[is_unknown],
    )
    index_values = np.where(is_connected, 100 * np.exp(day_effects), None)
    return zip(
        dates, day_totals["listings"].tolist(), index_values.tolist(), strict=True
    )
