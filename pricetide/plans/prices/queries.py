"""Price analytics queries over an archived dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans.cleaning import with_hex_keys
from pricetide.plans.prices import events, history, indexes, market, rivals, survival
from pricetide.sources.dataset import read_feed
from pricetide.storage.workspace import new_temp_table


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's prices and their validity intervals to a table, then read it back."""
    table = new_temp_table(spark, "price_history")
    table.replace(history.build_price_intervals(read_feed(spark, data_dir)))
    return with_hex_keys(table.read())


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, high, low and close (OHLC) prices per listing and day."""
    return with_hex_keys(history.compute_daily_bars(read_feed(spark, data_dir)))


def daily_price_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's daily price, forward-filled over missed crawls for up to a week."""
    return with_hex_keys(history.forward_fill_prices(read_feed(spark, data_dir)))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily price with rolling statistics over the listing's previous seven days."""
    return with_hex_keys(history.compute_rolling_stats(read_feed(spark, data_dir)))


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten steepest day-over-day price drops per shop and day."""
    return with_hex_keys(events.find_top_price_drops(read_feed(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that pass the range check but are far from their listing's median."""
    return with_hex_keys(events.find_outliers(read_feed(spark, data_dir)))


def promotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a listing is more than 10% below its regular price."""
    return with_hex_keys(events.promotion_episodes(read_feed(spark, data_dir)))


def price_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price survival curves per shop and change direction, treating current prices as right-censored."""
    return survival.estimate_survival_curves(
        survival.build_price_spells(read_feed(spark, data_dir))
    )


def cross_shop_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two shops' prices for each product that both sell."""
    return with_hex_keys(rivals.compute_price_gaps(read_feed(spark, data_dir)))


def rival_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price to the competitor's latest price within the previous three days."""
    return with_hex_keys(rivals.join_competitor_prices(read_feed(spark, data_dir)))


def price_follow_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often and how quickly each shop follows its competitor's price changes."""
    return rivals.compute_follow_lags(read_feed(spark, data_dir))


def shop_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily chained price index per shop."""
    return indexes.compute_chained_index(read_feed(spark, data_dir))


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price index per shop, estimated jointly over all days to avoid chain drift."""
    return indexes.compute_fixed_effects_index(read_feed(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, delisted and relisted products per shop and day."""
    return market.compute_assortment_churn(read_feed(spark, data_dir))


def brand_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current price levels by brand and shop, with subtotals and a grand total."""
    return market.compute_brand_rollup(read_feed(spark, data_dir))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's price per millilitre, gram or piece."""
    return market.unit_prices(read_feed(spark, data_dir))
