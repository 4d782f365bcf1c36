"""Queries that run the approximate aggregations on an archived dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans.cleaning import with_hex_keys
from pricetide.plans.sketches import estimates
from pricetide.sources.dataset import read_feed
from pricetide.storage.workspace import new_temp_table


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per shop by day, by week and overall from persisted daily sketches."""
    sketch_table = new_temp_table(spark, "product_sketches")
    sketch_table.replace(
        estimates.build_daily_product_sketches(read_feed(spark, data_dir))
    )
    return estimates.estimate_distinct_products(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's daily price percentiles."""
    return estimates.estimate_price_quantiles(read_feed(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the generic, high-frequency titles (heavy hitters) in the feed."""
    return with_hex_keys(estimates.find_frequent_names(read_feed(spark, data_dir)))


def approx_assortment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's assortment overlap for every pair of days."""
    return estimates.estimate_assortment_overlap(read_feed(spark, data_dir))
