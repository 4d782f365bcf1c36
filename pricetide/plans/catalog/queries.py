"""Entry points that run the title reports on an archived dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans.catalog import keys, renames, titles
from pricetide.plans.cleaning import with_hex_keys
from pricetide.schemas import KEY
from pricetide.sources.dataset import read_feed, read_stored_prices


def hash_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw title's export hash to its product key."""
    return keys.build_hash_crosswalk(
        read_feed(spark, data_dir), read_stored_prices(spark, data_dir)
    )


def name_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product keys shared by multiple raw titles."""
    return with_hex_keys(keys.find_key_collisions(read_feed(spark, data_dir)))


def dropped_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters dropped by name cleaning."""
    return keys.count_dropped_characters(read_feed(spark, data_dir))


def suffix_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that add a marketing suffix, each with its base title."""
    return with_hex_keys(
        titles.find_suffix_variants(read_feed(spark, data_dir)),
        "variant_key",
        "base_key",
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of near-duplicate titles within a brand."""
    return with_hex_keys(
        titles.find_similar_pairs(read_feed(spark, data_dir)), "key_a", "key_b"
    )


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group title variants into products."""
    return with_hex_keys(
        titles.build_product_groups(read_feed(spark, data_dir)), KEY, "group_key"
    )


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each title in one shop to at most one title in the other."""
    return with_hex_keys(
        titles.match_one_to_one(read_feed(spark, data_dir)), "key_01", "key_02"
    )


def approx_nearest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest neighbor in the second shop for titles listed only in the first."""
    return with_hex_keys(
        titles.find_nearest_names(read_feed(spark, data_dir)), "key_01", "key_02"
    )


def renamed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that a shop renamed, so that their price history can be carried over to the new key."""
    return with_hex_keys(
        renames.find_renamed_listings(read_feed(spark, data_dir)), "old_key", "new_key"
    )
