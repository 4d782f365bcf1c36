"""Entry points that run the models on an archived dataset. Predictive models use a time-based train/test split."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.models import categories, linking, matching, pricing, products
from pricetide.plans.cleaning import with_hex_keys
from pricetide.schemas import KEY
from pricetide.sinks.catalog import publish_table
from pricetide.sources.dataset import read_feed, read_table
from pricetide.storage.workspace import new_temp_table

# Default cutoffs between the training and scoring periods.
NEW_LISTINGS_FROM = date(2025, 6, 15)
NEW_PRICES_FROM = date(2025, 6, 22)
NEW_PAIRS_FROM = datetime(2025, 6, 22, tzinfo=timezone.utc)


def match_model(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = NEW_PAIRS_FROM
) -> DataFrame:
    """Predict the probability that each newly queued pair of titles refers to the same product."""
    return matching.score_pairs(
        read_table(spark, data_dir, "match_labels"), train_cutoff
    )


def price_from_name_model(
    spark: SparkSession, data_dir: str, train_cutoff: date = NEW_LISTINGS_FROM
) -> DataFrame:
    """Return each new listing's first price and the price predicted from its title."""
    return with_hex_keys(
        pricing.predict_first_prices(read_feed(spark, data_dir), train_cutoff)
    )


def price_change_model(
    spark: SparkSession, data_dir: str, train_cutoff: date = NEW_PRICES_FROM
) -> DataFrame:
    """Predict the probability that each listing changes price by the next day."""
    return with_hex_keys(
        pricing.predict_price_changes(read_feed(spark, data_dir), train_cutoff)
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's inferred category and its price relative to the category median."""
    return with_hex_keys(categories.categorize_products(read_feed(spark, data_dir)))


def thai_english_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Thai title with its English translation and the other shop's matching English title."""
    links = linking.link_thai_titles(
        read_feed(spark, data_dir), read_table(spark, data_dir, "match_labels")
    )
    return with_hex_keys(links, KEY, "linked_key")


def price_comparison_catalog(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = NEW_PAIRS_FROM
) -> DataFrame:
    """Publish a table mapping each listing to its product across shops and languages, with both shops' latest prices."""
    labels = read_table(spark, data_dir, "match_labels").filter(
        col("queued_at") < train_cutoff
    )
    catalog = products.build_comparison_catalog(read_feed(spark, data_dir), labels)
    return with_hex_keys(
        publish_table(catalog, new_temp_table(spark, "price_comparison")),
        KEY,
        products.PRODUCT_ID,
    )
