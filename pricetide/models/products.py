"""Price comparison catalog that resolves products across shops, languages, promotional text and title changes.

Each title is translated to a set of English terms, with filler words removed and the pack size in
base units. Titles with the same translation are one product, so grouping them takes an aggregation
and no pairwise comparison, regardless of group size. Similarity search runs only for Thai titles
with no exact English match. Each links to at most one product, so a false match cannot transitively
merge two products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    log,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from pricetide.functions.names import text_key
from pricetide.functions.ordering import first_by
from pricetide.functions.pack_sizes import PACK_SIZE_PATTERN, to_ascii_digits
from pricetide.models import lexicon
from pricetide.models.linking import find_links
from pricetide.operators.relational import first_per_key
from pricetide.operators.skew import join_lookup
from pricetide.plans.prices import series
from pricetide.schemas import KEY, LISTING_KEY, NAME, PRICE, SHOP, SHOPS, EVENT_TIME
from pricetide.storage.workspace import materialize

PRODUCT_ID = "product_id"

# A title's stem ends at the first pack size or model code after its third word. Promotional text follows the stem.
_TITLE_STEM_PATTERN = (
    rf"(?is)\A\s*+(?:\S++\s++){{3}}.*?(?:{PACK_SIZE_PATTERN}|(?<![^\s(])[a-z]\d++\b)"
)


def build_comparison_catalog(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per offered listing with its latest price, its product, and each shop's latest product price.

    `product_id` is the smallest key of the product. `cheaper_shop` is null if the shops' prices are
    equal or either is missing. The lexicon is learned from the labeled pairs in `labels`.
    """
    latest_aggs = [
        F.max(EVENT_TIME).alias(EVENT_TIME),
        series.closing_price().alias(PRICE),
    ]
    summary_aggs = [count("*").alias("count"), avg(log(PRICE)).alias("log_price")]
    titles = materialize(series.aggregate_by_title(feed, *latest_aggs, *summary_aggs))
    listings = titles.groupBy(*LISTING_KEY).agg(*latest_aggs)
    listings = materialize(
        listings.join(_assign_products(titles, lexicon.learn_lexicon(labels)), KEY)
    )

    price_01 = col("price_01")
    price_02 = col("price_02")
    products = listings.groupBy("product").agg(
        F.min(KEY).alias(PRODUCT_ID),
        series.closing_price(among=col(SHOP) == SHOPS[0]).alias("price_01"),
        series.closing_price(among=col(SHOP) == SHOPS[1]).alias("price_02"),
    )
    cheaper_shop = (
        when(price_01 < price_02, SHOPS[0])
        .when(price_02 < price_01, SHOPS[1])
        .alias("cheaper_shop")
    )
    return join_lookup(listings, products, ["product"]).select(
        *LISTING_KEY, PRICE, PRODUCT_ID, price_01, price_02, cheaper_shop
    )


def _assign_products(titles: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Map each key to a `product`: the `id` of its linked English translation if any, otherwise of its own."""
    keys = materialize(_translate_keys(titles, lexicon_df))
    translations = first_per_key(keys, ["id"], ~col("is_english"), -col("count"), KEY)
    linking_cols = {
        "block": get("terms", 0),
        "is_thai": ~col("is_english"),
        "tokens": sort_array("terms"),
    }
    translations = materialize(
        translations.filter(size("terms") > 0).withColumns(linking_cols)
    )
    targets = translations.groupBy(col(NAME).alias("linked_name")).agg(
        F.min("id").alias("linked_id")
    )
    links = (
        find_links(translations, lexicon_df)
        .join(targets, "linked_name")
        .select("id", "linked_id")
    )
    return join_lookup(keys, links, ["id"], "left").select(
        KEY, coalesce("linked_id", "id").alias("product")
    )


def _translate_keys(titles: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Return each key with the translation of its most frequent title and that translation's `id`.

    Using a single title per key prevents a key shared by `1.5L` and `15L` from merging the two sizes.
    Text after the stem is dropped if the stem matches another full title, or if that text is keyword
    stuffing longer than the stem. A title with no tokens becomes its own product.
    """
    most_frequent_title = first_by(
        struct(NAME, "count", "log_price"), -col("count"), NAME
    ).alias("title")
    keys = titles.groupBy(KEY).agg(most_frequent_title).select(KEY, "title.*")
    stem = coalesce(
        nullif(regexp_extract(to_ascii_digits(NAME), _TITLE_STEM_PATTERN, 0), lit("")),
        NAME,
    )
    keys = materialize(keys.withColumn("stem_name", stem))
    translations = lexicon.translate_titles(
        keys.select(explode(array(NAME, "stem_name")).alias(NAME)).distinct(),
        lexicon_df,
    )
    translations = materialize(
        translations.select(
            "title_id",
            struct(_translation_id(), "terms", "unknown", "is_english").alias("read"),
        )
    )
    for name_col, output_col in ((NAME, "whole"), ("stem_name", "stem")):
        keys = keys.withColumn("title_id", text_key(name_col)).join(
            translations.toDF("title_id", output_col), "title_id"
        )

    full_title_ids = keys.select(
        col("whole.id").alias("id"), lit(True).alias("stands_alone")
    ).distinct()
    keys = join_lookup(
        keys.withColumn("id", col("stem.id")), full_title_ids, ["id"], "left"
    )
    is_keyword_stuffed = size("whole.terms") > 2 * (
        size("stem.terms") + size("stem.unknown")
    )
    selected_translation = when(
        col("stands_alone") | is_keyword_stuffed, col("stem")
    ).otherwise(col("whole"))
    keys = keys.withColumn("reading", selected_translation).select(
        KEY, NAME, "count", "log_price", "reading.*"
    )
    has_no_tokens = size("terms") + size("unknown") == 0
    return keys.withColumn("id", when(has_no_tokens, col(KEY)).otherwise(col("id")))


def _translation_id() -> Column:
    return text_key(to_json(array(sort_array("terms"), "unknown"))).alias("id")
