"""Detection of renamed listings, which exact key matching treats as one product removed and another added."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from pricetide.functions import names
from pricetide.functions.pack_sizes import PACK_SIZE_PATTERN
from pricetide.functions.stamps import stamp_day
from pricetide.operators.graphs import greedy_matching
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.operators.similarity import mask_unshared_words, find_similar_sets
from pricetide.schemas import NAME, SHOP, SHOPS, RAW_TIMESTAMP
from pricetide.storage.workspace import materialize


def find_renamed_listings(
    feed: DataFrame, threshold: Fraction = Fraction(11, 20), max_gap_days: int = 2
) -> DataFrame:
    """Match titles that a shop stopped listing to the titles that replaced them.

    The new title must first appear up to `max_gap_days` after the old one's last day, have the same
    brand, and have a word Jaccard similarity of at least `threshold`. Each title has at most one
    successor and one predecessor, matched greedily by descending similarity.
    """
    roles = materialize(
        mask_unshared_words(
            materialize(_assign_roles(_get_listing_date_ranges(feed), max_gap_days)),
            "is_old",
        )
    )
    classes = roles.select(
        "class", "is_old", "words", explode("blocks").alias("block")
    ).distinct()
    set_columns = {
        "id": concat("class", col("block").cast("binary")),
        "tokens": array_distinct("words"),
    }
    classes = materialize(classes.withColumns(set_columns))
    candidates = (
        find_similar_sets(classes, threshold, across="is_old")
        .join(
            classes.select("id", "class", "words").toDF("id_a", "class_a", "old"),
            "id_a",
        )
        .join(
            classes.select("id", "class", "words").toDF("id_b", "class_b", "new"),
            "id_b",
        )
        .filter(_is_same_product(col("old"), col("new")))
    )
    return (
        greedy_matching(roles, candidates)
        .join(roles.select("id", "text", SHOP).toDF("id_a", "old_text", SHOP), "id_a")
        .join(
            roles.select("id", "text", "first_day").toDF(
                "id_b", "new_text", "renamed_on"
            ),
            "id_b",
        )
        .withColumns(
            {
                "old_key": names.text_key("old_text"),
                "new_key": names.text_key("new_text"),
            }
        )
        .select(
            SHOP,
            "old_key",
            "new_key",
            "old_text",
            "new_text",
            "renamed_on",
            "similarity",
        )
    )


def _assign_roles(listings: DataFrame, max_gap_days: int) -> DataFrame:
    """Emit each listing twice: as a new title on its first day, and as an old title on the days after its last.

    Shop, day and brand form the blocking keys in `blocks`, so only titles that could replace each other are compared.
    """
    gap_days = sequence(date_add("last_day", 1), date_add("last_day", max_gap_days))
    days = when(col("is_old"), gap_days).otherwise(array("first_day"))
    return listings.withColumn("is_old", explode(lit([False, True]))).withColumns(
        {
            "id": concat(
                names.text_key("text"), concat_ws(" ", SHOP, "is_old").cast("binary")
            ),
            "blocks": transform(
                days, lambda day: concat_ws(" ", SHOP, day, names.first_word("text"))
            ),
            "words": names.words("text"),
        }
    )


def _get_listing_date_ranges(feed: DataFrame) -> DataFrame:
    """Return the first and last crawl date of each non-empty key `text` per shop."""
    day = stamp_day(RAW_TIMESTAMP)
    titles = (
        feed.filter(col(SHOP).isin(*SHOPS))
        .groupBy(NAME, SHOP)
        .agg(F.min(day).alias("a"), F.max(day).alias("b"))
    )
    normalized = with_column_no_pushdown(titles, "text", names.key_text(NAME)).filter(
        col("text") != ""
    )
    return (
        normalized.groupBy("text", SHOP)
        .agg(F.min("a").alias("first_day"), F.max("b").alias("last_day"))
        .dropna()
    )


def _is_same_product(old_words: Column, new_words: Column) -> Column:
    """Check that words were only added, only dropped, or replaced after the size or model code, where slogans appear.

    Replacing an earlier word, such as the scent or the size itself, indicates a different product.
    """
    only_adds_or_drops = (
        least(
            size(array_except(old_words, new_words)),
            size(array_except(new_words, old_words)),
        )
        == 0
    )
    prefix_length = (
        array_position(
            zip_with(old_words, new_words, lambda a, b: a.eqNullSafe(b)), False
        )
        - 1
    )
    common_prefix = array_join(
        F.slice(old_words, 1, greatest(prefix_length, lit(0))), " "
    )
    return only_adds_or_drops | common_prefix.rlike(
        rf"(?: [a-z]\d+|{PACK_SIZE_PATTERN})\z"
    )
