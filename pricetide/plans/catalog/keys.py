"""Key collisions and character loss from name cleaning. Rows are grouped by raw title first, so each is cleaned once."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
)

from pricetide.functions import names
from pricetide.functions.ordering import first_by
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.operators.skew import join_lookup
from pricetide.schemas import INGEST_DATE, KEY, NAME

NUMBER_PATTERN = r"\d+(?:\.\d+)?"


def build_hash_crosswalk(feed: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Map the raw-name hash in exported files to the product key, so that exports can be joined to the price table."""
    titles = (
        feed.filter(isnotnull(NAME))
        .groupBy(NAME)
        .agg(
            count("*").alias("row_count"),
            F.min(INGEST_DATE).alias("first_date"),
            F.max(INGEST_DATE).alias("last_date"),
        )
        .withColumn(KEY, names.name_key(NAME))
    )
    stored_keys = (
        stored_prices.select(KEY).distinct().withColumn("is_stored", lit(True))
    )
    return join_lookup(titles, stored_keys, [KEY], "left").select(
        names.raw_hash(NAME).alias("raw_hash"),
        NAME,
        names.key_to_hex(KEY).alias("name_key"),
        "row_count",
        "first_date",
        "last_date",
        isnotnull("is_stored").alias("is_stored"),
    )


def find_key_collisions(feed: DataFrame) -> DataFrame:
    """Return keys shared by multiple raw titles. `numbers_differ` flags harmful collisions, such as 1.5L and 15L."""
    numbers = array_join(regexp_extract_all(NAME, lit(NUMBER_PATTERN), 0), " ")
    titles = _count_titles(feed).withColumns(
        {"key_text": names.key_text(NAME), "numbers": numbers}
    )
    key_stats = titles.groupBy("key_text").agg(
        count("*").alias("name_count"),
        F.sum("count").alias("row_count"),
        first_by(NAME, -col("count"), NAME).alias("top_name"),
        (F.min("numbers") != F.max("numbers")).alias("numbers_differ"),
    )
    return key_stats.filter(col("name_count") > 1).select(
        names.text_key("key_text").alias(KEY), "*"
    )


def count_dropped_characters(feed: DataFrame) -> DataFrame:
    """Count the occurrences, affected rows and affected titles for each character that the name filter drops."""
    pattern = names.dropped_character_pattern(
        names.PARENTHESES + string.ascii_uppercase
    )
    titles = with_column_no_pushdown(
        _count_titles(feed), "dropped", regexp_extract_all(NAME, lit(pattern), 0)
    )
    characters = titles.select(
        "count",
        array_join("dropped", "").alias("text"),
        explode(array_distinct("dropped")).alias("character"),
    )
    occurrences_in_title = length("text") - length(replace("text", "character"))
    return characters.groupBy(F.ascii("character").alias("code_point")).agg(
        F.sum(occurrences_in_title * col("count")).alias("occurrences"),
        F.sum("count").alias("row_count"),
        count("*").alias("name_count"),
    )


def _count_titles(feed: DataFrame) -> DataFrame:
    return feed.filter(isnotnull(NAME)).groupBy(NAME).count()
