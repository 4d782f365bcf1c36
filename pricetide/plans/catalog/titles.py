"""Fuzzy matching of titles that have different product keys."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    xxhash64,
)

from pricetide.functions import names
from pricetide.operators.graphs import connected_components, greedy_matching
from pricetide.operators.minhash import find_nearest_sets
from pricetide.operators.relational import with_column_no_pushdown, first_per_key
from pricetide.operators.similarity import (
    mask_unshared_words,
    find_similar_sets,
    find_spanning_edges,
)
from pricetide.operators.skew import join_lookup
from pricetide.schemas import KEY, NAME, SHOP, SHOPS
from pricetide.storage.workspace import materialize


def get_distinct_titles(feed: DataFrame) -> DataFrame:
    """Return one row per non-empty key `text`, with its key as `id` and a flag per shop (`in_01`, `in_02`)."""
    shop_flags = {
        f"in_0{number}": col(SHOP).eqNullSafe(shop)
        for number, shop in enumerate(SHOPS, start=1)
    }
    raw_titles = feed.groupBy(NAME).agg(
        *[bool_or(in_shop).alias(flag) for flag, in_shop in shop_flags.items()]
    )
    normalized = with_column_no_pushdown(
        raw_titles, "text", names.key_text(NAME)
    ).filter(col("text") != "")
    titles = normalized.groupBy("text").agg(
        *[bool_or(flag).alias(flag) for flag in shop_flags]
    )
    return materialize(titles.withColumn("id", names.text_key("text")))


def find_suffix_variants(feed: DataFrame, min_base_words: int = 3) -> DataFrame:
    """Return titles that only append words to another title, each with its shortest base title and the suffix.

    Each title's prefixes are matched against full titles with an equi-join. Prefixes are generated
    only for lengths that some base title has.
    """
    titles = get_distinct_titles(feed).select("id", names.words("text").alias("words"))
    word_count = size("words")
    bases = titles.filter(word_count >= min_base_words)
    base_keys = bases.groupBy(_hash_words("words").alias("digest")).agg(
        F.min("id").alias("base_key")
    )
    with_lengths = titles.withColumn(
        "lengths", bases.agg(collect_set(word_count)).scalar()
    )
    prefixes = with_lengths.withColumn(
        "length", explode(F.filter("lengths", lambda length: length < word_count))
    )
    prefixes = prefixes.select(
        "id", "length", _hash_words(F.slice("words", 1, col("length"))).alias("digest")
    )
    shortest_bases = first_per_key(
        join_lookup(prefixes, base_keys, ["digest"]).drop("digest"), ["id"], "length"
    )
    suffix = array_join(F.slice("words", col("length") + 1, word_count), " ")
    return shortest_bases.join(titles, "id").select(
        col("id").alias("variant_key"), "base_key", suffix.alias("suffix")
    )


def find_similar_pairs(
    feed: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return all pairs of titles within a brand whose word Jaccard similarity is at least `threshold`."""
    pairs = find_similar_sets(
        with_block_and_tokens(get_distinct_titles(feed)), threshold
    )
    return pairs.select("id_a", "id_b", "shared", "similarity").toDF(
        "key_a", "key_b", "shared_words", "similarity"
    )


def build_product_groups(
    feed: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Group similar titles into connected components, blocking on brand and on all words that contain digits.

    Titles with identical word sets are deduplicated first, so duplicates never generate pairs,
    however many there are.
    """
    titles = with_block_and_tokens(get_distinct_titles(feed)).withColumn(
        "tokens", sort_array("tokens")
    )
    numeric_tokens = F.filter("tokens", lambda word: word.rlike(r"\d"))
    titles = titles.withColumn("block", concat_ws(" ", "block", numeric_tokens))
    titles = titles.withColumnRenamed("id", KEY).withColumn(
        "id", _hash_words(array_prepend("tokens", col("block")))
    )
    edges = find_spanning_edges(
        materialize(titles.select("id", "block", "tokens").distinct()), threshold
    )

    labelled = titles.join(connected_components(edges), "id", "left")
    labelled = labelled.select(KEY, coalesce("component", "id").alias("component"))
    groups = labelled.groupBy("component").agg(
        F.min(KEY).alias("group_key"), count("*").alias("group_size")
    )
    return join_lookup(labelled, groups, ["component"]).drop("component")


def match_one_to_one(
    feed: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match titles one-to-one across the two shops: exact matches first, then greedily by descending similarity.

    A title listed in both shops always matches itself, so only the remaining titles are compared.
    """
    titles = get_distinct_titles(feed)
    exact_matches = titles.filter(col("in_01") & col("in_02")).select(
        "id", "id", lit(1.0)
    )
    unmatched = with_block_and_tokens(titles.filter(col("in_01") != col("in_02")))
    unmatched = unmatched.select(
        "id", "in_01", array("block").alias("blocks"), col("tokens").alias("words")
    )
    members = materialize(mask_unshared_words(unmatched, "in_01"))
    classes = members.select("class", "in_01", col("blocks")[0], "words").toDF(
        "id", "in_01", "block", "tokens"
    )
    candidates = find_similar_sets(classes.distinct(), threshold, across="in_01")
    fuzzy_matches = greedy_matching(
        members, candidates.withColumnsRenamed({"id_a": "class_a", "id_b": "class_b"})
    )
    return fuzzy_matches.union(exact_matches).toDF("key_01", "key_02", "similarity")


def find_nearest_names(feed: DataFrame, threshold: float = 0.7) -> DataFrame:
    """For titles listed only in the first shop, find the second shop's nearest title by character trigrams."""
    trigrams = regexp_extract_all("text", lit("(?s)(?=(...))."), 1)
    tokens = array_distinct(transform(trigrams, lambda trigram: xxhash64(trigram)))
    titles = get_distinct_titles(feed).filter(
        (F.length("text") >= 3) & (col("in_01") | col("in_02"))
    )
    sets = materialize(
        titles.select("id", (~col("in_02")).alias("is_probe"), tokens.alias("tokens"))
    )
    return find_nearest_sets(sets, threshold).toDF("key_01", "key_02", "similarity")


def with_block_and_tokens(titles: DataFrame) -> DataFrame:
    """Add the similarity join inputs derived from `text`: its brand as `block` and its distinct words as `tokens`."""
    return titles.withColumns(
        {
            "block": names.first_word("text"),
            "tokens": array_distinct(names.words("text")),
        }
    )


def _hash_words(words: Column | str) -> Column:
    """Hash a list of words to a fixed-size key. The result is non-nullable, so joins skip the null check."""
    return coalesce(names.text_key(array_join(words, " ")), lit(b""))
