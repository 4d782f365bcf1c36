"""Link Thai titles to the other shop's English title for the same product."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_size,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sort_array,
    struct,
    substring_index,
    to_json,
    try_divide,
    when,
)

from pricetide.functions.names import has_thai, name_key, text_key
from pricetide.functions.ordering import first_by
from pricetide.models import lexicon
from pricetide.operators.relational import first_per_key
from pricetide.operators.similarity import find_similar_sets
from pricetide.operators.skew import join_lookup, tiled_join
from pricetide.schemas import KEY, MAX_PRICE, NAME, PRICE, SHOP, SHOPS
from pricetide.storage.workspace import materialize

MIN_SIMILARITY = Fraction(11, 20)
# Minimum share of two titles' words that must match to link them.
MIN_SCORE = 0.5
# A word is treated as a product line name if at most this share of brands, or at most two brands, use it.
MAX_NAME_BRAND_SHARE = 0.05
# A translation hint from the feed must hold for at least this share of the brands using the word (minimum two).
MIN_HINT_SHARE = 0.5


def link_thai_titles(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per shop and raw title containing Thai script, with its `english_terms` and best English match.

    Translated titles are matched against the other shop's English titles of the same brand. Every
    differing word needs supporting evidence, so the link is null for a product that the other shop
    only sells in another scent or size.
    """
    log_price = avg(when(col(PRICE) <= MAX_PRICE, log(PRICE))).alias("log_price")
    titles = feed.filter(col(SHOP).isin(*SHOPS) & isnotnull(NAME)).groupBy(NAME, SHOP)
    titles = materialize(titles.agg(count("*").alias("count"), log_price))
    lexicon_df = lexicon.learn_lexicon(labels)
    translations = lexicon.translate_titles(titles.select(NAME).distinct(), lexicon_df)
    title_roles = materialize(
        _assign_roles(
            titles.withColumn("title_id", text_key(NAME)).join(translations, "title_id")
        )
    )
    return join_lookup(
        title_roles.filter("is_thai"),
        find_links(title_roles, lexicon_df),
        ["id"],
        "left",
    ).select(
        name_key(NAME).alias(KEY),
        NAME,
        SHOP,
        array_join("terms", " ").alias("english_terms"),
        name_key("linked_name").alias("linked_key"),
        "linked_name",
        "link_score",
    )


def find_links(title_roles: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Return the `linked_name` and `link_score` of each query `id` that has a match within its `block`.

    `title_roles` is a materialized table of titles translated with `lexicon_df` into `tokens` and `unknown`
    words, with their `count` and `log_price`. Rows marked `is_thai` are queries; the rest are targets.
    """
    # Deduplicate titles with the same translation. The canonical name is the most frequent one, preferring no Thai script.
    canonical_name = first_by(NAME, has_thai(NAME), -col("count"), NAME)
    log_price = first_by("log_price", -col("count"), NAME)
    token_sets = title_roles.groupBy("id", "block", "is_thai", "tokens", "unknown")
    token_sets = materialize(
        token_sets.agg(canonical_name.alias(NAME), log_price.alias("log_price"))
    )
    similar_pairs = find_similar_sets(
        token_sets.filter(F.size("tokens") > 0), MIN_SIMILARITY, "is_thai"
    ).select("id_a", "id_b")
    return _select_best_links(
        materialize(
            _filter_consistent_candidates(
                similar_pairs.union(_find_fallback_candidates(token_sets)).distinct(),
                token_sets,
            )
        ),
        token_sets,
        lexicon_df,
    )


def _assign_roles(titles: DataFrame) -> DataFrame:
    """Explode titles into query (`is_thai`) and target rows. An English title with a Thai slogan gets both."""
    roles = array_compact(
        array(when(has_thai(NAME), True), when(col("is_english"), False))
    )
    targets_first_shop = (col(SHOP) == SHOPS[0]) != col("is_thai")
    return (
        titles.withColumn("is_thai", explode(roles))
        .withColumn(
            "block", concat_ws(" ", targets_first_shop.cast("string"), get("terms", 0))
        )
        .withColumn("tokens", sort_array("terms"))
        .withColumn(
            "id", text_key(to_json(struct("block", "is_thai", "tokens", "unknown")))
        )
    )


def _find_fallback_candidates(token_sets: DataFrame) -> DataFrame:
    """Generate candidate pairs for titles with too many unknown words to reach the similarity threshold.

    Candidates are all titles with the same brand and size or model whose known words do not conflict.
    """
    size = array_max(F.filter("tokens", lambda term: term.contains(" ")))
    with_size = token_sets.withColumn(
        "size", coalesce(size, array_max(lexicon.terms_with_digits("tokens")))
    )
    join_keys = ["block", "size"]
    queries = with_size.filter(col("is_thai") & (F.size("unknown") > 0)).select(
        *join_keys, "id", _translation_struct()
    )
    targets = (
        with_size.filter("NOT is_thai")
        .select(*join_keys, "id", _translation_struct())
        .toDF(*join_keys, "id_b", "english")
    )
    pairs = tiled_join(
        queries.toDF(*join_keys, "id_a", "thai"), targets, join_keys, "id_a", "id_b"
    )
    return pairs.filter(_terms_compatible(col("thai"), col("english"))).select(
        "id_a", "id_b"
    )


def _filter_consistent_candidates(
    candidates: DataFrame, token_sets: DataFrame
) -> DataFrame:
    """Keep candidates whose known words do not conflict, and add the unmatched English words as `leftover`."""
    pairs = candidates.join(
        token_sets.select("id", _translation_struct(), "block").toDF(
            "id_a", "thai", "block"
        ),
        "id_a",
    )
    pairs = pairs.join(
        token_sets.select("id", _translation_struct(), NAME).toDF(
            "id_b", "english", "linked_name"
        ),
        "id_b",
    )
    thai, english = col("thai"), col("english")
    return pairs.filter(_terms_compatible(thai, english)).withColumn(
        "leftover", array_except(english["terms"], thai["terms"])
    )


def _translation_struct() -> Column:
    return struct(col("tokens").alias("terms"), "unknown", "log_price")


def _terms_compatible(thai: Column, english: Column) -> Column:
    return (
        least(
            lexicon.count_unmatched_terms(thai, english),
            lexicon.count_unmatched_terms(english, thai),
        )
        == 0
    )


def _select_best_links(
    pairs: DataFrame, token_sets: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    """Return the best `linked_name` and its `link_score`, from 0 to 1, for each Thai token set `id` with a valid candidate.

    An unknown word matches a `leftover` word through a translation hint or, if both are product line
    names, with a score that increases with phonetic similarity. Every Thai word must be matched unless
    the English title has no `leftover` words. Ties are broken by the smallest price difference.
    """
    brand_words = materialize(_find_brand_specific_words(token_sets))
    pairs = (
        pairs.join(_collect_evidence(pairs, token_sets, lexicon_df), "id_a", "left")
        .join(brand_words.toDF("id_a", "thai_names"), "id_a")
        .join(brand_words.toDF("id_b", "english_names"), "id_b")
    )
    thai = col("thai")
    english = col("english")
    leftover = col("leftover")
    hints = F.filter(
        coalesce("hints", array()),
        lambda hint: arrays_overlap(hint["meaning"], leftover),
    )
    hint_matches = array_intersect(leftover, flatten(hints["meaning"]))
    unmatched_thai_words = array_except(
        concat(thai["terms"], thai["unknown"]), concat(english["terms"], hints["term"])
    )
    unmatched_english_names = array_intersect(
        array_except(leftover, hint_matches), "english_names"
    )
    can_match_as_names = (
        F.size(array_except(unmatched_thai_words, "thai_names")) == 0
    ) & (F.size(unmatched_thai_words) <= F.size(unmatched_english_names))

    name_bigrams = lexicon.char_bigrams(array_join(unmatched_english_names, " "))
    phonetic_similarity = coalesce(
        try_divide(
            array_size(array_intersect(name_bigrams, "sounds")), F.size(name_bigrams)
        ),
        lit(0),
    )
    name_match_weight = (
        (1 + phonetic_similarity)
        / 2
        * least(F.size(unmatched_thai_words), F.size(unmatched_english_names))
    )
    match_weight = (
        F.size(english["terms"])
        - F.size(leftover)
        + F.size(hint_matches)
        + name_match_weight
    )
    score = match_weight / F.size(array_union(thai["terms"], english["terms"]))
    all_thai_words_matched = can_match_as_names & (
        F.size(hints) <= F.size(hint_matches)
    )
    valid_pairs = pairs.filter(
        (all_thai_words_matched | (F.size(leftover) == 0)) & (score >= MIN_SCORE)
    )
    price_gap = coalesce(
        F.abs(thai["log_price"] - english["log_price"]), lit(float("inf"))
    ).alias("gap")
    scored = valid_pairs.select(
        col("id_a").alias("id"), "linked_name", score.alias("link_score"), price_gap
    )
    return first_per_key(
        scored, ["id"], -col("link_score"), F.round("gap", 9), "linked_name"
    ).drop("gap")


def _collect_evidence(
    pairs: DataFrame, token_sets: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    """Return translation `hints` and transliterated bigrams (`sounds`) for the unknown words of each token set `id_a`.

    A hint is a `leftover` English word that consistently co-occurs with the unknown word across brands.
    """
    exploded_pairs = pairs.select(
        "block", "leftover", explode("thai.unknown").alias("term")
    )
    by_brand = exploded_pairs.withColumn("item", explode("leftover")).groupBy(
        "block", array("term").alias("source")
    )
    examples = materialize(
        by_brand.agg(collect_set("item").alias("target"), lit(1.0).alias("weight"))
    )
    unknown_terms = token_sets.select(
        col("id").alias("id_a"), explode("unknown").alias("term")
    )
    hints = join_lookup(
        unknown_terms,
        lexicon.learn_associations(examples, MIN_HINT_SHARE, min_count=2),
        ["term"],
    )
    hints = hints.groupBy("id_a").agg(
        collect_list(struct("term", "meaning")).alias("hints")
    )
    bigrams = unknown_terms.withColumn("term", explode(lexicon.char_bigrams("term")))
    transliterations = join_lookup(
        bigrams, lexicon.learn_transliterations(lexicon_df), ["term"]
    )
    return (
        transliterations.groupBy("id_a")
        .agg(flatten(collect_list("meaning")).alias("sounds"))
        .join(hints, "id_a", "full")
    )


def _find_brand_specific_words(token_sets: DataFrame) -> DataFrame:
    """Return each token set `id` with its words, in either language, that only a few brands use."""
    with_brand = token_sets.withColumn("brand", substring_index("block", " ", -1))
    max_brands = with_brand.agg(
        greatest(MAX_NAME_BRAND_SHARE * count_distinct("brand"), lit(2))
    ).scalar()
    occurrences = with_brand.select(
        "id", "brand", explode(concat("tokens", "unknown")).alias("word")
    )
    brand_counts = occurrences.groupBy("word").agg(
        count_distinct("brand").alias("brands")
    )
    brand_words = brand_counts.filter(col("brands") <= max_brands).withColumn(
        "name", col("word")
    )
    return (
        join_lookup(occurrences, brand_words, ["word"], "left")
        .groupBy("id")
        .agg(collect_list("name"))
    )
