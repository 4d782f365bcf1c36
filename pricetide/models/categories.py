"""Unsupervised, language-independent product categorization from titles.

A word for a product type, such as "shampoo", occurs with the same few pack sizes across brands, whereas
a scent or slogan occurs with all sizes. Category words are identified by this size concentration and
clustered by pack size and price level. This groups "night" with "cream", and both with their Thai
equivalent, without a dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exp,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
)

from pricetide.functions.names import clean_name, name_key
from pricetide.functions.ordering import first_by
from pricetide.models.lexicon import with_terms
from pricetide.operators.graphs import connected_components
from pricetide.operators.medians import exact_median
from pricetide.operators.skew import join_lookup, tiled_join
from pricetide.plans.prices import series
from pricetide.schemas import KEY, NAME, PRICE
from pricetide.storage.workspace import materialize

UNCATEGORIZED = "other"

# Word weights in longer titles are normalized to sum to this value.
TYPICAL_WORD_COUNT = 10
# Smoothing for a word's concentration: a pseudo-count of occurrence pairs that differ in size.
DAMPING = 40
# Minimum ratio of a category word's concentration to the catalog baseline.
MIN_LIFT = 4
# Minimum share of a category's products for a size to count as typical.
MIN_SIZE_SHARE = 0.05
# Minimum size and price similarity, from 0 to 1, for two words to share a category.
MIN_WORD_SIMILARITY = 0.75


def categorize_products(feed: DataFrame) -> DataFrame:
    """Return each priced product's `category`, typical price, and price relative to the category median.

    `category_word` is the word that determined the category. A title without one gets the most likely
    category for its pack size and price, falling back to 'other' with a null relative price.
    """
    products = materialize(_summarize_products(feed))
    # Some sellers append long keyword lists, so down-weight long titles and words that appear late.
    weight = (
        TYPICAL_WORD_COUNT / greatest(F.size("words"), lit(TYPICAL_WORD_COUNT))
    ).alias("weight")
    occurrences = products.select(
        "*", weight, posexplode("words").alias("position", "category_word")
    )
    vocabulary = _cluster_words(
        materialize(_compute_word_slot_stats(products, occurrences))
    )
    word_score = col("concentration") / sqrt(col("position") + 2)
    best_category = first_by(
        struct("category", "category_word"), -word_score, "category_word"
    )
    assignments = (
        join_lookup(occurrences, vocabulary, ["category_word"])
        .groupBy(KEY)
        .agg(best_category.alias("choice"))
    )
    categorized = materialize(
        products.join(assignments.select(KEY, "choice.*"), KEY, "left")
    )

    imputed = categorized.join(
        _infer_missing_categories(categorized), KEY, "left"
    ).withColumn("category", coalesce("category", "guess"))
    labeled = join_lookup(
        imputed, _label_categories(categorized), ["category"], "left"
    ).select(
        KEY,
        NAME,
        coalesce("label", "category", lit(UNCATEGORIZED)).alias("category"),
        "category_word",
        F.round(exp("log_price"), 4).alias("typical_price"),
    )
    return _with_relative_price(materialize(labeled))


def _with_relative_price(products: DataFrame) -> DataFrame:
    categorized = products.filter(col("category") != UNCATEGORIZED)
    medians = exact_median(
        categorized, ["category"], "typical_price", "category_median_price"
    )
    relative_price = try_divide("typical_price", "category_median_price").alias(
        "relative_price"
    )
    with_medians = join_lookup(products, medians, ["category"], "left")
    return with_medians.select(
        *products.columns, "category_median_price", relative_price
    )


def _summarize_products(feed: DataFrame) -> DataFrame:
    """Return each product's most frequent title, mean `log_price`, `brand`, other `words`, and size or model `slot`."""
    titles = (
        series.offers(feed)
        .groupBy(NAME)
        .agg(count("*").alias("rows"), F.sum(log(PRICE)).alias("log_sum"))
    )
    products = titles.groupBy(name_key(NAME).alias(KEY)).agg(
        first_by(NAME, -col("rows"), NAME).alias(NAME),
        (F.sum("log_sum") / F.sum("rows")).alias("log_price"),
    )
    size = try_element_at(F.filter("terms", lambda term: term.rlike(r"\d")), lit(-1))
    return with_terms(products).select(
        KEY,
        clean_name(NAME).alias(NAME),
        "log_price",
        get("terms", 0).alias("brand"),
        F.filter(
            "terms", lambda term, position: (position > 0) & ~term.rlike(r"\d")
        ).alias("words"),
        size.alias("slot"),
    )


def _compute_word_slot_stats(products: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each high-concentration `word` with its `strength`, and its occurrence `share` and price `level` per `slot`."""
    support = F.sum("brands")
    concentration = F.sum(col("brands") * (col("brands") - 1)) / (
        support * (support - 1) + DAMPING
    )
    by_slot = products.dropna(subset="slot").groupBy("slot")
    baseline = (
        by_slot.agg(count_distinct("brand").cast("double").alias("brands"))
        .agg(concentration)
        .scalar()
    )

    word_slot_stats = materialize(
        occurrences.dropna(subset="slot")
        .groupBy(col("category_word").alias("word"), "slot", "brand")
        .agg(F.max("weight").alias("weight"), avg("log_price").alias("level"))
        .groupBy("word", "slot")
        .agg(F.sum("weight").alias("brands"), avg("level").alias("level"))
    )
    word_stats = word_slot_stats.groupBy("word").agg(
        support.alias("support"), concentration.alias("concentration")
    )
    strength = struct(F.round(col("support") * col("concentration") ** 2, 9), "word")
    return join_lookup(
        word_slot_stats,
        word_stats.filter(col("concentration") > MIN_LIFT * baseline),
        ["word"],
    ).withColumns({"share": col("brands") / col("support"), "strength": strength})


def _cluster_words(word_slot_stats: DataFrame) -> DataFrame:
    """Cluster each word with its most similar higher-`strength` word; a cluster's strongest word is its `category`.

    Similarity is the share of the word's occurrences in one of the stronger word's typical sizes,
    penalized by their price difference at those sizes. It is 0 without a common size, so candidate
    pairs come from a self-join on `slot`.
    """
    left = word_slot_stats.select("slot", "word", "share", "level", "strength")
    right = left.toDF("slot", "leader", "its_share", "its_level", "its_strength")
    pairs = tiled_join(left, right, ["slot"], "word", "leader")
    overlap = col("share") * least(col("its_share") / MIN_SIZE_SHARE, lit(1.0))
    price_gap = F.sum(overlap * (col("its_level") - col("level")))
    by_pair = pairs.filter(col("its_strength") > col("strength")).groupBy(
        "word", "leader"
    )
    similarities = by_pair.agg(
        (F.sum(overlap) * exp(-(price_gap**2))).alias("likeness")
    )
    edges = similarities.filter(col("likeness") >= MIN_WORD_SIMILARITY).groupBy("word")
    edges = edges.agg(first_by("leader", -col("likeness"), "leader")).toDF(
        "id_a", "id_b"
    )

    words = word_slot_stats.select("word", "concentration", "strength").distinct()
    words = words.join(
        connected_components(edges).toDF("word", "group"), "word", "left"
    )
    words = words.withColumn("group", coalesce("group", "word"))
    clustered = join_lookup(
        words,
        words.groupBy("group").agg(F.max("strength")["word"].alias("category")),
        ["group"],
    )
    return clustered.select(
        col("word").alias("category_word"), "category", "concentration"
    )


def _label_categories(products: DataFrame) -> DataFrame:
    """Label each category with the words found in more than half of its titles, ordered by mean position."""
    products = products.filter(isnotnull("category"))
    words = products.select(
        "category", posexplode("words").alias("position", "word")
    ).groupBy("category", "word")
    words = words.agg(count("*").alias("uses"), avg("position").alias("position"))
    word_counts = join_lookup(words, products.groupBy("category").count(), ["category"])
    majority_words = word_counts.filter(2 * col("uses") > col("count"))
    label = array_join(
        sort_array(collect_list(struct("position", "word")))["word"], " "
    )
    return majority_words.groupBy("category").agg(label.alias("label"))


def _infer_missing_categories(products: DataFrame) -> DataFrame:
    """Infer the most likely category from size and price for products without a category word."""
    category_stats = products.dropna(subset=["slot", "category"]).groupBy(
        "slot", col("category").alias("guess")
    )
    category_stats = category_stats.agg(
        count("*").alias("products"), avg("log_price").alias("usual")
    )
    candidates = join_lookup(
        products.filter(isnull("category")), category_stats, ["slot"]
    )
    cost = (col("log_price") - col("usual")) ** 2 - log("products") / 2
    return candidates.groupBy(KEY).agg(first_by("guess", cost, "guess").alias("guess"))
