"""Learn a lexicon of title terms from title pairs manually labeled as the same product.

Similar pairs identify filler terms, such as slogans, which often appear on only one side.
Cross-language pairs provide Thai-to-English translations through term co-occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from pricetide.functions.names import THAI_CHAR_PATTERN, has_thai, text_key
from pricetide.functions.pack_sizes import PACK_SIZE_PATTERN, to_ascii_digits, pack_size
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.schemas import NAME
from pricetide.storage.workspace import materialize

TERM_PATTERN = rf"\d++(?:[.-][a-z0-9]++)++|[a-z0-9]++|{THAI_CHAR_PATTERN}++\d*+"

# A term is filler if an otherwise similar title lacks it in at least this share of its pairs (minimum two).
MIN_FILLER_SHARE = 0.25
# Minimum share of a Thai term's pairs in which a translation must co-occur with it.
MIN_TRANSLATION_SHARE = 0.6
# One Thai sound can have several English spellings, so character bigrams use a lower threshold.
MIN_TRANSLITERATION_SHARE = 0.3


def with_terms(
    titles: DataFrame, name_col: str = NAME, terms_col: str = "terms"
) -> DataFrame:
    """Add an array of each raw title's distinct terms in order, ending with its pack size in base units, e.g. `1500 ml`."""
    titles = with_column_no_pushdown(
        titles,
        terms_col,
        regexp_replace(lower(to_ascii_digits(name_col)), r"[(\p{Cf}]", ""),
    )
    titles = with_column_no_pushdown(titles, "_size", pack_size(terms_col))
    size = concat(
        call_function("format_number", "_size.quantity", lit("0.###")),
        lit(" "),
        "_size.base_unit",
    )
    words = regexp_extract_all(
        regexp_replace(terms_col, PACK_SIZE_PATTERN, " "), lit(TERM_PATTERN), 0
    )
    all_terms = array_compact(array_append(words, size))
    return with_column_no_pushdown(titles, terms_col, array_distinct(all_terms)).drop(
        "_size"
    )


def learn_lexicon(labels: DataFrame) -> DataFrame:
    """Return one row per learned `term` with its `meaning`: English terms for a Thai term, or an empty array for filler."""
    pairs = (
        labels.filter("same_product").select("name_01", "name_02").dropna().distinct()
    )
    pairs = with_terms(with_terms(pairs, "name_01", "a"), "name_02", "b")
    min_length = least(F.size("a"), F.size("b"))
    max_length = greatest(F.size("a"), F.size("b"))
    # Pairs with no terms in common, not even the brand, are mislabeled.
    pairs = pairs.filter(arrays_overlap("a", "b"))
    # Down-weight pairs of very different lengths, since keyword stuffing would make real words look like filler.
    weight = least(3 * min_length / max_length, lit(1.0)) ** 2
    is_similar = 2 * F.size(array_intersect("a", "b")) > min_length
    pairs = materialize(
        pairs.select("a", "b", is_similar.alias("are_alike"), weight.alias("weight"))
    )
    entries = _learn_filler_terms(pairs).unionByName(
        _learn_translations(pairs.filter(~col("are_alike")))
    )
    return materialize(entries.groupBy("term").agg(F.min("meaning").alias("meaning")))


def learn_transliterations(lexicon: DataFrame) -> DataFrame:
    """Learn a character bigram lexicon for product names that are transliterated into Thai and absent from labeled pairs."""
    single_word_entries = lexicon.filter(F.size("meaning") == 1)
    bigrams = single_word_entries.select(
        char_bigrams("term").alias("source"),
        char_bigrams(get("meaning", 0)).alias("target"),
    )
    return _drop_ambiguous_terms(
        learn_associations(
            bigrams.withColumn("weight", lit(1.0)), MIN_TRANSLITERATION_SHARE
        )
    )


def translate_titles(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Translate distinct raw titles using the lexicon.

    Returns each title's `title_id`, its English `terms` with filler removed, its `unknown`
    (out-of-vocabulary) Thai terms, and `is_english`, which is true if all Thai terms were filler.
    """
    terms = with_terms(titles).select(
        text_key(NAME).alias("title_id"), posexplode_outer("terms").alias("at", "term")
    )
    is_thai = has_thai("term")
    translation = coalesce("meaning", when(~is_thai, array("term")), array())
    ordered_translations = sort_array(
        collect_list(struct("at", translation.alias("meaning")))
    )["meaning"]
    return (
        terms.join(lexicon, "term", "left")
        .groupBy("title_id")
        .agg(
            array_distinct(flatten(ordered_translations)).alias("terms"),
            sort_array(
                collect_list(when(is_thai & isnull("meaning"), col("term")))
            ).alias("unknown"),
            (count_if(is_thai & ~F.size("meaning").eqNullSafe(0)) == 0).alias(
                "is_english"
            ),
        )
    )


def count_unmatched_terms(title: Column, other: Column) -> Column:
    """Count the translated terms of `title` missing from `other`, allowing each unknown term of `other` to match one."""
    return greatest(
        F.size(array_except(title["terms"], other["terms"])) - F.size(other["unknown"]),
        lit(0),
    )


def terms_with_digits(terms: Column | str) -> Column:
    """Return the sorted terms that contain a digit: pack sizes, strengths and model codes."""
    return sort_array(F.filter(terms, lambda term: term.rlike(r"\d")))


def char_bigrams(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(r"(?=(\S\S))."), 1))


def learn_associations(
    examples: DataFrame, min_share: float, min_count: float = 0
) -> DataFrame:
    """Return each `term` in the `source` arrays with its `term_count` and its associated `target` items as `meaning`.

    Counts are weighted by `weight`. An item must co-occur with the term at least `min_count` times and in
    at least `min_share` of its examples. The Dice coefficient then filters out items that are common overall.
    """
    weighted_count = F.round(F.sum("weight"), 9)
    source_terms = examples.select(explode("source").alias("term"), "target", "weight")
    cooccurrences = (
        source_terms.withColumn("item", explode("target"))
        .groupBy("term", "item")
        .agg(weighted_count.alias("count"))
    )
    term_counts = source_terms.groupBy("term").agg(weighted_count.alias("term_count"))
    item_counts = (
        examples.withColumn("item", explode("target"))
        .groupBy("item")
        .agg(weighted_count.alias("item_count"))
    )
    is_frequent = col("count") >= greatest(
        min_share * col("term_count"), lit(min_count)
    )
    frequent_pairs = cooccurrences.join(term_counts, "term").filter(is_frequent)
    dice = 2 * col("count") / (col("term_count") + col("item_count"))
    scored = frequent_pairs.join(item_counts, "item").withColumn(
        "best", F.max(dice).over(Window.partitionBy("term"))
    )
    associations = scored.filter(dice > col("best") / 2)
    return associations.groupBy("term", "term_count").agg(
        sort_array(collect_list("item")).alias("meaning")
    )


def _learn_filler_terms(pairs: DataFrame) -> DataFrame:
    pairs = pairs.withColumn("shared", array_intersect("a", "b"))
    terms = pairs.withColumn("term", explode(array_union("a", "b")))
    unmatched_weight = F.sum(
        when(col("are_alike") & ~array_contains("shared", col("term")), col("weight"))
    )
    is_filler = unmatched_weight >= greatest(MIN_FILLER_SHARE * F.sum("weight"), lit(2))
    filler_flags = terms.groupBy("term").agg(is_filler.alias("filler"))
    is_size = col("term").contains(" ")
    return filler_flags.filter(col("filler") & ~is_size).select(
        "term", array().cast("array<string>").alias("meaning")
    )


def _learn_translations(pairs: DataFrame) -> DataFrame:
    directions = [
        struct(
            F.filter(array_except(thai_col, english_col), has_thai).alias("source"),
            F.filter(
                array_except(english_col, thai_col), lambda term: ~has_thai(term)
            ).alias("target"),
        )
        for thai_col, english_col in ("ab", "ba")
    ]
    examples = pairs.select(inline(array(*directions)), "weight").filter(
        F.size("source") > 0
    )
    return _drop_ambiguous_terms(learn_associations(examples, MIN_TRANSLATION_SHARE))


def _drop_ambiguous_terms(associations: DataFrame) -> DataFrame:
    """Drop terms with more associated items than examples, since any of the items could be the translation."""
    return associations.filter(F.size("meaning") <= col("term_count")).drop(
        "term_count"
    )
