"""An exact set similarity join that finds every similar pair without a cross join.

Tokens are ordered by ascending frequency. Two sets with enough overlap must have their first two
shared tokens in their prefixes, so sets are joined on pairs of prefix tokens (Wang, Li and Feng,
"Can we beat the prefix filtering?", 2012). Length, positional and bitmap filters then prune most
candidates inside the join, and the rest are verified against the full sets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from pricetide.functions.bitmaps import build_token_bitmap, overlap_upper_bound
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.operators.skew import join_lookup, tiled_join
from pricetide.session import create_small_df
from pricetide.storage.workspace import materialize

# Larger sets would generate too many token pairs, so they are joined on single prefix tokens instead.
MAX_PAIRED_SIZE = 24
# Larger sets have too many subsets to be linked by subset enumeration.
MAX_ENUMERATED_SIZE = 13


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, across: str | None = None, min_size: int = 1
) -> DataFrame:
    """Return all pairs within a block whose Jaccard similarity is at least `threshold`, which must exceed 1/2.

    `sets` has a unique `id`, a `block`, and `tokens`, a non-empty array without duplicates. If
    `across` names a boolean column, only sets that differ in it are paired, and `id_a` is the one
    where it is true; otherwise `id_a` is the smaller id. Pairs in which both sets are smaller than
    `min_size` are skipped. The result has `block`, `id_a`, `id_b`, `shared` and `similarity`.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("The threshold must be above 1/2 and at most 1")
    side = col(across) if across else lit(True)
    sets = sets.filter(F.size("tokens") >= math.ceil(threshold * min_size))
    sorted_sets = materialize(
        _sort_tokens_by_frequency(
            sets.select("id", "block", side.alias("side"), "tokens")
        )
    )
    pairs = (
        _find_candidate_pairs(
            sorted_sets,
            threshold,
            min_size,
            partner_side=~col("side") if across else col("side"),
        )
        .join(
            sorted_sets.select(
                col("id").alias("id_a"), col("tokens").alias("a"), "block", "side"
            ),
            "id_a",
        )
        .join(
            sorted_sets.select(col("id").alias("id_b"), col("tokens").alias("b")),
            "id_b",
        )
    )
    pairs = with_column_no_pushdown(pairs, "shared", F.size(array_intersect("a", "b")))
    total_size = F.size("a") + F.size("b")
    in_order = col("side") if across else col("id_a") < col("id_b")
    return pairs.filter(
        col("shared") >= required_overlap(total_size, threshold)
    ).select(
        "block",
        when(in_order, col("id_a")).otherwise(col("id_b")).alias("id_a"),
        when(in_order, col("id_b")).otherwise(col("id_a")).alias("id_b"),
        "shared",
        (col("shared") / (total_size - col("shared"))).alias("similarity"),
    )


def find_spanning_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return sparse edges (`block`, `id_a`, `id_b`) with the same connected components as `find_similar_sets`.

    Two sets are similar if they share a large enough subset, and then both are also similar to the
    smallest set containing that subset. Linking each set to that hub keeps the edge count linear in
    the number of sets, however many near-duplicates there are. Only large sets use the pairwise join.
    """
    mask_rows = [
        (size, size - count, sum(1 << position for position in omitted))
        for size in range(1, MAX_ENUMERATED_SIZE + 1)
        for count in range(size - math.ceil(threshold * size) + 1)
        for omitted in combinations(range(size), count)
    ]
    masks = broadcast(
        create_small_df(sets.sparkSession, mask_rows, "size int, shared int, mask int")
    )
    sorted_sets = sets.select(
        "id",
        "block",
        F.size("tokens").alias("size"),
        sort_array("tokens").alias("tokens"),
    )
    subset_tokens = [
        when(col("mask").bitwiseAND(1 << i) == 0, get("tokens", i))
        for i in range(MAX_ENUMERATED_SIZE)
    ]
    # Hash functions skip nulls, so equal subsets get the same hash whichever positions are masked.
    hash_columns = {
        f"hash{seed}": xxhash64(lit(seed), "block", *subset_tokens) for seed in range(2)
    }
    subsets = (
        sorted_sets.join(masks, "size")
        .withColumns(hash_columns)
        .select("id", "block", "size", "shared", *hash_columns)
    )

    hubs = subsets.groupBy(*hash_columns).agg(
        F.count("*").alias("holders"), F.min(struct("size", "id")).alias("hub")
    )
    is_similar = col("shared") >= required_overlap(
        col("size") + col("hub.size"), threshold
    )
    hub_matches = join_lookup(
        subsets, hubs.filter(col("holders") > 1), hash_columns
    ).filter(is_similar)
    edges = hub_matches.select(
        "block", col("id").alias("id_a"), col("hub.id").alias("id_b")
    ).filter("id_a != id_b")
    return edges.union(
        find_similar_sets(sets, threshold, min_size=MAX_ENUMERATED_SIZE + 1).select(
            *edges.columns
        )
    )


def mask_unshared_words(titles: DataFrame, across: str) -> DataFrame:
    """Replace `words` absent from the other side with numbered placeholders, and add an equivalence `class`.

    `titles` is a materialized table with a unique `id`, the array of `blocks` in which each title is
    compared, and the boolean column `across`. Like the words they replace, placeholders match nothing
    on the other side. Titles in one class, such as near-duplicates that differ in a seller's name,
    therefore have the same candidates and need only one search. Titles with no shared words are dropped.
    """
    occurrences = titles.select("id", across, "words", explode("blocks").alias("block"))
    occurrences = occurrences.select(
        "id", across, "block", explode("words").alias("word")
    )
    word_sides = occurrences.groupBy("block", "word").agg(
        (bool_or(across) & ~bool_and(across)).alias("on_both")
    )
    shared_words = join_lookup(
        occurrences, word_sides.filter("on_both"), ["block", "word"], "left_semi"
    )
    shared_words = shared_words.groupBy("id").agg(collect_set("word").alias("shared"))
    with_unshared = with_column_no_pushdown(
        titles.join(shared_words, "id"), "own", array_except("words", "shared")
    )

    def mask_word(word: Column) -> Column:
        position = array_position("own", word)
        return when(position == 0, word).otherwise(
            concat_ws(" ", col(across).cast("string"), position)
        )

    masked = with_unshared.withColumn("words", transform("words", mask_word)).drop(
        "shared", "own"
    )
    return masked.withColumn(
        "class", unhex(sha2(to_json(struct(across, "blocks", "words")), 256))
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by ascending frequency within the block, and add a `bitmap` of hashed tokens."""
    tokens = sets.withColumn("token", explode("tokens")).drop("tokens")
    with_counts = join_lookup(
        tokens, tokens.groupBy("block", "token").count(), ["block", "token"]
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    sorted_sets = with_counts.groupBy("id", "block", "side").agg(
        sorted_tokens.alias("tokens")
    )
    return sorted_sets.withColumn("bitmap", build_token_bitmap("tokens"))


def _find_candidate_pairs(
    sorted_sets: DataFrame, threshold: Fraction, min_size: int, partner_side: Column
) -> DataFrame:
    """Return distinct (`id_a`, `id_b`) pairs that may meet the threshold, with the smaller set first."""
    smaller = _build_prefix_signatures(
        sorted_sets, 2 * threshold / (1 + threshold), Fraction(1), col("side")
    )
    larger = _build_prefix_signatures(
        sorted_sets.filter(F.size("tokens") >= min_size),
        threshold,
        threshold,
        partner_side,
    )
    entry = struct("id", "bitmap", "size", "room")
    a = smaller.select("signature", entry.alias("a"))
    b = larger.select("signature", entry.alias("b"))
    min_overlap = required_overlap(col("a.size") + col("b.size"), threshold)
    is_candidate = (
        least("a.room", "b.room", overlap_upper_bound("a", "b")) >= min_overlap
    )
    in_size_order = struct("a.size", "a.id") < struct("b.size", "b.id")
    pairs = tiled_join(a, b, ["signature"], "a.id", "b.id").filter(
        is_candidate & in_size_order
    )
    return pairs.select(col("a.id").alias("id_a"), col("b.id").alias("id_b")).distinct()


def _build_prefix_signatures(
    sorted_sets: DataFrame,
    min_overlap_ratio: Fraction,
    min_size_ratio: Fraction,
    side: Column,
) -> DataFrame:
    """Return one row per prefix signature, for matches that share `min_overlap_ratio` of a set's tokens.

    Whether a pair joins on two tokens or one depends on its smaller set, whose size is at least
    `min_size_ratio` of this set's. `room` is the maximum overlap if the signature's tokens are the first shared.
    """
    size = F.size("tokens")
    max_unmatched = size - ceil_fraction(size, min_overlap_ratio)
    prefixes = sorted_sets.select(
        "*", explode(sequence(lit(0), max_unmatched)).alias("i")
    )
    use_single = (size == 1) | (size > MAX_PAIRED_SIZE)
    use_pairs = (size > 1) & (ceil_fraction(size, min_size_ratio) <= MAX_PAIRED_SIZE)
    i, j = col("i"), col("j")
    second_positions = sequence(
        when(use_single, i).otherwise(i + 1),
        when(use_pairs, max_unmatched + 1).otherwise(i),
    )
    return prefixes.withColumn("j", explode(second_positions)).select(
        xxhash64("block", side, get("tokens", i), get("tokens", j)).alias("signature"),
        "id",
        "bitmap",
        size.alias("size"),
        (size - j + (i < j).cast("int")).alias("room"),
    )


def required_overlap(total_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap for two sets whose sizes sum to `total_size` to meet the Jaccard `threshold`."""
    return ceil_fraction(total_size, threshold / (1 + threshold))


def ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Return `ceil(count * ratio)`, using integer arithmetic so that rounding errors drop no borderline pair."""
    scaled = count.cast("long") * ratio.numerator + ratio.denominator - 1
    return call_function("div", scaled, lit(ratio.denominator)).cast("int")
