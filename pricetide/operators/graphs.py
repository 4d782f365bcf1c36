"""Connected components and greedy matching over edges (`id_a`, `id_b`), using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    rank,
    struct,
    substring,
    when,
    xxhash64,
)

from pricetide.operators.relational import first_per_key, union_batches
from pricetide.operators.skew import join_lookup, number_rows
from pricetide.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `id` and `component` of every node in `edges`. A component is labeled with one member's id.

    Each iteration merges every node into the node with the smallest hash within two hops and contracts
    the edges accordingly. Stars and cliques converge in one iteration. Because the hash is reseeded each
    iteration, any other graph shrinks by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = materialize(edges.select("id_a", "id_b"))
    merge_steps = []
    while not merge_steps or not edges.isEmpty():
        merge_steps.append(
            materialize(_find_merge_targets(edges, seed=len(merge_steps)))
        )
        edges = materialize(_contract_edges(edges, merge_steps[-1]))

    labels = merge_steps.pop()
    while merge_steps:
        joined = merge_steps.pop().join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = materialize(
            joined.select("id", coalesce("final", "component").alias("component"))
        )
    return labels


def greedy_matching(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the greedy one-to-one matching, taking pairs by descending `similarity`, then `id_a`, then `id_b`.

    Nodes with the same candidates are passed as one class. `members` has each node's unique `id` (a binary
    hash) and its `class`. `edges` connects left and right classes as `class_a`, `class_b`, `similarity`.

    A mutual best match is always part of the result, so each iteration accepts all such pairs. Tied
    nodes would yield only one pair per iteration, so they are grouped into queues and paired by rank.
    """
    directions = [
        struct(
            col(src_col).alias("class"),
            col(dst_col).alias("other"),
            lit(src_col == "class_a").alias("is_left"),
        )
        for src_col, dst_col in (("class_a", "class_b"), ("class_b", "class_a"))
    ]
    directed_edges = materialize(edges.select(inline(array(*directions)), "similarity"))
    unmatched = members.select("id", "class")
    matches = [
        unmatched.select("id", "id", lit(0.0))
        .toDF("id_a", "id_b", "similarity")
        .limit(0)
    ]
    while True:
        unmatched = materialize(unmatched.join(directed_edges, "class", "left_semi"))
        heads = unmatched.groupBy("class").agg(F.min("id")).toDF("other", "head")
        directed_edges = materialize(
            directed_edges.drop("head")
            .join(unmatched, "class", "left_semi")
            .join(heads, "other")
        )
        if directed_edges.isEmpty():
            return union_batches(matches)
        matches.append(
            materialize(
                _paired_by_rank(
                    materialize(unmatched.join(_assign_queues(directed_edges), "class"))
                )
            )
        )
        unmatched = unmatched.join(
            matches[-1].select(explode(array("id_a", "id_b")).alias("id")),
            "id",
            "left_anti",
        )


def _assign_queues(directed_edges: DataFrame) -> DataFrame:
    """Assign each `class` a `queue`, shared by all classes that have the same best candidates.

    `partner` is the queue containing the top candidate. Its nodes are preferred for ids below `until`.
    """
    digests = [
        bit_xor(xxhash64(lit(seed), "other", "similarity")).alias(f"hash{seed}")
        for seed in range(2)
    ]
    similarity_levels = directed_edges.groupBy("class", "is_left", "similarity").agg(
        struct(*digests).alias("queue")
    )
    queues = materialize(
        first_per_key(similarity_levels, ["class"], -col("similarity"))
    )
    partners = queues.select("class", "queue").toDF("other", "partner")
    best_edges = directed_edges.join(queues, ["class", "similarity"]).join(
        partners, "other"
    )
    queue_window = Window.partitionBy("queue").orderBy("head")
    heads = best_edges.groupBy("queue", "partner").agg(F.min("head").alias("head"))
    ranked_partners = heads.withColumn("choice", rank().over(queue_window))
    top_two = ranked_partners.filter(col("choice") <= 2).withColumn(
        "until", lead("head").over(queue_window)
    )
    return queues.join(
        top_two.filter(col("choice") == 1).select("queue", "partner", "until"), "queue"
    )


def _paired_by_rank(waiting: DataFrame) -> DataFrame:
    """Pair the nodes of mutually preferred queues in id order, stopping at either queue's `until` bound."""
    ranked = number_rows(
        waiting.withColumn("chunk", substring("id", 1, 1)),
        ["queue"],
        "chunk",
        "id",
        "rank",
    )
    is_left = col("is_left")
    queue_pair = when(is_left, array("queue", "partner")).otherwise(
        array("partner", "queue")
    )
    node = struct("id", "until")
    side_aggs = [
        F.max(when(is_left, node)).alias("a"),
        F.max(when(~is_left, node)).alias("b"),
    ]
    a, b = col("a"), col("b")
    candidates = (
        ranked.groupBy(queue_pair, "rank", "similarity")
        .agg(*side_aggs)
        .filter(a.isNotNull() & b.isNotNull())
    )
    matches = candidates.filter(
        (a["until"].isNull() | (b["id"] < a["until"]))
        & (b["until"].isNull() | (a["id"] < b["until"]))
    )
    return matches.select(a["id"].alias("id_a"), b["id"].alias("id_b"), "similarity")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.toDF("id", "other").union(edges.select("id_b", "id_a"))
    hashed_endpoints = [
        struct(xxhash64(id_col, lit(seed)).alias("hash"), col(id_col).alias("id"))
        for id_col in ("id", "other")
    ]
    neighborhood_min = directed_edges.groupBy("other").agg(
        F.min(least(*hashed_endpoints)).alias("offer")
    )
    return (
        join_lookup(directed_edges, neighborhood_min, ["other"])
        .groupBy("id")
        .agg(F.min("offer")["id"].alias("component"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabeled = edges.join(merge_targets.toDF("id_a", "a"), "id_a").join(
        merge_targets.toDF("id_b", "b"), "id_b"
    )
    cross_edges = relabeled.filter(col("a") != col("b"))
    return cross_edges.select(
        least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b")
    ).distinct()
