"""Compare the similarity and graph operators with brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql.functions import transform, xxhash64

from pricetide.operators import graphs
from pricetide.operators.graphs import connected_components, greedy_matching
from pricetide.operators.minhash import find_nearest_sets
from pricetide.operators.similarity import find_similar_sets, find_spanning_edges
from pricetide.plans.catalog import queries
from pricetide.plans.catalog.titles import match_one_to_one
from pricetide.plans.cleaning import with_hex_keys
from pricetide.schemas import RAW_SCHEMA, SHOPS
from pricetide.session import create_small_df
from tests.support import assert_rows, get_dataset_path, rows, select


def jaccard(a, b) -> Fraction:
    return Fraction(len(a & b), len(a | b))


def generate_similar_sets(seed: int) -> list[set[str]]:
    """Generate token sets of varying sizes, each with several variants near the similarity thresholds."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(70)]
    sets = []
    for size in [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        9,
        10,
        12,
        13,
        14,
        16,
        20,
        23,
        24,
        25,
        27,
        33,
        41,
    ]:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(8):
            num_retained = size - rng.randint(0, size // 4)
            num_added = rng.randint(0, (size + 2) // 4)
            sets.append(
                set(
                    rng.sample(base_tokens, num_retained)
                    + rng.sample(vocabulary, num_added)
                )
            )
    return sets


def create_token_sets_df(spark, sets):
    records = [
        (set_id, set_id % 7 == 0, set_id % 2 == 0, sorted(tokens))
        for set_id, tokens in enumerate(sets)
    ]
    return create_small_df(
        spark, records, "id int, block boolean, is_even boolean, tokens array<string>"
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (a % 7 == 0) == (b % 7 == 0) and jaccard(sets[a], sets[b]) >= threshold
    ]


def find_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


def match_greedily(candidates):
    """Return the greedy matching of (left, right, ...) rows, which must be sorted by priority."""
    matches = []
    for row in candidates:
        if all(row[0] != match[0] and row[1] != match[1] for match in matches):
            matches.append(row)
    return matches


@pytest.mark.parametrize(
    "threshold", [Fraction(11, 20), Fraction(3, 5), Fraction(7, 10), Fraction(1)]
)
def test_find_similar_sets_matches_brute_force(spark, threshold):
    sets = generate_similar_sets(seed=1)
    pairs = brute_force_similar_pairs(sets, threshold)
    expected = [
        (a, b, len(sets[a] & sets[b]), float(jaccard(sets[a], sets[b])))
        for a, b in pairs
    ]
    assert_rows(
        find_similar_sets(create_token_sets_df(spark, sets), threshold).drop("block"),
        expected,
    )


def test_find_similar_sets_across_two_groups(spark):
    sets = generate_similar_sets(seed=2)
    threshold = Fraction(3, 5)
    expected = [
        (a, b) if a % 2 == 0 else (b, a)
        for a, b in brute_force_similar_pairs(sets, threshold)
        if a % 2 != b % 2
    ]
    assert_rows(
        find_similar_sets(
            create_token_sets_df(spark, sets), threshold, across="is_even"
        ).select("id_a", "id_b"),
        expected,
    )


def test_spanning_edges_yield_same_components_as_all_pairs(spark):
    sets = generate_similar_sets(seed=3)
    threshold = Fraction(7, 10)
    edges = rows(
        find_spanning_edges(create_token_sets_df(spark, sets), threshold).drop("block")
    )
    assert find_connected_components(edges) == find_connected_components(
        brute_force_similar_pairs(sets, threshold)
    )


def test_near_duplicate_cluster_needs_at_most_one_edge_per_set(spark):
    near_duplicates = [{*"abcdefg", f"seller{i}"} for i in range(3000)]
    assert find_spanning_edges(
        create_token_sets_df(spark, near_duplicates), Fraction(7, 10)
    ).count() < len(near_duplicates)


def test_connected_components_handles_long_chains_stars_cycles_and_self_loops(spark):
    chain = [(0, node, node + 1) for node in range(200) if node != 77]
    star = [(1, 1000, node) for node in range(1001, 1100)]
    edges = [*chain, *star, (2, 2000, 2001), (2, 2001, 2000), (2, 2002, 2002)]
    labels = rows(
        connected_components(
            create_small_df(spark, edges, "block int, id_a long, id_b long")
        )
    )
    assert len(labels) == len(dict(labels)) == 304
    components = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert components == find_connected_components(edge[1:] for edge in edges)


@pytest.mark.parametrize(("classes", "most_members"), [(30, 1), (5, 6)])
def test_greedy_matching_equals_sequential_reference(spark, classes, most_members):
    rng = random.Random(4)
    class_pairs = {
        (rng.randrange(classes), -1 - rng.randrange(classes))
        for _ in range(3 * classes)
    }
    edges = [
        (left, right, rng.choice([0.6, 0.8])) for left, right in sorted(class_pairs)
    ]
    class_ids = range(-classes, classes)
    nodes = {
        class_id: [rng.randbytes(4) for _ in range(rng.randint(1, most_members))]
        for class_id in class_ids
    }
    members_df = create_small_df(
        spark,
        [(node, class_id) for class_id in nodes for node in nodes[class_id]],
        "id binary, class int",
    )
    pairs = [
        (a, b, similarity)
        for left, right, similarity in edges
        for a in nodes[left]
        for b in nodes[right]
    ]
    matches_df = greedy_matching(
        members_df,
        create_small_df(spark, edges, "class_a int, class_b int, similarity double"),
    )
    assert_rows(
        matches_df, match_greedily(sorted(pairs, key=lambda pair: (-pair[2], pair)))
    )


def test_two_near_duplicate_clusters_are_matched_in_one_pass(spark):
    clusters = [
        [f"acme face mask sheet 10 pcs seller{n}" for n in range(start, 2400, 2)]
        for start in (0, 1)
    ]
    feed_rows = [
        (title, 1.0, None, shop)
        for cluster, shop in zip(clusters, SHOPS, strict=True)
        for title in cluster
    ]
    with mock.patch.object(
        graphs, "_paired_by_rank", side_effect=graphs._paired_by_rank
    ) as pairing_spy:
        matches_df = match_one_to_one(create_small_df(spark, feed_rows, RAW_SCHEMA))
    keys = [
        sorted(hashlib.sha256(title.encode()).hexdigest() for title in cluster)
        for cluster in clusters
    ]
    assert_rows(
        with_hex_keys(matches_df, "key_01", "key_02"),
        [(a, b, 0.75) for a, b in zip(*keys, strict=True)],
    )
    assert pairing_spy.call_count == 1


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_data):
    return (
        awkward_data if request.param == "awkward" else get_dataset_path(request.param)
    )


def test_one_to_one_matches_equal_greedy_matching_of_all_candidates(spark, data_dir):
    candidates = select(
        data_dir,
        """SELECT key_a, key_b, in_both / in_either FROM title_pairs
           WHERE 5 * in_both >= 3 * in_either
               AND key_a IN (SELECT name_key FROM titles WHERE in_01)
               AND key_b IN (SELECT name_key FROM titles WHERE in_02)""",
    )
    sorted_candidates = sorted(
        candidates, key=lambda row: (row[0] != row[1], -row[2], row)
    )
    assert_rows(
        queries.one_to_one_matches(spark, data_dir), match_greedily(sorted_candidates)
    )


def assert_approximate_nearest_neighbors(neighbors, probes, targets):
    assert len(neighbors) == len({probe for probe, _, _ in neighbors})
    for probe, target, similarity in neighbors:
        assert 0.7 <= similarity == float(jaccard(probes[probe], targets[target]))
    best_similarity = {
        probe: max(len(a & b) / len(a | b) for b in targets.values())
        for probe, a in probes.items()
    }
    num_near_optimal = sum(
        similarity >= best_similarity[probe] - 0.05
        for probe, _, similarity in neighbors
    )
    assert num_near_optimal >= 0.95 * sum(
        similarity >= 0.7 for similarity in best_similarity.values()
    )


def test_approx_nearest_names_has_exact_scores_and_high_recall(spark, data_dir):
    titles = select(
        data_dir,
        "SELECT name_key, key_text, in_01, in_02 FROM titles WHERE length(key_text) >= 3",
    )
    trigrams = {
        key: {text[i : i + 3] for i in range(len(text) - 2)}
        for key, text, _, _ in titles
    }
    probes = {
        key: trigrams[key] for key, _, in_01, in_02 in titles if in_01 and not in_02
    }
    targets = {key: trigrams[key] for key, _, _, in_02 in titles if in_02}
    assert_approximate_nearest_neighbors(
        rows(queries.approx_nearest_names(spark, data_dir)), probes, targets
    )


def test_find_nearest_sets_handles_large_lsh_buckets(spark):
    rng = random.Random(5)
    common_tokens = list(range(40))
    sets = [
        set(
            rng.sample(common_tokens, 39)
            + rng.sample(range(100, 140), rng.randint(2, 9))
        )
        for _ in range(500)
    ]
    df = create_token_sets_df(
        spark, [set(map(str, tokens)) for tokens in sets]
    ).withColumnRenamed("is_even", "is_probe")
    df = df.withColumn("tokens", transform("tokens", lambda token: xxhash64(token)))
    probes, targets = (
        {set_id: sets[set_id] for set_id in range(start, 500, 2)} for start in (0, 1)
    )
    assert_approximate_nearest_neighbors(
        rows(find_nearest_sets(df, 0.7)), probes, targets
    )
