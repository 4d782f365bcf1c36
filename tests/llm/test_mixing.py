from __future__ import annotations

import random
from collections import Counter

import pytest

from pricetide.llm import queries
from pricetide.llm.mixing import MixConfig, mix_documents, plan_mix
from pricetide.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_sentence,
    split_words,
)
from tests.support import assert_rows, get_dataset_path, get_physical_plan, rows


def reference_capped_targets(
    sizes: Counter, weights: dict, scale: float, max_epochs: int
) -> dict:
    """Cap sources that exceed `max_epochs` and redistribute the remaining word budget until none do."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = scale * sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_exact_mix(docs, recipe):
    plan = plan_mix(docs, recipe).collect()
    sizes = Counter()
    sampled_words = Counter()
    for source, text in rows(docs.select("source", "text")):
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(recipe.weights, dict):
        weights = {source: recipe.weights.get(source, 0) for source in sorted_sources}
    else:
        weights = {
            source: recipe.weights[i % len(recipe.weights)]
            for i, source in enumerate(sorted_sources)
        }
    targets = reference_capped_targets(sizes, weights, recipe.scale, recipe.max_epochs)

    assert len(plan) == docs.count()
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= recipe.max_epochs * row.size
        assert (
            abs(row.taken * row.source_size - row.target * row.size)
            <= row.size * row.source_size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values(),
            default=0,
        )
        <= 1
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(rng, 20_000),
        *(random_sentence(rng, rng.randint(1, 9)) for _ in range(12_000)),
    ]
    sources = rng.choices(
        ["hot", "Z", "a", "é", "", None], [30, 20, 1, 9, 3, 5], k=len(texts) - 2
    )
    return make_corpus(spark, texts, source=["blank", "blank", *sources])


def test_shared_dataset_mix_is_exact_and_uses_no_python_udfs(spark):
    assert_exact_mix(
        queries.read_documents(spark, get_dataset_path("sf0.01")), queries.TRAINING_MIX
    )
    assert "Python" not in get_physical_plan(
        queries.source_mix(spark, get_dataset_path("sf0.001"))
    )


@pytest.mark.parametrize(
    "recipe",
    [
        queries.TRAINING_MIX,
        MixConfig({"hot": 1, None: 2, "a": 9, "Z": 0}, scale=0.3),
        MixConfig([1], 9, max_epochs=3),
    ],
)
def test_each_source_meets_its_word_budget_exactly(docs, recipe):
    assert_exact_mix(docs, recipe)


def test_sampling_depends_on_seed_not_partitioning(docs):
    plan = rows(plan_mix(docs, MixConfig([1], 0.5)))
    assert_rows(plan_mix(docs.repartition(7), MixConfig([1], 0.5)), plan)
    assert rows(plan_mix(docs, MixConfig([1], 0.5, seed=1))) != plan


def test_mixed_documents_match_planned_word_counts(docs):
    mixed_df = mix_documents(docs, queries.TRAINING_MIX)
    originals = collect_by_doc_id(docs)
    word_counts = Counter()
    assert mixed_df.columns == docs.columns
    for doc_id, text, extra in rows(mixed_df.select("doc_id", "text", "size")):
        assert text and originals[doc_id]["text"].startswith(text) and extra == "extra"
        word_counts[doc_id] += len(split_words(text))
    assert_rows(
        plan_mix(docs, queries.TRAINING_MIX)
        .filter("taken > 0")
        .select("doc_id", "taken"),
        word_counts.items(),
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert_exact_mix(
        make_corpus(spark, ["a b c"] * 7, doc_id=[1] * 4 + [None] * 3),
        queries.TRAINING_MIX,
    )
    assert mix_documents(make_corpus(spark, []), queries.TRAINING_MIX).collect() == []


def test_mix_is_independent_of_shuffle_partition_count(spark, docs):
    single_partition_df = docs.coalesce(1)
    expected = rows(plan_mix(single_partition_df, queries.TRAINING_MIX))
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert_rows(plan_mix(single_partition_df, queries.TRAINING_MIX), expected)
