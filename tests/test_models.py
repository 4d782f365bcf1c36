"""Evaluate the models on held-out data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from statistics import mean
from unittest import mock

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct, when

from pricetide.functions.stamps import stamp_day
from pricetide.models import linking, matching, pricing, queries
from pricetide.models.categories import _cluster_words
from pricetide.schemas import KEY, PRICE, SHOPS
from pricetide.session import create_small_df
from pricetide.sources.dataset import read_feed, read_table
from tests.support import (
    assert_rows,
    get_dataset_path,
    rows,
    select,
    utc,
    write_dataset,
)

# Synthetic catalog: product types with their Thai translations and pack sizes, and scents with their translations.
KINDS = {
    "Shampoo": ("แชมพู", (180, 350)),
    "Night Cream": ("ไนท์ครีม", (15, 45)),
    "Toner": ("โทนเนอร์", (100, 180)),
}
SCENTS = {"Lime": "มะนาว", "Honey": "น้ำผึ้ง", "Lotus": "บัว", "Rice": "ข้าว"}


def offer(name, shop, price=100.0):
    return name, price, "2025-06-01 3:03:30", shop, date(2025, 6, 1), "crawl.csv"


def test_match_model_beats_key_equality_baseline(spark):
    data_dir = get_dataset_path("sf0.01")
    baseline = select(
        data_dir,
        """SELECT pair_id, same_product, coalesce(lower(name_01) = lower(name_02) OR a.name_key = b.name_key, false)
           FROM match_labels
           LEFT JOIN (SELECT DISTINCT raw_name, name_key FROM feed) a ON a.raw_name = name_01
           LEFT JOIN (SELECT DISTINCT raw_name, name_key FROM feed) b ON b.raw_name = name_02
           WHERE epoch(queued_at) >= epoch(DATE '2025-06-22')""",
    )
    scored = rows(queries.match_model(spark, data_dir))
    assert [row[:2] for row in scored] == [row[:2] for row in baseline]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored
    )
    accuracy, baseline_accuracy = (
        mean(row[1] == row[-1] for row in result if row[1] is not None)
        for result in (scored, baseline)
    )
    assert accuracy > max(baseline_accuracy, 0.9)


def test_match_scores_ignore_held_out_labels_and_are_zero_for_null_names(
    spark, awkward_data
):
    labels_df = read_table(spark, awkward_data, "match_labels")
    is_held_out = col("queued_at") >= queries.NEW_PAIRS_FROM
    flipped_df = labels_df.withColumn(
        "same_product", col("same_product") != is_held_out
    )
    scores, flipped_scores = (
        dict(
            rows(
                matching.score_pairs(df, queries.NEW_PAIRS_FROM).select(
                    "pair_id", "match_score"
                )
            )
        )
        for df in (labels_df, flipped_df)
    )
    assert scores == pytest.approx(flipped_scores, abs=1e-6)
    null_name_pairs = rows(
        labels_df.filter(is_held_out)
        .filter("name_01 IS NULL OR name_02 IS NULL")
        .select("pair_id")
    )
    assert {scores[pair_id] for (pair_id,) in null_name_pairs} == {0.0}


def test_price_from_name_model_beats_median_baseline(spark):
    data_dir = get_dataset_path("sf0.01")
    first_prices_sql = "SELECT name_key, shop, first(price ORDER BY seen_at, price) AS price FROM offers GROUP BY ALL"
    ((median,),) = select(
        data_dir,
        f"SELECT median(price) FROM ({first_prices_sql} HAVING min(seen_on) < '2025-06-15')",
    )
    predictions = rows(queries.price_from_name_model(spark, data_dir))
    assert [row[:3] for row in predictions] == select(
        data_dir, f"{first_prices_sql} HAVING min(seen_on) >= '2025-06-15'"
    )
    log_mae = mean(
        abs(math.log(predicted / price)) for _, _, price, predicted in predictions
    )
    assert log_mae < 0.4 * mean(
        abs(math.log(median / price)) for _, _, price, _ in predictions
    )


def test_rare_tokens_affect_predicted_price(spark, tmp_path):
    brand_prices = {
        f"brand{number}": [10.0, 1000.0][number % 2] for number in range(3000)
    }
    feed = [
        offer(f"{brand} {kind}", SHOPS[0], price)
        for brand, price in brand_prices.items()
        for kind in "abcd"
    ] * 8
    feed += [
        (f"{brand} e", price, "2025-06-20 3:03:30", SHOPS[0], None, None)
        for brand, price in brand_prices.items()
    ]
    predictions = rows(
        queries.price_from_name_model(spark, write_dataset(tmp_path, price_feed=feed))
    )
    assert len(predictions) == len(brand_prices) and all(
        0.5 < predicted / price < 2 for _, _, price, predicted in predictions
    )


def test_price_change_model_beats_base_rate_baseline(spark):
    data_dir = get_dataset_path("sf0.01")
    outcomes = select(
        data_dir,
        """SELECT d.name_key, d.shop, d.seen_on, d.price <> n.price FROM daily_prices d
           LEFT JOIN daily_prices n ON n.name_key = d.name_key AND n.shop = d.shop AND n.seen_on = d.seen_on + 1""",
    )
    predictions = rows(queries.price_change_model(spark, data_dir))
    assert [row[:4] for row in predictions] == [
        row for row in outcomes if row[2] >= date(2025, 6, 22)
    ]
    base_rate = mean(
        changed
        for _, _, day, changed in outcomes
        if day < date(2025, 6, 21) and changed is not None
    )
    labeled = [row[3:] for row in predictions if row[3] is not None]
    brier_score = mean((probability - changed) ** 2 for changed, probability in labeled)
    assert brier_score < 0.95 * mean(
        (base_rate - changed) ** 2 for changed, _ in labeled
    )


def test_history_partition_size_stays_bounded_for_large_feeds(spark):
    feed_df = read_feed(spark, get_dataset_path("sf0.01"))
    with mock.patch.object(
        pricing, "materialize", wraps=pricing.materialize
    ) as materialize_spy:
        with mock.patch.object(pricing, "HISTORY_ROWS", 2000):
            pricing.predict_price_changes(feed_df, date(2025, 6, 22))
    history_df = materialize_spy.call_args.args[0]
    partition_sizes = [
        count for _, count in history_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2000 < sum(partition_sizes) / 8


def test_price_models_do_not_leak_future_data(spark):
    feed_df = read_feed(spark, get_dataset_path("sf0.001"))
    today = date(2025, 6, 22)

    def override_prices_from(day):
        is_future = stamp_day("ingest_timestamp_utc") >= day
        return feed_df.withColumn(
            PRICE,
            when(is_future & col(PRICE).between(1, 9000), 7.0).otherwise(col(PRICE)),
        )

    def predict_probabilities(df):
        return (
            pricing.predict_price_changes(df, today)
            .filter(col("price_day") == today)
            .drop("changed")
        )

    def predict_prices(df):
        return [
            row[-1]
            for row in rows(pricing.predict_first_prices(df, queries.NEW_LISTINGS_FROM))
        ]

    assert_rows(
        predict_probabilities(override_prices_from(date(2025, 6, 23))),
        rows(predict_probabilities(feed_df)),
    )
    assert predict_prices(
        override_prices_from(queries.NEW_LISTINGS_FROM)
    ) == pytest.approx(predict_prices(feed_df), rel=1e-6)


def test_price_models_handle_edge_case_rows(spark, awkward_data):
    ((_, _, first_price, predicted),) = rows(
        queries.price_from_name_model(spark, awkward_data)
    )
    assert first_price == 30 and 0 < predicted <= 10000
    predictions = rows(queries.price_change_model(spark, awkward_data))
    assert predictions and all(0 <= row[-1] <= 1 for row in predictions)


def test_categories_match_product_types_across_languages(spark):
    """Use a sample of the shared dataset's product types, in English and Thai, as ground truth the job never sees."""
    type_patterns = [
        "shampoo|แชมพู",
        "toothpaste|ยาสีฟัน",
        "perfume|น้ำหอม",
        "night cream|ไนท์ครีม",
        "wet wipes|ทิชชู่เปียก",
    ]
    data_dir = get_dataset_path("sf0.01")
    actual = queries.product_categories(spark, data_dir).collect()
    assert sorted(row[:1] for row in actual) == select(
        data_dir, "SELECT DISTINCT name_key FROM offers"
    )
    short_name_rows = [row for row in actual if len(row.product_name) < 100]
    for pattern in type_patterns:
        category_counts = Counter(
            row.category
            for row in short_name_rows
            if re.search(pattern, row.product_name)
        )
        top_category, top_count = category_counts.most_common(1)[0]
        assert top_count >= 0.9 * category_counts.total()
        assert top_count >= 0.9 * sum(
            row.category == top_category for row in short_name_rows
        )


def test_relative_price_is_computed_per_category_and_null_for_other(spark):
    relative_prices = defaultdict(list)
    for row in queries.product_categories(spark, get_dataset_path("sf0.001")).collect():
        relative_prices[row.category].append(row.relative_price)
    assert set(relative_prices.pop("other")) == {None}
    assert relative_prices and all(
        min(prices) <= 1 <= max(prices) for prices in relative_prices.values()
    )


def test_every_edge_case_product_gets_a_category(spark, awkward_data):
    categorized_df = queries.product_categories(spark, awkward_data).dropna(
        subset="category"
    )
    assert_rows(
        categorized_df.select(KEY),
        select(awkward_data, "SELECT DISTINCT name_key FROM offers"),
    )


def test_large_category_vocabulary_is_not_truncated(spark, tmp_path):
    kinds = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)]
    feed = [
        offer(f"{brand} kind{kind} {size}ml", SHOPS[0])
        for size, kind in enumerate(kinds, 1)
        for brand in "ABCD"
    ]
    categorized_df = queries.product_categories(
        spark, write_dataset(tmp_path, price_feed=feed)
    )
    assert_rows(
        categorized_df.groupBy("category").count(),
        [(f"kind{kind}", 4) for kind in kinds],
    )


def test_synonyms_are_clustered_even_when_unrelated_words_rank_highest_for_every_size(
    spark,
):
    sizes_by_word = {
        "สบู่": (50, 70, 90),
        "soap": (50, 70, 90),
        "balm": (50, 70),
        "mask": (50, 90),
        "scrub": (70, 90),
    }
    word_size_rows = [
        (word, f"{size} g", 1 / len(sizes), 5.0, 0.5, rank)
        for rank, (word, sizes) in enumerate(sizes_by_word.items())
        for size in sizes
    ]
    schema = "word string, slot string, share double, level double, concentration double, rank long"
    clusters_df = _cluster_words(
        create_small_df(spark, word_size_rows, schema).withColumn(
            "strength", struct("rank", "word")
        )
    )
    assert_rows(
        clusters_df.select("category_word", "category"),
        ({word: word for word in sizes_by_word} | {"สบู่": "soap"}).items(),
    )


def test_thai_titles_of_unlabeled_brands_are_linked_only_when_a_match_exists(
    spark, tmp_path
):
    rng = random.Random(0)
    feed = []
    labels = []
    expected = {}
    for brand in ["Alfa", "Bravo", "Coda", "Dune", "Echo"]:
        for kind, (thai_kind, sizes) in KINDS.items():
            for scent, size in [(scent, size) for scent in SCENTS for size in sizes]:
                thai = f"{brand} {thai_kind} {SCENTS[scent]} {size} มล."
                english = f"{brand} {scent} {kind} {size}ml"
                if brand != "Echo":
                    name_01 = rng.choice([thai, f"{english} (ส่งฟรี!)"])
                    labels.append(
                        (len(labels), name_01, english, utc("2025-06-01"), True)
                    )
                    continue
                thai += rng.choice(["", " (ส่งฟรี!)"])
                expected[thai] = rng.choice([english, english, None])
                feed += [
                    offer(thai, SHOPS[0]),
                    offer(expected[thai], SHOPS[1]),
                    offer(english, SHOPS[0]),
                ]
    links_df = queries.thai_english_linking(
        spark, write_dataset(tmp_path, price_feed=feed, match_labels=labels)
    )
    assert_rows(links_df.select("product_name", "linked_name"), expected.items())


def test_links_match_held_out_labels(spark):
    data_dir = get_dataset_path("sf0.1")
    labels_df = read_table(spark, data_dir, "match_labels")
    is_held_out = col("queued_at") >= queries.NEW_PAIRS_FROM
    links_df = linking.link_thai_titles(
        read_feed(spark, data_dir), labels_df.filter(~is_held_out)
    )
    labeled_links_df = links_df.filter(col("ecommerce_name") == SHOPS[0]).join(
        labels_df.filter(is_held_out & col("same_product")),
        col("product_name") == col("name_01"),
    )

    def tokens_match(linked, expected):
        a, b = (
            set(re.findall(r"[a-z]+|[\d.]+", name.lower()))
            for name in (linked, expected)
        )
        return a <= b or b <= a

    pairs = rows(labeled_links_df.select("linked_name", "name_02"))
    is_correct = [
        linked is not None and tokens_match(linked, expected)
        for linked, expected in pairs
    ]
    assert len(is_correct) > 100 and mean(is_correct) > 0.9


def test_every_edge_case_thai_title_gets_one_row(spark, awkward_data):
    is_thai = r"regexp_matches(raw_name, '\p{Thai}')"
    expected_sql = (
        f"SELECT DISTINCT raw_name, shop FROM feed WHERE shop IN {SHOPS} AND {is_thai}"
    )
    links_df = queries.thai_english_linking(spark, awkward_data)
    assert_rows(
        links_df.select("product_name", "ecommerce_name"),
        select(awkward_data, expected_sql),
    )
