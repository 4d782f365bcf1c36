"""Test the price comparison catalog against hand-written titles, held-out labeled pairs and a ground-truth dictionary."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pricetide.models import queries
from pricetide.schemas import SHOPS
from tests.awkward import reference_key
from tests.products import parse_product
from tests.support import (
    assert_rows,
    get_dataset_path,
    rows,
    select,
    utc,
    write_dataset,
)

FIRST, SECOND = SHOPS


@pytest.fixture(scope="module")
def catalog(spark) -> dict[tuple, list]:
    return {
        (key, shop): rest
        for key, shop, *rest in rows(
            queries.price_comparison_catalog(spark, get_dataset_path("sf0.1"))
        )
    }


def test_precision_and_recall_on_held_out_pairs(catalog):
    held_out_sql = "SELECT name_01, name_02, same_product FROM match_labels WHERE epoch(queued_at) >= epoch(DATE '2025-06-22')"
    confusion_matrix = Counter()
    for first_name, second_name, is_match in filter(
        lambda pair: None not in pair, select(get_dataset_path("sf0.1"), held_out_sql)
    ):
        left = catalog.get((reference_key(first_name).hex(), FIRST))
        right = catalog.get((reference_key(second_name).hex(), SECOND))
        if left and right:
            confusion_matrix[is_match, left[1] == right[1]] += 1
    tp = confusion_matrix[True, True]
    fn = confusion_matrix[True, False]
    fp = confusion_matrix[False, True]
    assert tp >= max(300, 0.93 * (tp + fn), 0.96 * (tp + fp))


def test_pairwise_precision_and_recall_against_ground_truth(catalog):
    titles = select(
        get_dataset_path("sf0.1"),
        "SELECT name_key, shop, mode(raw_name) FROM offers GROUP BY ALL",
    )
    assignments = [
        (parse_product(title), catalog[key, shop][1])
        for key, shop, title in titles
        if parse_product(title)
    ]
    groupings = [assignments, *zip(*assignments, strict=True)]
    correct_pairs, true_pairs, predicted_pairs = (
        sum(math.comb(size, 2) for size in Counter(groups).values())
        for groups in groupings
    )
    assert len(assignments) > 0.8 * len(catalog) and correct_pairs >= max(
        0.95 * true_pairs, 0.98 * predicted_pairs
    )


def test_uses_latest_price_per_listing_and_product(catalog):
    latest_price_sql = "SELECT name_key, shop, max(seen_at), first(price ORDER BY seen_at DESC, price) FROM offers GROUP BY ALL"
    listings = select(get_dataset_path("sf0.1"), latest_price_sql)
    latest_prices = {}
    min_keys = {}
    for key, shop, _, price in sorted(
        listings, key=lambda listing: (listing[2], -listing[3])
    ):
        product_id = catalog[key, shop][1]
        latest_prices[product_id, shop], min_keys[product_id] = price, min(
            key, min_keys.get(product_id, key)
        )
    assert len(listings) == len(catalog)
    for key, shop, _, price in listings:
        product_id = catalog[key, shop][1]
        first_price = latest_prices.get((product_id, FIRST))
        second_price = latest_prices.get((product_id, SECOND))
        cheaper_shop = (
            SHOPS[second_price < first_price]
            if first_price and second_price and first_price != second_price
            else None
        )
        assert catalog[key, shop] == [
            price,
            min_keys[product_id],
            first_price,
            second_price,
            cheaper_shop,
        ]


def test_matching_ignores_slogans_units_and_word_order_but_not_scent_or_size(
    spark, tmp_path
):
    products = [
        [
            "Aqua Pure Lime Water 1.5L",
            "Aqua 1500ml Pure Lime Water",
            "Aqua Pure Lime Water 1.5L (Staff Pick)",
        ],
        ["Aqua Pure Mint Water 1.5L"],
        ["Aqua Pure Lime Water 6L", "Aqua Pure มะนาว Water ๖ ลิตร"],
        ["Bloom Soft Soap 90g Rose"],
        ["Bloom Soft Soap 90g Rice"],
        ["!!!"],
        ["-"],
    ]
    day = utc("2025-06-01")
    feed = [
        (title, 5.0, "2025-06-01 3:03:30", FIRST, day.date(), "f")
        for titles in products
        for title in titles
    ]
    labels = [(1, "Zest มะนาว", "Zest Lime", day, True)]
    result_df = queries.price_comparison_catalog(
        spark, write_dataset(tmp_path, price_feed=feed, match_labels=labels)
    )
    key_groups = [
        [reference_key(title).hex() for title in titles] for titles in products
    ]
    assert_rows(
        result_df.select("product_name_sha256", "product_id"),
        [(key, min(group)) for group in key_groups for key in group],
    )
