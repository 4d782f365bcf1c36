from __future__ import annotations

from datetime import date

from pricetide.plans.catalog.queries import renamed_listings
from pricetide.schemas import SHOPS
from tests.products import parse_product
from tests.support import assert_rows, get_dataset_path, rows, write_dataset

FIRST, SECOND = SHOPS

# (title, shop, days in June on which the listing was observed)
OBSERVED_LISTINGS = [
    ("Alfa Lime Toner 100ml", FIRST, [1, 2]),
    ("Alfa Lime Toner 100ml (New Look)", FIRST, [3, 4]),
    ("Alfa Lime Toner 100ml New Look Saver", FIRST, [3]),
    ("Bravo Rice Wet Wipes 20 pcs Staff Pick", SECOND, [1]),
    ("Bravo Rice Wet Wipes 20 pcs ส่งฟรี", SECOND, [3]),
    ("Coda Soft Honey Lip Balm 10g", FIRST, [1]),
    ("Coda Soft Lotus Lip Balm 10g", FIRST, [2]),
    ("Coda Soft Honey Lip Balm 35g", FIRST, [2]),
    ("Dune Aloe Scrub 150g", FIRST, [1, 2]),
    ("Dune Aloe Scrub 150g Overlaps", FIRST, [2, 3]),
    ("Dune Aloe Scrub 150g Elsewhere", SECOND, [3]),
    ("Dune Aloe Scrub 150g Unreadable", FIRST, [33]),
    ("Echo Pearl Lotion 250ml", FIRST, [2]),
    ("Echo Pearl Lotion 250ml Too Late", FIRST, [5]),
    ("★", FIRST, [1]),
    ("", FIRST, [2]),
    (None, None, [2]),
]


def test_rename_requires_same_product_and_shop_within_time_window(spark, tmp_path):
    feed_rows = [
        (title, None, f"2025-06-{day} 3:03:30", shop, date(2025, 6, 9), "crawl.csv")
        for title, shop, days in OBSERVED_LISTINGS
        for day in days
    ]
    renames_df = renamed_listings(
        spark, write_dataset(tmp_path, price_feed=feed_rows * 2)
    )
    assert_rows(
        renames_df.select("ecommerce_name", "old_text", "new_text", "renamed_on"),
        [
            (
                FIRST,
                "alfa lime toner 100ml",
                "alfa lime toner 100ml new look",
                date(2025, 6, 3),
            ),
            (
                SECOND,
                "bravo rice wet wipes 20 pcs staff pick",
                "bravo rice wet wipes 20 pcs ส่งฟรี",
                date(2025, 6, 3),
            ),
        ],
    )


def test_renames_in_shared_dataset_refer_to_same_product(spark):
    renames = rows(
        renamed_listings(spark, get_dataset_path("sf0.1")).select(
            "old_text", "new_text"
        )
    )
    is_same_product = [
        parse_product(old) == parse_product(new)
        for old, new in renames
        if parse_product(old) or parse_product(new)
    ]
    assert len(is_same_product) > 50 and sum(is_same_product) >= 0.98 * len(
        is_same_product
    )
