from __future__ import annotations

from pricetide.plans.prices.survival import build_price_spells, estimate_survival_curves
from pricetide.schemas import RAW_SCHEMA, SHOPS
from pricetide.session import create_small_df
from tests.support import assert_rows

# Maps each title to its price by day of the month.
PRICE_HISTORIES = {
    "cut for two days, then dearer": {1: 10.0, 2: 8.0, 4: 9.0, 9: 9.0},
    "cut and watched for two days": {1: 10.0, 20: 7.0, 22: 7.0},
    "cut for five days, then again": {1: 10.0, 2: 9.0, 3: 9.0, 7: 8.0},
    "never changed": {1: 10.0, 28: 10.0},
}


def test_current_prices_are_right_censored_at_last_observation(spark):
    feed_rows = [
        (name, prices[day], f"2025-06-{day} 3:03:30", SHOPS[0])
        for name, prices in PRICE_HISTORIES.items()
        for day in prices
    ]
    price_cut_curve = [
        ("down", 0, 4, 0, 1, 1.0),
        ("down", 2, 3, 1, 1, 2 / 3),
        ("down", 5, 1, 1, 0, 0.0),
    ]
    expected = [*price_cut_curve, ("up", 5, 1, 0, 1, 1.0)]
    assert_rows(
        estimate_survival_curves(
            build_price_spells(create_small_df(spark, feed_rows * 2, RAW_SCHEMA)),
            by=["direction"],
        ),
        expected,
    )
