from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pytest

from pricetide.plans.prices.queries import fixed_effects_price_index, shop_price_index
from pricetide.schemas import SHOPS
from tests.support import assert_rows, get_dataset_path, rows, select, write_dataset


def dense_least_squares(prices):
    """Return (day, listing count, index) rows from a regression with one dummy variable per listing and per day."""
    keys = sorted({key for key, _, _ in prices})
    days = Counter(sorted(day for _, day, _ in prices))
    design = np.array(
        [[key == k for k in keys] + [day == d for d in days] for key, day, _ in prices],
        dtype=float,
    )
    effects = np.linalg.lstsq(
        design, np.log([price for _, _, price in prices]), rcond=None
    )[0][len(keys) :]
    base = effects[np.argmax(list(days.values()))]
    return [
        (day, days[day], float(100 * np.exp(effect - base)))
        for day, effect in zip(days, effects, strict=True)
    ]


@pytest.mark.parametrize("source", ["awkward", "sf0.001"])
def test_fixed_effects_index_matches_dense_regression(spark, awkward_data, source):
    data_dir = awkward_data if source == "awkward" else get_dataset_path(source)
    prices = select(data_dir, "SELECT shop, name_key, seen_on, price FROM daily_prices")
    expected = [
        (shop, *row)
        for shop in SHOPS
        for row in dense_least_squares([p[1:] for p in prices if p[0] == shop])
    ]
    assert_rows(fixed_effects_price_index(spark, data_dir), expected)


def test_fixed_effects_index_is_null_for_disconnected_days(spark, tmp_path):
    offers = [
        ("a", 1, 10.0),
        ("a", 2, 20.0),
        ("b", 2, 5.0),
        ("b", 4, 10.0),
        ("c", 3, 7.0),
        ("c", 5, 7.0),
    ]
    ingest_metadata = date(2025, 6, 9), "crawl.csv"
    feed = [
        (name, price, f"2025-06-0{day} 3:00:00", SHOPS[0], *ingest_metadata)
        for name, day, price in offers
    ]
    data_dir = write_dataset(tmp_path, price_feed=feed)
    fixed_effects, chained = (
        rows(query(spark, data_dir))
        for query in (fixed_effects_price_index, shop_price_index)
    )
    assert [row[-1] for row in fixed_effects] == pytest.approx(
        [50, 100, None, 200, None]
    )
    assert [row[-1] for row in chained] == pytest.approx([50, 100, 100, 100, 100])
