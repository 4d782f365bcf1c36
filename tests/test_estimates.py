"""Compare approximate queries with exact results, including on data large enough to make the sketches sample."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from pricetide.plans.sketches import queries
from pricetide.schemas import SHOPS
from tests.support import rows, select, write_dataset


@pytest.fixture(scope="module", params=["awkward", "many products"])
def data_dir(request, awkward_data, tmp_path_factory):
    if request.param == "awkward":
        return awkward_data
    rng, feed = random.Random(0), []
    for offset in range(4):
        day = date(2025, 6, 7) + timedelta(days=offset)
        popular = [int(rng.paretovariate(0.7)) for _ in range(5000)]
        products = [*range(offset * 9000, offset * 9000 + 25000), *popular]
        feed += [
            (
                f"item {n}",
                rng.lognormvariate(5, 1),
                f"{day} 3:00:00",
                SHOPS[0],
                day,
                "f.csv",
            )
            for n in products
        ]
    return write_dataset(tmp_path_factory.mktemp("many"), price_feed=feed)


def group_last_values(records):
    """Group records by all fields but the last, collecting the last field into a list."""
    groups = defaultdict(list)
    for *group_key, value in records:
        groups[tuple(group_key)].append(value)
    return groups


def test_distinct_product_estimates_are_within_five_percent(spark, data_dir):
    exact = group_last_values(
        (shop, *period, key)
        for shop, day, key in select(
            data_dir, "SELECT shop, seen_on, name_key FROM sightings"
        )
        for period in (
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", None),
        )
    )
    actual = rows(queries.approx_distinct_products(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(exact.keys())
    for *group_key, row_count, estimate in actual:
        keys = exact[tuple(group_key)]
        assert row_count == len(keys)
        assert estimate == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_half_a_percent_rank_error(
    spark, data_dir
):
    finite_prices_sql = f"SELECT shop, ingest_date, price FROM feed WHERE isfinite(price) AND shop IN {SHOPS}"
    exact = group_last_values(select(data_dir, finite_prices_sql))
    actual = rows(queries.approx_price_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(exact)
    for shop, day, percentile, row_count, estimate in actual:
        prices = exact[shop, day]
        assert row_count == len(prices) and estimate in prices
        assert (
            100 * sum(price < estimate for price in prices)
            <= (percentile + 0.5) * row_count
        )
        assert (
            100 * sum(price <= estimate for price in prices)
            >= (percentile - 0.5) * row_count
        )


def test_frequent_names_match_exact_counts(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT name_key, key_text, count(*) FROM feed WHERE raw_name IS NOT NULL
           GROUP BY ALL HAVING 2000 * count(*) >= (SELECT count(raw_name) FROM feed)""",
    )
    assert expected and rows(queries.approx_frequent_names(spark, data_dir)) == expected


def test_overlap_estimates_are_within_five_percentage_points(spark, data_dir):
    daily_keys = group_last_values(
        select(data_dir, "SELECT DISTINCT shop, seen_on, name_key FROM sightings")
    )
    exact = {
        (*a, b[1]): len({*daily_keys[a]} & {*daily_keys[b]})
        / len({*daily_keys[a], *daily_keys[b]})
        for a, b in combinations(sorted(daily_keys), 2)
        if a[0] == b[0]
    }
    actual = rows(queries.approx_assortment_overlap(spark, data_dir))
    assert len(actual) == len(exact) and all(0 <= row[3] <= 1 for row in actual)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(exact, abs=0.05)
