"""Boundary tests for the price reports, using hand-written rows exactly at and just past each threshold."""

from __future__ import annotations

from datetime import date

from pricetide.plans.cleaning import clean_prices
from pricetide.plans.loading.audit import audit_dropped_rows
from pricetide.plans.prices import events, history, rivals
from pricetide.plans.quality import feed_health
from pricetide.schemas import FEED_SCHEMA, PRICE, SHOP, SHOPS
from pricetide.session import create_small_df
from tests.support import assert_rows

FIRST, SECOND = SHOPS


def row(
    day: int,
    price: float,
    name: str = "Soap",
    shop: str = FIRST,
    time: str = "0:00:00",
    arrives: int = 0,
):
    return (
        name,
        float(price),
        f"2025-03-{day} {time}",
        shop,
        date(2025, 3, arrives or day),
    )


def feed(spark, *records):
    return create_small_df(spark, records, FEED_SCHEMA)


def test_competitor_price_matches_from_0_to_72_hours_inclusive(spark):
    own_rows = [
        row(7, 1, time="23:59:59"),
        row(8, 2),
        row(11, 3),
        row(11, 4, time="0:00:01"),
    ]
    result_df = rivals.join_competitor_prices(
        feed(spark, row(8, 50, shop=SECOND), *own_rows)
    ).filter(f"{SHOP} = '{FIRST}'")
    assert_rows(
        result_df.select(PRICE, "rival_price"),
        [(1.0, None), (2.0, 50.0), (3.0, 50.0), (4.0, None)],
    )


def test_forward_fill_stops_after_seven_days_or_at_end_of_feed(spark):
    result_df = history.forward_fill_prices(
        feed(spark, row(1, 5), row(11, 6), row(12, 7, "Balm"))
    )
    expected = [(1 + age, 5.0, age) for age in range(8)] + [
        (11, 6.0, 0),
        (12, 6.0, 1),
        (12, 7.0, 0),
    ]
    assert_rows(result_df.selectExpr("day(price_day)", PRICE, "age_days"), expected)


def test_rolling_window_covers_seven_prior_days_and_tie_is_not_new_low(spark):
    result_df = history.compute_rolling_stats(
        feed(spark, row(1, 1), row(2, 5), row(9, 5), row(10, 4))
    )
    expected = [
        (1, 0, None, False),
        (2, 1, 1.0, False),
        (9, 1, 5.0, False),
        (10, 1, 5.0, True),
    ]
    assert_rows(
        result_df.selectExpr("day(price_day)", "prior_days", "prior_low", "is_new_low"),
        expected,
    )


def test_promotion_requires_discount_above_10_percent_and_spans_missing_days(spark):
    prices = {1: 100, 2: 100, 3: 90, 4: 89.99, 9: 80, 10: 100, 11: 50}
    result_df = events.promotion_episodes(
        feed(spark, *[row(day, price) for day, price in prices.items()])
    )
    episodes_df = result_df.selectExpr(
        "day(first_day)", "day(last_day)", "sale_days", "lowest_price", "has_ended"
    )
    assert_rows(episodes_df, [(4, 9, 2, 80.0, True), (11, 11, 1, 50.0, False)])


def test_outlier_requires_over_4x_deviation_from_median_and_at_least_five_rows(spark):
    large_group = [row(1, price) for price in (24.99, 25, 99, 101, 400, 400.01)]
    small_group = [row(1, price, "Balm") for price in (1, 1, 1, 900)]
    result_df = events.find_outliers(feed(spark, *large_group, *small_group))
    assert_rows(
        result_df.select(PRICE, "median_price", "direction"),
        [(24.99, 100.0, "low"), (400.01, 100.0, "high")],
    )


def test_listing_is_stale_after_more_than_seven_days(spark):
    stored_df = clean_prices(
        feed(spark, row(1, 5, "Seven"), row(1, 5, "Eight", time="23:59:59"))
    )
    result_df = feed_health.find_stale_prices(
        stored_df, feed(spark, row(2, 5, "Seven"), row(9, 5))
    )
    assert_rows(result_df.select("days_unseen", "in_feed"), [(8, False)])


def test_feed_status_is_thin_below_half_volume_and_missing_if_all_rows_are_late(spark):
    records = [
        *[row(1, 5)] * 8,
        *[row(2, 5)] * 8,
        *[row(3, 5)] * 4,
        *[row(4, 5)] * 3,
        row(2, 5, arrives=5),
    ]
    result_df = feed_health.compute_feed_completeness(feed(spark, *records)).filter(
        f"{SHOP} = '{FIRST}'"
    )
    expected = [
        (1, 0, "ok"),
        (2, 0, "ok"),
        (3, 0, "ok"),
        (4, 0, "thin"),
        (5, 3, "missing"),
    ]
    assert_rows(
        result_df.selectExpr("day(ingest_date)", "max_delay_days", "status"), expected
    )


def test_row_at_watermark_is_late_and_first_shop_wins_tiebreak(spark):
    newer_rows = [
        row(2, 5, time="0:00:01"),
        row(2, 5, time="0:00:02"),
        row(2, 5, shop=SECOND, time="0:00:02"),
    ]
    feed_df = feed(spark, row(2, 5), *newer_rows, row(3, 5), row(3, 5, time="noon"))
    result_df = audit_dropped_rows(feed_df, clean_prices(feed(spark, row(2, 5))))
    expected = [
        ("late", 1),
        ("superseded", 1),
        ("loaded", 1),
        ("lost_to_other_shop", 1),
        ("refused", 2),
    ]
    assert_rows(result_df.select("fate", "row_count"), expected)
