"""Base views of the feed shared by the price analytics.

The feed is skewed: one generic title can account for a large share of all rows, so nothing here or
downstream applies a window to raw feed rows. Rows are first aggregated per listing and day, or per
listing and crawl time, and crawl-time series are bucketed into periods. The size of a window
partition is then bounded by the time range rather than the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from pricetide.functions.names import key_text, text_key
from pricetide.functions.stamps import try_parse_timestamp, to_utc_date
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.schemas import (
    KEY,
    LISTING_KEY,
    MAX_PRICE,
    NAME,
    PRICE,
    SHOP,
    SHOPS,
    RAW_TIMESTAMP,
    EVENT_TIME,
)

KEY_TEXT = "key_text"
PRICE_DAY = "price_day"

# Even a listing observed every second has only 1.2 million distinct timestamps per period.
PERIOD_DAYS = 14


def get_listing_observations(feed: DataFrame) -> DataFrame:
    """Return the rows with a non-null name, a known shop and a parseable timestamp, regardless of price.

    Adds the event time, key, key text and UTC date. Also supports streaming DataFrames.
    """
    filtered = feed.filter(isnotnull(NAME) & col(SHOP).isin(*SHOPS))
    parsed = with_column_no_pushdown(
        filtered, EVENT_TIME, try_parse_timestamp(RAW_TIMESTAMP)
    ).filter(isnotnull(EVENT_TIME))
    return parsed.withColumns({**_key_columns(), PRICE_DAY: to_utc_date(EVENT_TIME)})


def offers(feed: DataFrame) -> DataFrame:
    """Return the listing observations with a valid price: above zero and at most `MAX_PRICE`."""
    return get_listing_observations(
        feed.filter((col(PRICE) > 0) & (col(PRICE) <= MAX_PRICE))
    )


def aggregate_by_title(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate offers by raw title and shop, adding the keys afterwards so that each title is normalized once."""
    return offers(feed).groupBy(NAME, SHOP).agg(*aggregates).withColumns(_key_columns())


def price_points(feed: DataFrame, *group_columns: str) -> DataFrame:
    """Return the lowest price per listing, event time and `group_columns`."""
    return (
        offers(feed)
        .groupBy(*LISTING_KEY, EVENT_TIME, *group_columns)
        .agg(F.min(PRICE).alias(PRICE))
    )


def daily_prices(feed: DataFrame) -> DataFrame:
    """Return the closing price per listing and UTC day."""
    return (
        offers(feed).groupBy(*LISTING_KEY, PRICE_DAY).agg(closing_price().alias(PRICE))
    )


def opening_price() -> Column:
    """Return an aggregate expression for the earliest offer's price, breaking ties by lowest price."""
    return min_by(PRICE, struct(EVENT_TIME, PRICE))


def closing_price(among: Column | None = None) -> Column:
    """Return an aggregate expression for the latest offer's price, breaking ties by lowest price.

    If `among` is given, only offers matching that condition are considered.
    """
    sort_key = struct(EVENT_TIME, -col(PRICE))
    return max_by(PRICE, sort_key if among is None else when(among, sort_key))


def listing_day_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by day."""
    return Window.partitionBy(*LISTING_KEY).orderBy(PRICE_DAY)


def value_at_day_offset(
    column: Column | str, offset_days: int, window: WindowSpec
) -> Column:
    """Return a window expression for `column` on the previous (-1) or next (1) calendar day, or null if it has no row."""
    is_adjacent = lead(PRICE_DAY, offset_days).over(window) == date_add(
        PRICE_DAY, offset_days
    )
    return when(is_adjacent, lead(column, offset_days).over(window))


def previous_shop_day() -> Column:
    """Return a window expression for the shop's previous day with data. Apply it to daily aggregates."""
    prior_days_window = (
        Window.partitionBy(SHOP)
        .orderBy(unix_date(PRICE_DAY))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.max(PRICE_DAY).over(prior_days_window)


def _key_columns() -> dict[str, Column]:
    # The key is never null here. Coalescing marks it non-nullable, so joins don't rehash every name for a null check.
    return {KEY: coalesce(text_key(key_text(NAME)), lit(b"")), KEY_TEXT: key_text(NAME)}
