"""Transformations from raw feed rows to the price table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from pricetide.functions.names import clean_name, key_to_hex, name_key
from pricetide.functions.stamps import parse_timestamp, try_parse_timestamp
from pricetide.schemas import KEY, NAME, PRICE, SHOP, RAW_TIMESTAMP, EVENT_TIME


def clean_prices(
    raw: DataFrame, strict: bool = True, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Add the product key, clean the name and parse the timestamp of each row, then append the `keep` columns.

    No shuffle is needed. An unparseable timestamp fails the query, or becomes null with `strict=False`.
    """
    event_time = (
        parse_timestamp(RAW_TIMESTAMP) if strict else try_parse_timestamp(RAW_TIMESTAMP)
    )
    return raw.select(
        name_key(NAME).alias(KEY),
        clean_name(NAME).alias(NAME),
        PRICE,
        SHOP,
        event_time.alias(EVENT_TIME),
        *keep,
    )


def with_hex_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Hex-encode binary key columns for display, by default the product key. Tables and shuffles use the binary form."""
    return df.withColumns({name: key_to_hex(name) for name in columns or [KEY]})
