"""Survival analysis of price durations, which indicates how quickly stored prices become stale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    isnotnull,
    lag,
    lead,
    product,
    when,
)

from pricetide.plans.prices import series
from pricetide.plans.prices.series import PRICE_DAY
from pricetide.schemas import LISTING_KEY, PRICE, SHOP


def build_price_spells(feed: DataFrame) -> DataFrame:
    """Return one row per change in a listing's daily price, with `direction`, `duration_days` and `has_ended`.

    A spell ends at the next price change. An ongoing spell is right-censored at the listing's last
    priced day. A listing's first price is excluded because its start date was not observed.
    """
    listing_window = series.listing_day_window()
    unbounded_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_prices = series.daily_prices(feed).withColumns(
        {
            "previous_price": lag(PRICE).over(listing_window),
            "last_day": F.max(PRICE_DAY).over(unbounded_window),
        }
    )
    price_changes = daily_prices.filter(col(PRICE) != col("previous_price")).withColumn(
        "end", lead(PRICE_DAY).over(listing_window)
    )
    return price_changes.select(
        *LISTING_KEY,
        col(PRICE_DAY).alias("start_day"),
        when(col(PRICE) > col("previous_price"), "up")
        .otherwise("down")
        .alias("direction"),
        datediff(coalesce("end", "last_day"), PRICE_DAY).alias("duration_days"),
        isnotnull("end").alias("has_ended"),
    )


def estimate_survival_curves(
    spells: DataFrame, by: Sequence[str] = (SHOP, "direction")
) -> DataFrame:
    """Compute the Kaplan-Meier estimate, per group, of the share of spells that outlast each duration.

    Ongoing spells are `censored`: they count as `at_risk` for as long as they were observed. The
    windows run over one row per duration, so their size is bounded by the date range.
    """
    counts = spells.groupBy(*by, "duration_days").agg(
        count_if("has_ended").alias("ended"),
        count_if(~col("has_ended")).alias("censored"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy("duration_days")
    at_risk_window = Window.partitionBy(*by).orderBy(desc("duration_days"))
    counts = counts.withColumn(
        "at_risk", F.sum(col("ended") + col("censored")).over(at_risk_window)
    )
    survival = product(1 - col("ended") / col("at_risk")).over(cumulative_window)
    return counts.select(
        *by, "duration_days", "at_risk", "ended", "censored", survival.alias("survival")
    )
