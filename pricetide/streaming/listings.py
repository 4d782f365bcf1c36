"""Streaming jobs that monitor listings: price drop alerts, undercut detection and sessionization."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from pricetide.functions.stamps import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_index
from pricetide.operators.relational import latest_per_key
from pricetide.plans.prices import series
from pricetide.schemas import INGEST_DATE, KEY, LISTING_KEY, PRICE, SHOP, EVENT_TIME
from pricetide.storage.workspace import materialize, scratch_folder
from pricetide.streaming.job import StreamJob, collect_distinct_values, is_batch_pending
from pricetide.streaming.state import MergeOnReadState

EPOCH_DAY = "epoch_day"

_LISTING_SCHEMA = f"{KEY} binary, {SHOP} string"
_POINT_SCHEMA = f"{_LISTING_SCHEMA}, {EVENT_TIME} timestamp, {PRICE} double"
# The self-join holds several copies of each task's price points, so size tasks by row count, not shuffle bytes.
_POINTS_PER_TASK = 200_000


class PriceDropAlerts(StreamJob):
    """Emits an alert when a listing's price falls to at most `ratio` times its last known price.

    Daily partitions must arrive complete and in order; multiple days in one micro-batch are evaluated
    in date order. Prices no newer than the last known one are ignored, so alerts are never revised.
    """

    def __init__(self, spark: SparkSession, folder: str, ratio: float = 0.75) -> None:
        super().__init__(spark, folder)
        self.ratio = ratio
        table = self.table("last_known_prices", _POINT_SCHEMA)
        self.last_known = MergeOnReadState(
            table, lambda df: latest_per_key(df, LISTING_KEY, EVENT_TIME)
        )
        self.alerts = self.table(
            "alerts", f"{_POINT_SCHEMA}, previous_time timestamp, previous_price double"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit alerts before updating the last known prices, so a failure between the two writes is safe to retry."""
        if not is_batch_pending(self.last_known.table, batch_id):
            return
        is_price_drop = col(PRICE) <= self.ratio * col("previous_price")
        with scratch_folder(self.spark, "steps") as temp_dir:
            points_df = materialize(
                series.price_points(batch_df, INGEST_DATE), temp_dir
            )
            combined_df = self.last_known.read(
                points_df.select(*LISTING_KEY)
            ).unionByName(points_df, allowMissingColumns=True)
            transitions_df = materialize(
                _get_in_order_transitions(combined_df).filter(
                    is_price_drop | col("is_last")
                ),
                temp_dir,
            )
            if is_batch_pending(self.alerts, batch_id):
                self.alerts.append(
                    transitions_df.filter(is_price_drop).drop("is_last"),
                    batch_id=batch_id,
                )
            self.last_known.add(
                transitions_df.filter("is_last").select(
                    *LISTING_KEY, EVENT_TIME, PRICE
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


class Undercuts(StreamJob):
    """Joins each price to any higher competitor prices for the same product in the preceding `hours` hours.

    A late row can lower either price and invalidate a pair, which a stream-stream join cannot
    retract. Instead, pairs are recomputed for the days affected by each micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 12) -> None:
        super().__init__(spark, folder)
        self.span = hours * SECONDS_PER_HOUR
        self.points = self.table(
            "price_points", f"{_POINT_SCHEMA}, {EPOCH_DAY} bigint", EPOCH_DAY
        )
        time_fields = "offer_time timestamp, rival_time timestamp"
        pair_schema = f"{_LISTING_SCHEMA}, {time_fields}, {PRICE} double, rival_price double, {EPOCH_DAY} bigint"
        self.pairs = self.table("undercuts", pair_schema, EPOCH_DAY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        epoch_day = period_index(EVENT_TIME, SECONDS_PER_DAY).alias(EPOCH_DAY)
        if is_batch_pending(self.points, batch_id):
            self.points.append(
                series.price_points(batch_df).select("*", epoch_day), batch_id=batch_id
            )
        if is_batch_pending(self.pairs, batch_id):
            lookback_days = math.ceil(self.span / SECONDS_PER_DAY)
            offer_days = _expand_days_by_offsets(
                collect_distinct_values(series.offers(batch_df), epoch_day),
                range(lookback_days + 1),
            )
            points_df = self.points.read(
                partitions=_expand_days_by_offsets(offer_days, range(-lookback_days, 1))
            )
            self.pairs.replace_partitions(
                self._pairs(points_df, offer_days), offer_days, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.pairs.read().drop(EPOCH_DAY)

    def _pairs(self, points_df: DataFrame, offer_days: list[int]) -> DataFrame:
        """Find undercut pairs by self-joining hourly buckets (at most 3,600 points each), then exploding the matches.

        Buckets match only if they are from different shops, within the lookback window, and the offer's minimum
        price is below the competitor's maximum, so cost scales with input points plus output pairs. Points are
        replicated to each offer day they can match and shuffled once; both sides of the join reuse that shuffle.
        """
        lookback_hours = math.ceil(self.span / SECONDS_PER_HOUR)
        first_day, last_day = (
            floor(
                (period_index(EVENT_TIME, SECONDS_PER_HOUR) + offset)
                * SECONDS_PER_HOUR
                / SECONDS_PER_DAY
            )
            for offset in (0, lookback_hours)
        )
        replicated_df = points_df.withColumn(
            EPOCH_DAY, explode(sequence(first_day, last_day))
        )
        num_partitions = max(
            points_df.count() // _POINTS_PER_TASK + 1,
            self.spark.sparkContext.defaultParallelism,
        )
        replicated_df = replicated_df.filter(
            col(EPOCH_DAY).isin(offer_days)
        ).repartition(num_partitions, KEY, EPOCH_DAY)
        min_prices_df = replicated_df.groupBy(*LISTING_KEY, EPOCH_DAY, EVENT_TIME).agg(
            F.min(PRICE).alias(PRICE)
        )
        hourly_df = min_prices_df.groupBy(
            *LISTING_KEY,
            EPOCH_DAY,
            period_index(EVENT_TIME, SECONDS_PER_HOUR).alias("hour"),
        ).agg(
            F.min(PRICE).alias("low"),
            F.max(PRICE).alias("high"),
            collect_list(struct(EVENT_TIME, PRICE)).alias("points"),
        )
        # The offer is the later bucket. Filtering on its side alone would be pushed down and prevent shuffle reuse.
        is_on_offer_day = (
            greatest("offers.hour", "rivals.hour") * SECONDS_PER_HOUR
            >= col(EPOCH_DAY) * SECONDS_PER_DAY
        )
        matched_df = (
            hourly_df.alias("offers")
            .join(hourly_df.alias("rivals").hint("merge"), [KEY, EPOCH_DAY])
            .filter(
                is_on_offer_day
                & (col(f"offers.{SHOP}") != col(f"rivals.{SHOP}"))
                & (col("offers.hour") - col("rivals.hour")).between(0, lookback_hours)
                & (col("offers.low") < col("rivals.high"))
            )
        )
        offer, rival = col("offer"), col("rival")
        candidate_offers_df = matched_df.withColumn(
            "offer", explode("offers.points")
        ).filter(offer[PRICE] < col("rivals.high"))
        pairs_df = candidate_offers_df.withColumn("rival", explode("rivals.points"))
        lag_seconds = unix_seconds(offer[EVENT_TIME]) - unix_seconds(rival[EVENT_TIME])
        return pairs_df.filter(
            (offer[PRICE] < rival[PRICE]) & lag_seconds.between(0, self.span)
        ).select(
            KEY,
            f"offers.{SHOP}",
            offer[EVENT_TIME].alias("offer_time"),
            rival[EVENT_TIME].alias("rival_time"),
            offer[PRICE].alias(PRICE),
            rival[PRICE].alias("rival_price"),
            EPOCH_DAY,
        )


class ListingSpells(StreamJob):
    """Sessionizes each listing's observations. An inactivity gap longer than `gap_hours` ends a session.

    Each micro-batch is aggregated into partial sessions that are merged with the stored ones, so a
    late row can extend a session or merge two sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 60) -> None:
        super().__init__(spark, folder)
        self.gap = gap_hours * SECONDS_PER_HOUR
        table = self.table(
            "spells",
            f"{_LISTING_SCHEMA}, first_seen timestamp, last_seen timestamp, row_count bigint",
        )
        self.spells = MergeOnReadState(table, self._merged)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.spells.table, batch_id):
            return
        events_df = series.get_listing_observations(batch_df).select(
            *LISTING_KEY,
            col(EVENT_TIME).alias("first_seen"),
            col(EVENT_TIME).alias("last_seen"),
            lit(1).alias("row_count"),
        )
        # Events in the same gap-sized tumbling window always belong to the same session.
        self.spells.add(
            _merge_sessions(events_df, period_index("first_seen", self.gap)), batch_id
        )

    def result(self) -> DataFrame:
        return self.spells.read()

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        listing_window = Window.partitionBy(*LISTING_KEY).orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            listing_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = sessions_df.withColumn(
            "after_gap",
            unix_seconds("first_seen") - unix_seconds(previous_end) > self.gap,
        )
        return _merge_sessions(sessions_df, count_if("after_gap").over(listing_window))


def _get_in_order_transitions(points_df: DataFrame) -> DataFrame:
    """Return incoming price points with their previous time and price, dropping out-of-order points.

    Stored points have a null ingest date, so they sort first and are excluded from the output.
    """
    arrival_window = Window.partitionBy(*LISTING_KEY).orderBy(
        asc_nulls_first(INGEST_DATE), EVENT_TIME
    )
    max_prior_time = F.max(EVENT_TIME).over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_order_df = points_df.withColumn(
        "is_new", coalesce(col(EVENT_TIME) > max_prior_time, lit(True))
    ).filter("is_new")
    transition_cols = {
        "previous_time": lag(EVENT_TIME).over(arrival_window),
        "previous_price": lag(PRICE).over(arrival_window),
        "is_last": lead(EVENT_TIME).over(arrival_window).isNull(),
    }
    return (
        in_order_df.withColumns(transition_cols)
        .filter(isnotnull(INGEST_DATE))
        .select(*LISTING_KEY, EVENT_TIME, PRICE, *transition_cols)
    )


def _merge_sessions(sessions_df: DataFrame, session_id: Column) -> DataFrame:
    grouped_sessions = sessions_df.withColumn("spell", session_id).groupBy(
        *LISTING_KEY, "spell"
    )
    return grouped_sessions.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("row_count").alias("row_count"),
    ).drop("spell")


def _expand_days_by_offsets(days: Iterable[int], offsets: range) -> list[int]:
    return sorted({day + offset for day in days for offset in offsets})
