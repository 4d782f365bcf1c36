"""Streaming aggregations: feed quality metrics per window and lake totals per crawl batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    struct,
    try_divide,
    when,
    window,
)

from pricetide.functions.stamps import try_parse_timestamp
from pricetide.operators.relational import with_column_no_pushdown, first_per_key
from pricetide.plans.quality.price_table import has_invalid_price
from pricetide.schemas import NAME, PRICE, SHOP, RAW_TIMESTAMP, EVENT_TIME
from pricetide.sources.lake import DATA_FILE, VERSION, parse_file_actions, last_actions
from pricetide.storage.workspace import materialize, scratch_folder
from pricetide.streaming.job import StreamJob, collect_distinct_values, is_batch_pending
from pricetide.streaming.state import MergeOnReadState


class QualityWindows(StreamJob):
    """Counts rows and quality check violations per shop over sliding event-time windows.

    The state is only one row per window and shop, so it lives in Spark's state store and needs
    only a few partitions regardless of cluster size.
    """

    output_mode = "update"
    query_settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, folder)
        self.length, self.slide = length, slide
        self.counts = self.table(
            "quality_windows",
            f"window_start timestamp, {SHOP} string, "
            "row_count bigint, null_names bigint, null_prices bigint, bad_prices bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = with_column_no_pushdown(
            stream, EVENT_TIME, try_parse_timestamp(RAW_TIMESTAMP)
        )
        windowed_df = events_df.groupBy(
            window(EVENT_TIME, self.length, self.slide), SHOP
        ).agg(
            count("*").alias("row_count"),
            count_if(isnull(NAME)).alias("null_names"),
            count_if(isnull(PRICE)).alias("null_prices"),
            count_if(has_invalid_price()).alias("bad_prices"),
        )
        return windowed_df.select(col("window.start").alias("window_start"), "*").drop(
            "window"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the window counts. Counts only increase, so the largest is the latest and replays are idempotent."""
        combined_df = self.counts.read().unionByName(batch)
        self.counts.replace(
            first_per_key(combined_df, ["window_start", SHOP], -col("row_count")),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class LakeTotals(StreamJob):
    """Maintains totals per raw timestamp and shop from the lake's transaction log.

    Each commit version must arrive complete and in order.

    A maximum cannot be retracted when a file is removed, so subtotals are stored per file. Each
    micro-batch writes one row per added or removed file and reads only the added files: `read_files`
    takes their names and returns their rows with a `data_file` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_files: Callable[[list[str]], DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        self.read_files = read_files
        counts_ddl = f"{RAW_TIMESTAMP} string, {SHOP} string, row_count bigint, priced_rows bigint"
        parts_ddl = (
            f"parts array<struct<{counts_ddl}, price_sum double, max_price double>>"
        )
        table = self.table(
            "file_totals",
            f"{DATA_FILE} string, {VERSION} bigint, is_add boolean, {parts_ddl}",
        )
        self.subtotals = MergeOnReadState(table, last_actions)
        self.totals = self.table(
            "batch_totals", f"{counts_ddl}, mean_price double, max_price double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_file_actions(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.subtotals.table, batch_id):
            with scratch_folder(self.spark, "actions") as scratch_dir:
                actions_df = materialize(last_actions(batch), scratch_dir)
                added_df = self.read_files(
                    collect_distinct_values(actions_df.filter("is_add"), DATA_FILE)
                )
                self.subtotals.add(
                    actions_df.join(
                        _compute_file_subtotals(added_df), DATA_FILE, "left"
                    ),
                    batch_id,
                )
        if is_batch_pending(self.totals, batch_id):
            self.totals.replace(
                _compute_batch_totals(self.subtotals.read().select(inline("parts"))),
                batch_id=batch_id,
            )

    def result(self) -> DataFrame:
        return self.totals.read()


def _compute_file_subtotals(df: DataFrame) -> DataFrame:
    valid_price = when(~has_invalid_price(), col(PRICE))
    subtotals_df = df.groupBy(DATA_FILE, RAW_TIMESTAMP, SHOP).agg(
        count("*").alias("row_count"),
        count(valid_price).alias("priced_rows"),
        F.sum(valid_price).alias("price_sum"),
        F.max(valid_price).alias("max_price"),
    )
    return subtotals_df.groupBy(DATA_FILE).agg(
        collect_list(struct(*subtotals_df.drop(DATA_FILE).columns)).alias("parts")
    )


def _compute_batch_totals(subtotals_df: DataFrame) -> DataFrame:
    return subtotals_df.groupBy(RAW_TIMESTAMP, SHOP).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("priced_rows").alias("priced_rows"),
        try_divide(F.sum("price_sum"), F.sum("priced_rows")).alias("mean_price"),
        F.max("max_price").alias("max_price"),
    )
