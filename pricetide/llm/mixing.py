"""Source mixing by target weight, with exact word counts, using only built-in Spark functions.

Each source gets a word budget. It is repeated for as many full epochs as fit, and the remainder is
sampled from its documents in pseudorandom hash order. The running total in that order is a
two-level prefix sum, across and within key ranges, so no task has to sort an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricetide.llm.columns import WHITESPACE_CHARS, WORD_PATTERN, words
from pricetide.operators.skew import exclusive_running_sum
from pricetide.storage.workspace import materialize

# A key's leading bits determine its range. Each source is sorted in at least 4,096 ranges, and in
# several per shuffle partition, so tasks stay balanced even when one source has most of the rows.
_MIN_RANGE_BITS = 12
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixConfig:
    """Settings for how much of each source to sample.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a list
    assigned round-robin to the sources in code point order, nulls last. The mix contains `scale` times
    the corpus word count. No source is repeated for more than `max_epochs` epochs; any shortfall is
    redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a scale of 0 or more, and at least one epoch"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size` in words, `source_size`, source `target`, words `taken` and `source`.

    Null text has size 0, and a null source is treated like any other. Duplicate rows count separately.
    Other columns are ignored. The result depends on the seed but not on partitioning.
    """
    allocations = _allocate_budget(docs, struct("doc_id", "source"), config)
    return allocations.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix, emitting each row once per zero-based `epoch` in which it is sampled.

    The document that exhausts a source's budget is truncated after the last budgeted word. Rows without
    words are dropped. Other columns are kept, but an existing `epoch` column is overwritten.
    """
    size = col("size")
    taken = col("taken")
    epoch = col("epoch")
    sampled_docs = _allocate_budget(docs, struct("*"), config).filter(taken > 0)
    epoch_rows = sampled_docs.withColumn(
        "epoch", explode(sequence(lit(0), _integer_divide(taken - 1, size).cast("int")))
    )
    remaining_words = taken - epoch * size
    text = when(remaining_words >= size, col("row.text")).otherwise(
        _truncate_to_words("row.text", remaining_words)
    )
    return epoch_rows.select(
        inline(array(col("row").withField("text", text).withField("epoch", epoch)))
    )


def _allocate_budget(docs: DataFrame, row: Column, config: MixConfig) -> DataFrame:
    sort_key = xxhash64(lit(config.seed), "doc_id", "text")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(
        (_RANGES_PER_PARTITION * num_partitions).bit_length(), _MIN_RANGE_BITS
    )
    keyed_docs = docs.select(
        row.alias("row"),
        # Wrap the source in a struct to make joins on it null-safe.
        struct("source").alias("pool"),
        shiftright(sort_key, 64 - range_bits).alias("range"),
        sort_key.alias("key"),
        F.size(words("text")).cast("long").alias("size"),
    )
    range_sizes = materialize(
        keyed_docs.groupBy("pool", "range").agg(F.sum("size").alias("words"))
    )
    targets = _with_source_targets(
        range_sizes.groupBy("pool").agg(F.sum("words").alias("source_size")), config
    )
    range_offsets = range_sizes.select(
        "pool",
        "range",
        exclusive_running_sum("words", ["pool"], ["range"]).alias("start"),
    )

    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    word_offset = col("start") + exclusive_running_sum(
        "size", ["pool", "range"], ["key"]
    )
    partial_epoch_words = least(
        "size", greatest(budget % source_size - word_offset, lit(0))
    )
    joined_docs = keyed_docs.join(
        range_offsets.join(targets, "pool").hint("merge"), ["pool", "range"]
    )
    return joined_docs.withColumn(
        "taken",
        _integer_divide(budget, source_size) * col("size") + partial_epoch_words,
    )


def _with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` by water-filling: its weight times a common level, capped at its capacity.

    Sources saturate in order of capacity per unit weight. Each source yields a candidate level by
    assuming that exactly the preceding sources are saturated. No candidate exceeds the true level and
    one equals it, so the maximum is used. The unpartitioned windows only process one row per source.
    """
    weight = col("weight")
    capacity = col("source_size") * config.max_epochs
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "pool"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    remaining_words = config.scale * F.sum("source_size").over(
        full_window
    ) - sum_preceding(capacity)
    level = when(
        weight > 0,
        try_divide(
            remaining_words, F.sum(weight).over(full_window) - sum_preceding(weight)
        ),
    )
    levels = sources.withColumn("weight", _source_weight(config.weights)).withColumn(
        "level", level
    )
    target = least(
        capacity, weight * coalesce(F.max("level").over(full_window), lit(0.0))
    )
    return levels.select("pool", "source_size", target.alias("target"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = col("pool.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*weight_cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _truncate_to_words(text: str, num_words: Column) -> Column:
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[{WHITESPACE_CHARS}]*+{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, num_words.cast("int")), "")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
