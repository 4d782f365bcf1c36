"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum

from pricetide.operators.skew import exclusive_running_sum
from pricetide.storage.workspace import materialize

# Bins are about 0.1% wide, so values spanning six orders of magnitude need about 14,000 bins.
BINS_PER_LOG_UNIT = 1024


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` per key, averaging the two middle values for even counts.

    Keys must be non-null, and values must be finite and non-null. Spark's built-in `median` collects a
    group's distinct values in one task. This instead uses a histogram to locate the one or two bins
    containing the middle ranks, and sorts only the distinct values in those bins.
    """
    keys = list(keys)
    bin_index = floor(signum(value_col) * log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT)
    value_counts = materialize(df.groupBy(*keys, value_col).count()).withColumn(
        "_bin", bin_index
    )

    total = F.sum("count").over(Window.partitionBy(*keys))
    histogram = value_counts.groupBy(*keys, "_bin").agg(F.sum("count").alias("count"))
    histogram = histogram.withColumns(
        {"_before": exclusive_running_sum("count", keys, ["_bin"]), "_total": total}
    )
    contains_median = col("_total").between(
        2 * col("_before"), 2 * (col("_before") + col("count"))
    )
    median_bins = histogram.filter(contains_median).drop("count")

    middle_values = (
        value_counts.join(median_bins, [*keys, "_bin"])
        .withColumn(
            "_before",
            col("_before")
            + exclusive_running_sum("count", [*keys, "_bin"], [value_col]),
        )
        .filter(contains_median)
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
