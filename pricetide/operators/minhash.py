"""Approximate nearest neighbor search over sets, using MinHash and locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    explode,
    lit,
    size,
    struct,
)

from pricetide.functions.bitmaps import build_token_bitmap, overlap_upper_bound
from pricetide.functions.ordering import first_by
from pricetide.operators.relational import with_column_no_pushdown, first_per_key
from pricetide.operators.skew import tiled_join
from pricetide.storage.workspace import materialize

HASHES_PER_BAND = 6


def find_nearest_sets(
    sets: DataFrame, threshold: float, recall: float = 0.95
) -> DataFrame:
    """Find each probe's most similar target within its LSH buckets, with Jaccard similarity of at least `threshold`.

    `sets` has a unique `id`, `is_probe`, and `tokens`, a non-empty array of distinct 64-bit hashes;
    it is scanned several times. A pair exactly at the threshold shares a bucket with probability `recall`,
    and more similar pairs with higher probability. Returns `probe_id`, `target_id` and their exact `similarity`.

    Each probe is first compared with the smallest target in each of its buckets to get a baseline.
    The other targets are pruned by bitmap, and only those that could beat the baseline are verified.
    Many equally similar near-duplicates therefore yield few pairs, and their buckets are spread over many tasks.
    """
    num_bands = math.ceil(
        math.log(1 - recall) / math.log(1 - threshold**HASHES_PER_BAND)
    )
    bucketed = (
        materialize(_compute_sketches(sets, num_bands))
        .withColumn("bucket", explode("buckets"))
        .drop("buckets")
    )
    probes = bucketed.filter("is_probe")
    targets = bucketed.filter("NOT is_probe")
    smallest_targets = first_per_key(targets, ["bucket"], "size", "id")
    baseline = materialize(
        _select_best_matches(
            _find_candidate_pairs(
                probes.withColumn("wanted", lit(threshold)), smallest_targets
            ),
            sets,
            threshold,
        )
    )
    probe_thresholds = baseline.select(
        col("probe_id").alias("id"), (col("similarity") + 1e-9).alias("wanted")
    )
    candidates = _find_candidate_pairs(
        probes.join(probe_thresholds, "id", "left").fillna(threshold, ["wanted"]),
        targets,
    )
    return _select_best_matches(
        candidates.union(baseline.select("probe_id", "target_id")), sets, threshold
    )


def _compute_sketches(sets: DataFrame, num_bands: int) -> DataFrame:
    """Compute each set's `size`, `bitmap` and `buckets`. Two sets share a bucket if all MinHash values in a band match.

    Every token is rehashed over a hundred times, which is too many columns for whole-stage code generation,
    so the hashing is vectorized in NumPy. Multiplying by an odd number permutes the 64-bit token hashes.
    """
    multipliers = (
        np.random.default_rng(0).integers(-(2**63), 2**63, (num_bands, HASHES_PER_BAND))
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_buckets(tokens: pa.Array) -> pa.Array:
        hashes = tokens.flatten().to_numpy()
        offsets = tokens.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        bucket_keys = np.zeros((len(tokens), num_bands), np.int64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            bucket_keys[:, band] = bucket_keys[
                :, band
            ] * multiplier + np.minimum.reduceat(hashes * multiplier, starts)
        return pa.ListArray.from_arrays(
            np.arange(0, bucket_keys.size + 1, num_bands), bucket_keys.ravel()
        )

    sketch_cols = {
        "size": size("tokens"),
        "bitmap": build_token_bitmap("tokens"),
        "buckets": compute_buckets("tokens"),
    }
    return sets.withColumns(sketch_cols).select("id", "is_probe", *sketch_cols)


def _find_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return same-bucket pairs whose bitmap upper bound on similarity meets the probe's `wanted` threshold."""
    max_overlap = overlap_upper_bound("p", "t")
    max_similarity = max_overlap / (col("p.size") + col("t.size") - max_overlap)
    probes = probes.select(
        "bucket", struct("id", "size", "bitmap", "wanted").alias("p")
    )
    targets = targets.select("bucket", struct("id", "size", "bitmap").alias("t"))
    pairs = tiled_join(probes, targets, ["bucket"], "p.id", "t.id").filter(
        max_similarity >= col("p.wanted")
    )
    return pairs.select(col("p.id").alias("probe_id"), col("t.id").alias("target_id"))


def _select_best_matches(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    tokens = sets.select("id", "tokens")
    pairs = candidates.distinct().join(tokens.toDF("probe_id", "a"), "probe_id")
    pairs = pairs.join(tokens.toDF("target_id", "b"), "target_id")
    pairs = with_column_no_pushdown(pairs, "shared", size(array_intersect("a", "b")))
    similarity = col("shared") / (size("a") + size("b") - col("shared"))
    return (
        pairs.filter(similarity >= threshold)
        .groupBy("probe_id")
        .agg(
            first_by("target_id", -similarity, "target_id").alias("target_id"),
            F.max(similarity).alias("similarity"),
        )
    )
