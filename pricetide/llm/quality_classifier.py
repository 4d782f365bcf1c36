"""Document quality scoring that combines a text classifier with site-level priors.

A logistic regression scores each text. Its likelihood ratio then updates a prior computed from the
other documents under the same path, shrunk towards the host mean and in turn towards the corpus mean.
The amount of shrinkage is also estimated from the corpus (Jewell, "The use of collateral data in
credibility theory: a hierarchical model", 1975).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    xxhash64,
)

from pricetide.llm.arrays import (
    to_list_array,
    to_ragged_array,
    hash_words,
    rebatch_by_size,
    offsets_to_row_indices,
    splitmix64,
    sort_unique_per_row,
)
from pricetide.llm.columns import has_word, select_id_and_text
from pricetide.operators.skew import salted_join
from pricetide.storage.workspace import materialize

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_NUM_WORD_LENGTH_BINS = 16
_NUM_WORD_BUCKETS = 256
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _NUM_WORD_LENGTH_BINS + _NUM_WORD_BUCKETS + 3

# Clip the prior so that a document's text can still outweigh a uniformly good or bad site.
_MAX_PRIOR = 0.99


@dataclass(frozen=True)
class TextModel:
    """A linear model of the log odds that a text is high quality, plus the base log odds of its training set."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float


@dataclass(frozen=True)
class VarianceComponents:
    """The corpus mean quality and its variance within paths, between paths and between hosts."""

    mean: float
    within_paths: float
    between_paths: float
    between_hosts: float


def url_host(url: Column | str) -> Column:
    """Return the lowercased URL host without a `www.` or `m.` prefix, or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Return one row per input row with `score`, the probability of high quality, and `kept` (`score` >= 0.5).

    `labels` has `doc_id` and `quality` (0 or 1). Null labels are ignored and duplicates are averaged.
    The text model is fitted on at most `max_training_rows` labels; the site statistics cover every row,
    using its label if present and its `text_score` otherwise. `host_prior` and `path_prior` are
    leave-one-out estimates.

    A null host or path forms its own group. A text with no words scores 0 and is excluded from the site
    statistics. If there are no labels, all remaining texts score 0.5. Other columns are ignored.
    """
    labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    labels = materialize(labels.agg(avg(col("quality").cast("double")).alias("label")))
    model = fit_text_model(docs, labels, max_training_rows)

    keyed_df = select_id_and_text(
        docs, _site_key(host).alias("host"), _site_key(host, path).alias("path")
    )
    scored_df = _score_texts(keyed_df, model).join(labels, "doc_id", "left")
    value = when(isnotnull("log_odds"), coalesce("label", _sigmoid(col("log_odds"))))
    scored_df = materialize(
        scored_df.select("doc_id", "host", "path", "log_odds", value.alias("value"))
    )

    prior = least(greatest("path_prior", lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
    posterior_log_odds = (
        col("log_odds") - model.base_log_odds + log(prior / (1 - prior))
    )
    score = coalesce(_sigmoid(posterior_log_odds), lit(0.0))
    return with_site_priors(scored_df).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).alias("kept"),
        coalesce(_sigmoid(col("log_odds")), lit(0.0)).alias("text_score"),
        "host_prior",
        "path_prior",
    )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`: the leave-one-out expected `value` for each row's host and path.

    `df` must be materialized and have `doc_id`, a nullable `value`, and non-null keys `host` and
    `path`, where each `path` belongs to exactly one `host`.
    """
    value = col("value")
    n = col("n")
    total = col("total")
    aggregates = [
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    ]
    path_stats = materialize(df.groupBy("host", "path").agg(*aggregates).fillna(0.0))
    components = estimate_variance_components(path_stats)

    def compute_precision_terms(
        count: Column, value_sum: Column
    ) -> tuple[Column, Column]:
        """Return a path mean's precision as an estimate of its host, and its precision-weighted deviation from the corpus mean."""
        scaled_variance = components.within_paths + components.between_paths * count
        return (
            count / scaled_variance,
            (value_sum - components.mean * count) / scaled_variance,
        )

    precision, deviation = compute_precision_terms(n, total)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision).alias("weights"), F.sum(deviation).alias("pulls")
    )
    site_stats = salted_join(path_stats, host_stats, ["host"], "path").drop("host")

    loo_precision, loo_deviation = compute_precision_terms(
        n - value.isNotNull().cast("int"), total - coalesce(value, lit(0.0))
    )
    host_precision = col("weights") - precision + loo_precision
    host_deviation = col("pulls") - deviation + loo_deviation
    host_shift = (
        components.between_hosts
        * host_deviation
        / (1 + components.between_hosts * host_precision)
    )
    path_shift = host_shift + components.between_paths * (
        loo_deviation - loo_precision * host_shift
    )
    return salted_join(df, site_stats, ["path"], "doc_id").select(
        *df.columns,
        (components.mean + host_shift).alias("host_prior"),
        (components.mean + path_shift).alias("path_prior"),
    )


def estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Estimate variance components from each path's `n`, `total` and `squares` (nested ANOVA, method of moments)."""
    n = col("n").cast("double")
    total = col("total")
    host_stats = path_stats.filter(n > 0).groupBy("host")
    host_stats = host_stats.agg(
        F.sum(n).alias("n"),
        F.sum(total).alias("total"),
        F.sum("squares").alias("squares"),
        F.count("*").alias("paths"),
        F.sum(total * total / n).alias("by_path"),
        F.sum(n * n).alias("path_sizes"),
    )
    size_columns = {
        "hosts": lit(1),
        "host_sizes": n * n,
        "nested_sizes": col("path_sizes") / n,
    }
    host_stats = host_stats.withColumns(
        {**size_columns, "by_host": total * total / n}
    ).drop("host")
    sums = host_stats.agg(
        *[F.sum(name).alias(name) for name in host_stats.columns]
    ).first()
    if not sums.n:
        return VarianceComponents(0.5, 0.25, 0.0, 0.0)

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(sum_of_squares, 0.0) / dof if dof > 1e-6 else 0.0

    mean = sums.total / sums.n
    # One Bernoulli(0.5) pseudo-observation keeps the within-path variance positive when every path has a single row.
    within_paths = estimate_variance(
        sums.squares - sums.by_path + 0.25, sums.n - sums.paths + 1
    )
    between_paths = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_paths,
        sums.n - sums.nested_sizes,
    )
    expected_squares = (sums.hosts - 1) * within_paths + (
        sums.nested_sizes - sums.path_sizes / sums.n
    ) * between_paths
    between_hosts = estimate_variance(
        sums.by_host - mean * sums.total - expected_squares,
        sums.n - sums.host_sizes / sums.n,
    )
    return VarianceComponents(mean, within_paths, between_paths, between_hosts)


def fit_text_model(
    docs: DataFrame, labels: DataFrame, max_rows: int, penalty: float = 10.0
) -> TextModel:
    """Fit a ridge logistic regression on up to `max_rows` labelled texts, sampled by id hash. Label ids must be unique."""

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return df.orderBy(xxhash64("doc_id")).limit(max_rows)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            features = _extract_features(batch["text"])[0].astype(np.float32)
            feature_lists = to_list_array(
                features.ravel(), np.arange(len(batch) + 1) * _NUM_FEATURES
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "features": feature_lists,
                }
            )

    sampled_labels = broadcast(
        sample_by_hash(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    )
    training_df = select_id_and_text(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .filter(has_word("text")),
        "label",
    )
    features_df = training_df.mapInArrow(
        featurize_batches, "doc_id long, label double, features array<float>"
    )
    table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return TextModel(np.zeros(_NUM_FEATURES), 0.0, 0.0)

    features, targets = (
        table["features"].combine_chunks().flatten().to_numpy(),
        table["label"].to_numpy(),
    )
    features = features.reshape(len(targets), _NUM_FEATURES)
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.01
    base_log_odds = float(
        np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    )
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
    coefficients = np.zeros(_NUM_FEATURES + 1)
    for _ in range(25):
        probabilities = 0.5 + 0.5 * np.tanh(
            (base_log_odds + design_matrix @ coefficients) / 2
        )
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        gradient = (targets - probabilities) @ design_matrix - penalty * coefficients
        newton_step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(coefficients)),
            gradient,
        )
        coefficients += newton_step
        if np.abs(newton_step).max() < 1e-3:
            break
    weights = coefficients[:-1] / scale
    return TextModel(
        weights, float(base_log_odds + coefficients[-1] - weights @ mean), base_log_odds
    )


def _score_texts(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace `text` with its predicted `log_odds`, or null if the text has no words."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            features, n_words = _extract_features(batch["text"])
            log_odds = pa.array(
                features @ model.weights + model.intercept, mask=n_words == 0
            )
            yield batch.drop_columns("text").append_column("log_odds", log_odds)

    return df.mapInArrow(
        score_batches, "doc_id long, host long, path long, log_odds double"
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and the word count of each text.

    Features cover byte class, word length and hashed word frequencies, distinct unigram and bigram
    ratios, and text length.
    """

    def compute_sqrt_frequencies(
        bins: np.ndarray, offsets: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            offsets_to_row_indices(offsets) * num_bins + bins,
            minlength=len(texts) * num_bins,
        ).reshape(-1, num_bins)
        return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])

    byte_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        byte_class[list(chars.encode())] = class_id
    data, byte_offsets = to_ragged_array(texts.fill_null(""))
    hashes, lengths, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    next_hashes = np.append(hashes[1:], hashes[:1])
    next_hashes[offsets[1:][n_words > 0] - 1] = 0
    distinct_counts = [
        np.diff(sort_unique_per_row(ngrams, offsets)[1])
        for ngrams in (hashes, splitmix64(hashes) ^ next_hashes)
    ]
    features = [
        compute_sqrt_frequencies(
            byte_class[data], byte_offsets, len(_BYTE_CLASSES) + 1
        ),
        compute_sqrt_frequencies(
            np.minimum(lengths, _NUM_WORD_LENGTH_BINS) - 1,
            offsets,
            _NUM_WORD_LENGTH_BINS,
        ),
        compute_sqrt_frequencies(
            (hashes % _NUM_WORD_BUCKETS).astype(np.int64), offsets, _NUM_WORD_BUCKETS
        ),
        *[count / np.maximum(n_words, 1) for count in distinct_counts],
        1 / np.sqrt(1 + n_words),
    ]
    return np.column_stack(features), n_words


def _site_key(*levels: Column | str) -> Column:
    """Hash the site levels into a join key that distinguishes a null level from an omitted one."""
    return xxhash64(*[part for level in levels for part in (isnull(level), level)])


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
