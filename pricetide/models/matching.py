"""Product matching: classify whether two shops' titles refer to the same product."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    size,
    struct,
    try_divide,
    when,
)

from pricetide.functions.names import key_text, text_key
from pricetide.models import lexicon
from pricetide.models.fitting import assemble_features, fit_and_predict_proba
from pricetide.schemas import NAME
from pricetide.storage.workspace import materialize


def score_pairs(labels: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on labeled pairs queued before `train_cutoff` and compute a `match_score` for the remaining pairs.

    Titles are normalized with a lexicon learned from the same training pairs, so promotional text and
    language do not count as differences. A logistic regression scores the remaining differences.
    """
    is_train = col("queued_at") < train_cutoff
    titles = (
        labels.select(explode(array("name_01", "name_02")).alias(NAME))
        .dropna()
        .distinct()
    )
    translations = materialize(
        lexicon.translate_titles(titles, lexicon.learn_lexicon(labels.filter(is_train)))
    )

    pairs = labels
    for side, name_col in (("a", "name_01"), ("b", "name_02")):
        side_terms = translations.select(
            "title_id", struct("terms", "unknown").alias(side)
        )
        pairs = pairs.withColumn("title_id", text_key(name_col)).join(
            side_terms, "title_id", "left"
        )
    has_names = (isnotnull("name_01") & isnotnull("name_02")).alias("has_names")
    pairs = materialize(
        pairs.select(
            "pair_id",
            "queued_at",
            "same_product",
            has_names,
            assemble_features(_pair_features()),
        )
    )

    train_df = (
        pairs.filter(is_train & col("has_names"))
        .withColumnRenamed("same_product", "label")
        .dropna()
    )
    classifier = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    scored = fit_and_predict_proba(
        classifier, train_df, pairs.filter(~is_train), "probability"
    )
    score = when(col("has_names"), col("probability")).otherwise(0.0)
    return scored.select(
        "pair_id",
        "same_product",
        score.alias("match_score"),
        (score >= 0.5).alias("predicted_same"),
    )


def _pair_features() -> list[Column]:
    a, b = col("a"), col("b")
    unmatched_a = lexicon.count_unmatched_terms(a, b)
    unmatched_b = lexicon.count_unmatched_terms(b, a)
    overlap = size(array_intersect(a["terms"], b["terms"]))
    return [
        key_text("name_01") == key_text("name_02"),
        get(a["terms"], 0) == get(b["terms"], 0),
        lexicon.terms_with_digits(a["terms"]) == lexicon.terms_with_digits(b["terms"]),
        # Extra terms on one side are harmless; unmatched terms on both sides indicate a mismatch.
        least(unmatched_a, unmatched_b) > 0,
        greatest(unmatched_a, unmatched_b) > 0,
        try_divide(overlap, least(size(a["terms"]), size(b["terms"]))),
    ]
