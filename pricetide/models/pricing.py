"""Models that predict the initial price of new listings and next-day price changes."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from pricetide.functions.names import words
from pricetide.models.fitting import assemble_features, fit_and_predict_proba
from pricetide.operators.skew import join_lookup
from pricetide.plans.prices import series
from pricetide.plans.prices.series import KEY_TEXT, PRICE_DAY
from pricetide.schemas import KEY, LISTING_KEY, PRICE, SHOP, SHOPS, EVENT_TIME
from pricetide.storage.workspace import materialize

# Minimum share of all title tokens for a word to count as common, which caps common words at 4,000.
COMMON_WORD_SHARE = 1 / 4000
# Ridge penalty, equivalent to this many pseudo-observations of zero effect for each word.
WORD_PRIOR = 1.0
# Listings with fewer offers than this are down-weighted, since a single price may be a crawl error.
MIN_TRUSTED_OFFERS = 8
# Target number of feed rows per partition when computing price history features.
HISTORY_ROWS = 200_000


def predict_first_prices(feed: DataFrame, train_cutoff: date) -> DataFrame:
    """Return `first_price` and a title-based `predicted_price` for listings first seen on or after `train_cutoff`.

    The mean log price of a training listing is modeled as the sum of a shop effect and per-word
    effects. Common words co-occur, so they are fitted jointly by ridge regression. Effects of rare
    words are stored in a lookup table and fitted in two stages: brands first, then all other words.
    Predictions are clipped to the range of the training labels.
    """
    is_train = col(PRICE_DAY) < train_cutoff
    titles = series.aggregate_by_title(
        feed,
        F.min(struct(EVENT_TIME, PRICE)).alias("first"),
        F.sum(when(is_train, log(PRICE))).alias("log_sum"),
        count_if(is_train).alias("early"),
    )
    listings = titles.groupBy(*LISTING_KEY, KEY_TEXT).agg(
        F.min("first")[PRICE].alias("first_price"),
        try_divide(F.sum("log_sum"), F.sum("early")).alias("label"),
        least(F.sum("early") / MIN_TRUSTED_OFFERS, lit(1.0)).alias("weight"),
    )
    tokens = array_append(array_distinct(words(KEY_TEXT)), col(SHOP))
    listings = materialize(listings.withColumn("tokens", tokens))
    train_df = listings.filter(isnotnull("label"))
    num_rows, num_tokens, min_label, max_label = train_df.agg(
        count("*"), F.sum(size("tokens")), F.min("label"), F.max("label")
    ).first()
    if not num_rows:
        return listings.select(
            *LISTING_KEY,
            "first_price",
            lit(None).cast("double").alias("predicted_price"),
        ).limit(0)

    word_counts = (
        train_df.select(explode("tokens").alias("word")).groupBy("word").count()
    )
    vocabulary = sorted(
        {
            *SHOPS,
            *(
                row.word
                for row in word_counts.filter(
                    col("count") >= COMMON_WORD_SHARE * num_tokens
                ).collect()
            ),
        }
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features", binary=True
    )
    ridge = LinearRegression(
        weightCol="weight",
        regParam=WORD_PRIOR / num_rows,
        standardization=False,
        solver="normal",
    )
    predictions = (
        ridge.fit(vectorizer.transform(train_df))
        .transform(vectorizer.transform(listings))
        .drop("features")
    )
    brand_token = F.slice("tokens", 1, 1)
    other_tokens = F.slice("tokens", 2, size("tokens"))
    for token_group in (brand_token, other_tokens):
        predictions = _add_word_effects(
            materialize(predictions),
            F.filter(token_group, lambda word: ~word.isin(vocabulary)),
        )
    price = exp(greatest(lit(min_label), least(lit(max_label), "prediction")))
    return predictions.filter(isnull("label")).select(
        *LISTING_KEY, "first_price", price.alias("predicted_price")
    )


def _add_word_effects(listings: DataFrame, tokens: Column) -> DataFrame:
    """Estimate per-word effects by distributing each residual across `tokens`, and add them to `prediction`."""
    exploded = listings.withColumn("chosen", tokens).withColumn(
        "word", explode("chosen")
    )
    weight = col("weight")
    residual = col("label") - col("prediction")
    effect = F.sum(weight * residual) / (F.sum(weight * size("chosen")) + WORD_PRIOR)
    word_effects = (
        exploded.filter(isnotnull("label")).groupBy("word").agg(effect.alias("effect"))
    )
    listing_effects = (
        join_lookup(exploded, word_effects, ["word"])
        .groupBy(*LISTING_KEY)
        .agg(F.sum("effect").alias("effect"))
    )
    joined = listings.join(listing_effects, list(LISTING_KEY), "left").fillna(
        0.0, ["effect"]
    )
    return joined.withColumn("prediction", col("prediction") + col("effect")).drop(
        "effect"
    )


def predict_price_changes(feed: DataFrame, train_cutoff: date) -> DataFrame:
    """Return the next-day change probability and actual outcome for each daily price on or after `train_cutoff`.

    A random forest uses the listing's own history and the other shop's recent price changes. To avoid
    leakage, features use no data after the scored day, and training uses only days whose label was
    also known before `train_cutoff`.
    """
    listing_window = series.listing_day_window()
    # Each window sort buffers its whole partition, at many times the shuffle size, so size partitions by row count.
    num_partitions = feed.count() // HISTORY_ROWS + 1
    daily = (
        series.daily_prices(feed)
        .repartition(num_partitions, KEY)
        .withColumns(
            {
                "changed": col(PRICE)
                != series.value_at_day_offset(PRICE, 1, listing_window),
                "move": log(col(PRICE) / lag(PRICE).over(listing_window)),
            }
        )
    )
    features_df = materialize(
        daily.select(
            *LISTING_KEY, PRICE_DAY, "changed", assemble_features(_history_features())
        )
    )
    train_df = (
        features_df.filter(date_add(PRICE_DAY, 1) < train_cutoff)
        .withColumnRenamed("changed", "label")
        .dropna()
    )
    classifier = RandomForestClassifier(
        numTrees=12,
        maxDepth=7,
        minInstancesPerNode=40,
        featureSubsetStrategy="0.6",
        seed=1,
    )
    scored = fit_and_predict_proba(
        classifier,
        train_df,
        features_df.filter(col(PRICE_DAY) >= train_cutoff),
        "change_probability",
    )
    return scored.drop("features")


def _history_features() -> list[Column]:
    history_window = series.listing_day_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    has_changed = col("move") != 0
    num_changes = count_if(has_changed).over(history_window)
    num_transitions = count("move").over(history_window)

    def competitor_rolling_sum(value: Column, days: int) -> Column:
        all_shops_sum, own_shop_sum = (
            F.sum(value).over(
                Window.partitionBy(*keys)
                .orderBy(unix_date(PRICE_DAY))
                .rangeBetween(1 - days, 0)
            )
            for keys in ([KEY], LISTING_KEY)
        )
        return all_shops_sum - coalesce(own_shop_sum, lit(0))

    return [
        col(SHOP) == SHOPS[0],
        col("move"),
        num_transitions,
        (num_changes + 0.5) / (num_transitions + 3),
        datediff(
            PRICE_DAY,
            F.max(when(coalesce(has_changed, lit(True)), col(PRICE_DAY))).over(
                history_window
            ),
        ),
        log(PRICE) - avg(log(PRICE)).over(history_window),
        log(
            col(PRICE)
            / F.max(PRICE).over(series.listing_day_window().rowsBetween(-6, 0))
        ),
        competitor_rolling_sum(col("move"), days=1),
        competitor_rolling_sum(col("move"), days=3),
    ]
