"""Helpers for fitting Spark ML classifiers on plain DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit


def assemble_features(features: Sequence[Column]) -> Column:
    """Combine numeric and boolean columns into a `features` array column, replacing nulls with 0."""
    return array(
        *[coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    ).alias("features")


def fit_and_predict_proba(
    classifier: Estimator, train_df: DataFrame, predict_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit on the `features` and boolean `label` of `train_df`, and add the positive-class probability to `predict_df`.

    If the training data lacks either class, skip fitting and give every row the Laplace-smoothed positive rate.
    """
    total, positives = train_df.agg(count("*"), count_if("label")).first()
    if positives in (0, total):
        return predict_df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    vector_cols = {"features": array_to_vector(col("features"))}
    model = classifier.fit(
        train_df.withColumns({**vector_cols, "label": col("label").cast("double")})
    )
    predictions = model.transform(predict_df.withColumns(vector_cols))
    return predictions.select(
        *predict_df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
