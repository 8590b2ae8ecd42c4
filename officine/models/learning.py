"""Shared helpers for supervised models: train/test split, token features and a token-based classifier."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    right,
)

# Additive smoothing: the total pseudocount per class, spread evenly over the hash buckets.
PRIOR_TOKENS = 500


def is_held_out(split_key: Column) -> Column:
    """Return whether `split_key` ends in 0 or 1.

    Splitting on a shared key prevents near-duplicates of test rows from leaking into the training set.
    """
    return coalesce(right(split_key, lit(1)).isin("0", "1"), lit(False))


def training_rows(examples: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled examples that are not `held_out`."""
    return examples.filter(~col("held_out") & col(label_col).isNotNull())


def categorical_tokens(*columns: str) -> Column:
    """Build an array with one `column=value` token per column. A null value produces just the column name."""
    return array(*(concat_ws("=", lit(name), name) for name in columns))


def classify(
    examples: DataFrame, label_col: str, prediction_col: str, n_features: int
) -> DataFrame:
    """Fit a classifier for `label_col` on the training rows' `tokens`, and add `prediction_col` to every row.

    Uses multinomial naive Bayes over hashed tokens. Training takes one pass, and model size depends only on
    `n_features` and the number of classes, which must be small. Predictions are null if there are no training rows.
    """
    label_type = examples.schema[label_col].dataType
    features_df = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    ).transform(examples)
    train_df = training_rows(features_df, label_col)
    classes = sorted(row[0] for row in train_df.select(label_col).distinct().collect())
    if not classes:
        return examples.withColumn(prediction_col, lit(None).cast(label_type))
    class_labels = lit(classes)
    indexed_df = train_df.withColumn(
        "label", array_position(class_labels, col(label_col)) - 1
    )
    model = NaiveBayes(
        smoothing=PRIOR_TOKENS / n_features, probabilityCol="", rawPredictionCol=""
    ).fit(indexed_df)
    predicted_label = get(class_labels, col("prediction").cast("int")).cast(label_type)
    return model.transform(features_df).select(
        *examples.columns, predicted_label.alias(prediction_col)
    )
