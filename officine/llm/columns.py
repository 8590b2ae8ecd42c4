"""Column expressions and small transformations shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from officine.operators.joins import broadcast_if_small
from officine.sources.scratch import materialise

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["key_a", "key_b"]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudo-random number strictly between 0 and 1 that depends only on the seed and the column values."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def in_fold(doc_id: Column | str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    column = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(
        crc32(column.cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def sample_per_label(examples: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to `max_per_label` distinct `text` values for each `label`, taking those with the lowest hashes.

    Rows with a null label or text are dropped. The scan downsamples each label to about twice the limit, so that
    only those texts are shuffled however large the label is.
    """
    labelled = examples.filter("label IS NOT NULL")
    label_counts = materialise(
        labelled.groupBy("label").agg(approx_count_distinct("text").alias("count")),
        "labels",
    )
    downsampled = (
        labelled.filter("text IS NOT NULL")
        .join(broadcast_if_small(label_counts, label_counts.count()), "label")
        .filter(deterministic_uniform(0, "text") * col("count") < 2 * max_per_label)
        .select("label", make_valid_utf8("text").alias("text"))
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(deterministic_uniform(0, "text"))
    )
    return (
        downsampled.withColumn("place", rank)
        .filter(col("place") <= max_per_label)
        .drop("place")
    )


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Return a composite hash key that identifies documents even with duplicate or null ids.

    Only duplicate rows share a key.
    """
    return [
        xxhash64(name, isnull(name)).alias(key)
        for name, key in zip((id_col, text_col), ROW_KEY)
    ]


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same names."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_cols
    )
