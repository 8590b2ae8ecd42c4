"""Selecting documents that resemble a target, by importance resampling (Xie et al., 2023).

Target and raw text each get a generative bag-of-n-grams model over hashed unigrams and bigrams. A document's
importance weight is the ratio of its likelihoods under the two. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, make_valid_utf8

from officine.llm.columns import deterministic_uniform
from officine.llm.tasks import add_computed_columns, map_partitions, slice_batches
from officine.llm.tokens import (
    DIGITS,
    LETTERS,
    PUNCTUATION,
    byte_classes,
    combine_hashes,
    tokenise,
)
from officine.operators.numbering import number_rows
from officine.session import run_concurrently
from officine.sources.scratch import materialise

BUCKETS = 1 << 16
# The target model is smoothed with this many n-grams per bucket, distributed as in the raw text.
PRIOR_NGRAMS = 4

_TOKEN_CLASSES = byte_classes(LETTERS + DIGITS, PUNCTUATION)


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of every unigram and bigram. Tokens are lower-case words and punctuation."""
    tokens = tokenise(pc.utf8_lower(texts), _TOKEN_CLASSES)
    row_idx, hashes = tokens.rows(), tokens.hashes()
    same_row = row_idx[1:] == row_idx[:-1]
    ngrams = np.concatenate([hashes, combine_hashes(hashes[:-1], hashes[1:])[same_row]])
    return np.concatenate([row_idx, row_idx[1:][same_row]]), (
        (ngrams >> 32) * np.uint64(n_buckets) >> 32
    ).view(np.int64)


def count_ngrams(
    docs: DataFrame, text_col: str = "text", n_buckets: int = BUCKETS
) -> np.ndarray:
    """Count the n-grams in each bucket across all documents. Each task emits at most one count per bucket."""

    def count_partition(batches):
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches, "text"):
            counts += np.bincount(
                hash_ngrams(batch["text"], n_buckets)[1], minlength=n_buckets
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield nonempty_buckets, counts[nonempty_buckets]

    partial_counts = map_partitions(
        docs.select(make_valid_utf8(text_col).alias("text")),
        count_partition,
        "bucket int, n long",
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, text_col: str = "text", n_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket. All are 0 if the target is empty."""
    target_counts, raw_counts = run_concurrently(
        raw.sparkSession,
        lambda docs: count_ngrams(docs, text_col, n_buckets),
        [target, raw],
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    prior = PRIOR_NGRAMS * n_buckets
    return np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, text_col: str = "text"
) -> DataFrame:
    """Add `n_ngrams` and `log_weight` for each full text, replacing any existing columns with those names."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts):
        row_idx, buckets = hash_ngrams(texts, len(broadcast_ratios.value))
        return np.bincount(row_idx, minlength=len(texts)), np.bincount(
            row_idx, broadcast_ratios.value[buckets], len(texts)
        )

    return add_computed_columns(
        docs, text_col, compute_weights, "n_ngrams long, log_weight double"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document, with `doc_id`, `n_ngrams`, `log_weight`, `sample_rank` and a `selected` flag.

    The top `k` ranks are selected, or all if there are fewer. The noise depends only on the id and the seed, so
    results are reproducible. Null and empty texts have a log weight of 0, as do all texts if the target is empty.
    Long texts are not truncated. Rows with the same id, including null, get the same noise. Ties go to the smaller
    id, and duplicate rows get consecutive ranks. An empty input gives no rows, and other columns are ignored.
    """
    log_ratios = fit_log_ratios(target, docs, text_col, n_buckets)
    weighted = add_importance_weights(
        docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text")),
        log_ratios,
    )
    gumbel_noise = -log(-log(deterministic_uniform(seed, "doc_id")))
    with_sort_key = materialise(
        weighted.drop("text").withColumn(
            "lateness", -(col("log_weight") + gumbel_noise)
        ),
        "weights",
    )
    ranked = number_rows(with_sort_key, ["lateness", "doc_id"], "sample_rank").drop(
        "lateness"
    )
    return ranked.withColumn("selected", col("sample_rank") <= k)
