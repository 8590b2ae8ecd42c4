"""Tests for importance weights against reference n-gram counts, and for the resampling distribution."""

import math
import statistics
from collections import Counter

import pytest

from officine.llm import queries
from officine.llm.importance import BUCKETS, PRIOR_NGRAMS, resample
from tests.helpers import read_rows, rows
from tests.llm.helpers import make_corpus, with_clashing_columns


def ngrams(text):
    tokens = (text or "").lower().replace("!", " !").split()
    return Counter([*tokens, *zip(tokens, tokens[1:])])


def test_weights_match_ngram_likelihood_ratio_for_edge_case_rows(spark):
    target = ["fine prose " * 20_000]
    texts = [
        None,
        "",
        "Fine prose",
        "Fine prose",
        "buy now!",
        "buy now! " * 100_000 + "fine prose",
        target[0],
    ]
    raw_counts = sum(map(ngrams, texts), Counter())
    target_counts = ngrams(target[0])

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + BUCKETS)
        prior = PRIOR_NGRAMS * BUCKETS
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    docs = with_clashing_columns(make_corpus(spark, texts, [None, 1, 2, 2, 3, 4, 5]))
    result = resample(docs, make_corpus(spark, target), 1).orderBy("doc_id").collect()
    expected = [
        sum(count * log_ratio(ngram) for ngram, count in ngrams(text).items())
        for text in texts
    ]
    assert [row.log_weight for row in result] == pytest.approx(expected)
    assert sorted(row.sample_rank for row in result) == list(range(1, 8))
    assert [row.doc_id for row in result if row.selected] == [5]
    assert rows(resample(docs.limit(0), docs, 3)) == []
    assert set(
        rows(resample(docs, docs.limit(0), 99).select("log_weight", "selected"))
    ) == {(0, True)}


def test_samples_documents_in_proportion_to_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'good', 'bad') AS text"
    )
    target = spark.range(60_000).selectExpr("'good' AS text")
    sample_counts = (
        resample(docs, target, 2000).filter("selected").groupBy("log_weight").count()
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = sorted(
        rows(sample_counts)
    )
    assert low_count + high_count == 2000 and high_log_weight - low_log_weight > 0.5
    assert high_count / low_count == pytest.approx(
        math.exp(high_log_weight - low_log_weight), rel=0.15
    )


def test_selection_agrees_with_held_out_quality_labels(spark, large_sample_dir):
    docs, labels = (
        queries.read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    target = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    selected = dict(rows(resample(docs, target, 8500).select("doc_id", "selected")))
    held_out = [
        row for row in read_rows(large_sample_dir, "labels") if row["doc_id"] % 2
    ]
    assert (
        statistics.mean(selected[row["doc_id"]] == row["quality"] for row in held_out)
        > 0.9
    )


def test_sample_fraction_matches_positive_label_rate(spark, sample_dir):
    positive_rate = statistics.mean(
        row["quality"] for row in read_rows(sample_dir, "labels")
    )
    result = queries.quality_sample(spark, sample_dir).collect()
    assert sum(row.selected for row in result) == round(
        positive_rate * len(read_rows(sample_dir, "documents"))
    )
