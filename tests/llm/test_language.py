"""Tests for the lattice against brute-force segmentation, and for language identification accuracy on held-out data."""

import math
import statistics
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from officine.llm import queries
from officine.llm.columns import sample_per_label
from officine.llm.language import (
    LanguageModel,
    Lattice,
    PieceTrie,
    identify_languages,
    train_languages,
)
from officine.llm.tokens import LETTERS, byte_classes, tokenise
from officine.llm.vocabulary import MULTILINGUAL_RANKS, vocabulary_path
from officine.sources.tables import create_literal_table
from tests.helpers import read_rows, rows
from tests.llm.helpers import make_corpus, with_clashing_columns

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab", b"bbbb"]
PROBS = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def test_forward_algorithm_sums_over_all_segmentations():
    def likelihood(word):
        return sum(PROBS[path].prod(axis=0) for path in segmentations(b" " + word))

    model = LanguageModel(["x", "y"], PieceTrie(PIECES), np.log(PROBS))
    expected = [
        np.log(likelihood(b"abababa") * likelihood(b"b") ** 2),
        [0, 0],
        np.log(likelihood(b"bbbbba")),
    ]
    assert model.log_likelihoods(
        pa.array(["ABababa, b b", None, "bbbbba"])
    ) == pytest.approx(np.array(expected))


def test_expected_counts_weight_segmentations_by_probability():
    expected = np.zeros(len(PIECES))
    for word, frequency in ((b" ababa", 3), (b" bab", 1)):
        paths = list(segmentations(word))
        path_probs = [math.prod(PROBS[path, 0]) for path in paths]
        for path, prob in zip(paths, path_probs):
            np.add.at(expected, path, frequency * prob / sum(path_probs))
    lattice = Lattice(
        PieceTrie(PIECES),
        tokenise(pa.array(["ababa bab"]), byte_classes(LETTERS)),
        np.arange(2),
    )
    assert lattice.expected_counts(
        np.log(PROBS[:, 0]), np.array([3, 1])
    ) == pytest.approx(expected)


def test_breaks_language_ties_by_code_point_order():
    names, scores = LanguageModel(
        ["x", "y"], PieceTrie(PIECES), np.log(PROBS[:, [0, 0]])
    ).identify(pa.array(["ab"]))
    assert (names, scores.tolist()) == (["x"], [0.5])


def test_training_sample_is_capped_and_keeps_labels_with_few_distinct_texts(spark):
    examples = spark.range(6000).selectExpr(
        "IF(id < 3000, 'few', 'many') label", "string(greatest(id, 2997)) text"
    )
    assert dict(rows(sample_per_label(examples, 100).groupBy("label").count())) == {
        "few": 3,
        "many": 100,
    }


def test_handles_edge_case_rows(spark):
    english = "the weather is nice and the children play. "
    french = "le temps est très beau et les enfants jouent. "
    examples = [
        (english, "en"),
        (english, "en"),
        (french, "fr"),
        ("今天天气很好", "zh"),
    ]
    examples += [(None, "de"), ("1", "es"), ("a", None)]
    train_df = with_clashing_columns(
        create_literal_table(spark, examples, "text string, lang string")
    )
    model = train_languages(train_df, vocabulary_path(MULTILINGUAL_RANKS))
    assert model.languages == ["en", "fr", "zh"]

    texts = [
        None,
        "",
        "12 € …",
        "THE CHILDREN",
        "THE CHILDREN",
        english * 10_000 + french * 30_000,
        "天气" * 200_000,
    ]
    docs = with_clashing_columns(make_corpus(spark, texts, [None] * 7))
    predictions = rows(identify_languages(docs, model).select("lang_pred", "score"))
    assert [lang for lang, _ in predictions] == ["und"] * 3 + ["en", "en", "fr", "zh"]
    assert [round(score) for _, score in predictions] == [0] * 3 + [1] * 4
    assert rows(identify_languages(docs.limit(0), model)) == []
    untrained_model = train_languages(
        train_df.limit(0), vocabulary_path(MULTILINGUAL_RANKS)
    )
    assert set(
        rows(identify_languages(docs, untrained_model).select("lang_pred", "score"))
    ) == {("und", 0)}


def test_identifies_held_out_documents_despite_corrupted_labels(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir, "documents")
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    corrupted_docs = [
        doc | {"lang": "xx"} if doc["doc_id"] in true_labels else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_docs), tmp_path / "documents.parquet")
    result = queries.document_languages(spark, str(tmp_path)).collect()
    assert (
        len(result) == len(docs)
        and {row.doc_id for row in result if row.held_out} == true_labels.keys()
    )
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in result)
    assert (
        statistics.mean(
            row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
        )
        > 0.95
    )
