"""Tests for multiset fingerprints: homomorphic updates and similarity estimation."""

import pytest
from pyspark.sql.functions import array_min, array_repeat, col, concat_ws, lit

from officine.llm.multiset_hash import (
    combine_fingerprints,
    delete,
    fingerprint,
    fingerprint_documents,
    add_paragraphs,
    estimate_cosine_similarity,
    to_hex,
)
from officine.sources.tables import create_literal_table
from tests.helpers import rows
from tests.llm.helpers import make_corpus, with_clashing_columns


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare(spark, pairs, compare_fn):
    pairs_df = create_literal_table(spark, pairs, "a string, b string")
    return [value for (value,) in rows(pairs_df.select(compare_fn(col("a"), col("b"))))]


def test_fingerprint_depends_on_content_and_multiplicity_but_not_order(spark):
    pairs = [
        ("a\nb\nb", "b\n\na\nb\n"),
        ("a\nb\nb", "a\nb"),
        ("a\na", "b\nb"),
        ("a\nb", "ab"),
        ("é", "e"),
        (None, ""),
    ]
    matches = compare(
        spark, pairs, lambda a, b: to_hex(fingerprint(a)) == to_hex(fingerprint(b))
    )
    assert matches == [True, False, False, False, False, True]


def test_incremental_add_and_delete_match_full_recomputation(spark):
    def matches_recomputed(a, b):
        combined = fingerprint(concat_ws("\n", b, a))
        return (add_paragraphs(fingerprint(a), b) == combined) & (
            delete(combined, b) == fingerprint(a)
        )

    assert all(
        compare(
            spark,
            [("a\nb", "c"), ("a", "a"), (None, "a\nb"), ("a", None)],
            matches_recomputed,
        )
    )


def test_lanes_wrap_around_on_overflow(spark):
    def overflows_and_round_trips(a, _):
        max_lanes = array_repeat(lit(2**31 - 1), 16)
        return (array_min(add_paragraphs(max_lanes, a)) < 0) & (
            delete(add_paragraphs(max_lanes, a), a) == max_lanes
        )

    assert compare(spark, [("a", None)], overflows_and_round_trips) == [True]


def test_similarity_approximates_paragraph_overlap_at_any_length(spark):
    cases = [
        (size, shift) for size in (4, 2000) for shift in (0, size // 4, size // 2, size)
    ]
    pairs = [
        (make_paragraphs(range(size)), make_paragraphs(range(shift, size + shift)))
        for size, shift in cases
    ]
    similarities = compare(
        spark,
        [*pairs, ("", None), ("", "a")],
        lambda a, b: estimate_cosine_similarity(fingerprint(a), fingerprint(b)),
    )
    assert similarities[:-2] == pytest.approx(
        [1 - shift / size for size, shift in cases], abs=0.2
    )
    assert (similarities[0], *similarities[-2:]) == (1, 1, 0)


def test_edge_case_fingerprints_combine_into_corpus_fingerprint(spark):
    texts = [None, "", "same", "same", make_paragraphs(range(20_000)), "x" * 2_000_000]
    docs_df = fingerprint_documents(
        with_clashing_columns(make_corpus(spark, texts, [None] * 6)), lanes=8
    )
    hashes = [tuple(row.fingerprint) for row in docs_df.collect()]
    assert (
        hashes[0] == hashes[1] == (0,) * 8
        and hashes[2] == hashes[3]
        and len(set(hashes)) == 4
    )
    concatenated_df = fingerprint_documents(
        make_corpus(spark, ["\n".join(texts[:0:-1])]), lanes=8
    )
    assert rows(combine_fingerprints(docs_df, lanes=8)) == rows(
        concatenated_df.select("fingerprint")
    )
    assert rows(
        combine_fingerprints(
            fingerprint_documents(make_corpus(spark, []), lanes=8), lanes=8
        )
    ) == [([0] * 8,)]
