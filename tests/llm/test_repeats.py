"""Tests for repeated-substring detection and removal against brute-force sliding-window counts."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from officine.llm import queries
from officine.llm.maximal_repeats import maximal_repeats
from officine.llm.repeats import remove_repeats
from officine.llm.suffix_array import EnhancedSuffixArray, split_into_fragments
from officine.llm.tokens import sizes_to_offsets
from tests.helpers import read_rows, rows
from tests.llm.helpers import make_corpus, generate_text, with_clashing_columns


def reference_removals(texts, min_length):
    """Yield the expected removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(data[pos : pos + min_length])
            for pos in range(len(data) - min_length + 1)
        ]
        for data in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(contents, window_hashes):
        repeat_mask = bytearray(len(data))
        for pos, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[pos : pos + min_length] = b"x" * min_length
        remaining = b"".join(
            data[match.start() : match.end()]
            for match in re.finditer(b"\0+", repeat_mask)
        )
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)], remaining


def collect_removals(df):
    return sorted(
        ([tuple(span) for span in row.removed], bytes(row.kept)) for row in df.collect()
    )


def find_occurrences(substring, contents):
    pattern = re.compile(b"(?=%s)" % re.escape(substring))
    return {
        (index, match.start())
        for index, data in enumerate(contents)
        for match in pattern.finditer(data)
    }


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=16).map(str.encode), min_size=1, max_size=5
    ),
    st.integers(1, 3),
)
def test_suffix_array_maximal_repeats_match_brute_force(fragments, min_length):
    expected = {}
    for substring in {
        data[i:j]
        for data in fragments
        for i in range(len(data))
        for j in range(i + min_length, len(data) + 1)
    }:
        positions = find_occurrences(substring, fragments)
        left_contexts = {
            fragments[n][pos - 1] if pos else -1 - n for n, pos in positions
        }
        right_contexts = {
            fragments[n][pos + len(substring) :][:1] or n for n, pos in positions
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected[substring] = positions
    suffix_array = EnhancedSuffixArray(
        fragments, np.zeros(len(fragments), bool), min_length
    )
    actual = [
        (size, set(zip(suffix_array.fragment[interval], suffix_array.offset[interval])))
        for size, interval in suffix_array.maximal_repeats()
    ]
    assert len(actual) == len(expected)
    assert {
        fragments[min(positions)[0]][min(positions)[1] :][:size]: positions
        for size, positions in actual
    } == expected


@pytest.mark.parametrize(("window", "choices"), [(1, 1), (5, 4), (30, 20), (30, 1)])
def test_each_window_is_in_one_fragment_and_identical_windows_share_an_anchor(
    window, choices
):
    texts = [
        generate_text(1, 60).encode(),
        b"ab" * 100,
        generate_text(1, 90).encode()[7:],
        b"z" * window,
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    starts, sizes, anchors, _ = split_into_fragments(data, offsets, window, choices)
    assignments = [
        (pos, key)
        for start, n, key in zip(starts, sizes, anchors)
        for pos in range(start, start + n - window + 1)
    ]
    assert [pos for pos, _ in assignments] == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - window + 1)
    ]
    window_anchors = {(data[pos : pos + window], key) for pos, key in assignments}
    assert len(window_anchors) == len(dict(window_anchors))
    assert sizes.max() < window + choices


def make_repetitive_texts():
    rng = random.Random(5)
    passages = [generate_text(seed, rng.randint(6, 25)) for seed in range(6)]
    texts = [
        generate_text(n + 10, 4)
        + rng.choice(passages)[rng.randint(0, 9) :]
        + generate_text(n + 200, 4)
        for n in range(90)
    ]
    repeated = generate_text(7, 20)
    return [
        *texts,
        f"{repeated}|{repeated}",
        "x" * 50,
        "y" * 51,
        "abc" * 18,
        "é" * 25 + "è",
        "é" * 24 + "ê",
        texts[0],
    ]


@pytest.mark.parametrize("max_bucket_suffixes", [100_000, 1])
def test_removes_overlapping_repeats_with_and_without_bucket_splitting(
    spark, max_bucket_suffixes
):
    texts = make_repetitive_texts()
    result_df = remove_repeats(
        make_corpus(spark, texts), 50, max_bucket_suffixes=max_bucket_suffixes
    )
    assert collect_removals(result_df) == sorted(reference_removals(texts, 50))


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 100)
    long_text = generate_text(2, 60_000)
    texts = [
        None,
        "",
        "short",
        "short",
        passage,
        passage,
        generate_text(3, 100),
        generate_text(4, 100),
        long_text,
    ]
    texts += [
        "é" + long_text[62_000:69_000],
        "è" + generate_text(5, 80) + "à",
        "Ĩ" + generate_text(5, 80) + "á",
    ]
    result_df = remove_repeats(
        with_clashing_columns(
            make_corpus(spark, texts, [1, 2, 3, 3, 4, 4, None, None, 5, 5, 6, 7])
        )
    )
    assert collect_removals(
        result_df.filter("content = 'mine' AND n_bytes - n_removed = length(kept)")
    ) == sorted(reference_removals(texts, 400))
    assert rows(remove_repeats(make_corpus(spark, []))) == []


def test_sample_documents_match_reference(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            n := len(doc["text"].encode()),
            n - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_removals([doc["text"] for doc in docs], 400)
        )
    ]
    assert sorted(rows(queries.repeated_passages(spark, sample_dir))) == sorted(
        expected
    )


def test_maximal_repeats_returns_full_length_repeats_with_all_occurrences(spark):
    long_text = generate_text(8, 150)
    texts = [
        *make_repetitive_texts(),
        f"<{long_text}>",
        f"[{long_text}]",
        long_text[:600],
        long_text[300:],
        "q" * 130,
        None,
    ]
    contents = [(text or "").encode() for text in texts]
    suffixes_by_window = defaultdict(list)
    for data in contents:
        for pos in range(len(data) - 49):
            suffixes_by_window[data[pos : pos + 50]].append(
                (data[pos - 1] if pos else object(), data[pos:])
            )
    pairs = (
        pair
        for suffixes in suffixes_by_window.values()
        for pair in itertools.combinations(suffixes, 2)
    )
    expected = {
        os.path.commonprefix([suffix_a, suffix_b])
        for (prev_a, suffix_a), (prev_b, suffix_b) in pairs
        if prev_a != prev_b
    }

    groups = defaultdict(set)
    for row in maximal_repeats(
        make_corpus(spark, texts), 50, block_suffixes=5
    ).collect():
        groups[row.repeat_id, contents[row.doc_id][row.start :][: row.size]].add(
            (row.doc_id, row.start)
        )
    assert (
        sorted(substring for _, substring in groups) == sorted(expected)
        and long_text.encode() in expected
    )
    assert all(
        positions == find_occurrences(substring, contents)
        for (_, substring), positions in groups.items()
    )
