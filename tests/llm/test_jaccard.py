"""Tests for the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from officine.llm import jaccard, queries, statements
from officine.llm.jaccard import JaccardJoin
from officine.llm.shingles import (
    JaccardSpace,
    pairwise_intersection_sizes,
    build_shingle_sets,
)
from tests.helpers import rows
from tests.llm.helpers import (
    make_corpus,
    generate_text,
    sql_rows,
    with_clashing_columns,
    split_words,
)


def reference_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similar_pairs(texts, width, threshold):
    sets = [reference_shingles(text, width) for text in texts]
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def make_near_duplicate_texts():
    """Generate two near-duplicate clusters, a chain of near-duplicates and unrelated texts with a shared passage."""
    rng = random.Random(8)

    def replace_random_words(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        return words

    clusters = [
        replace_random_words(generate_text(n % 2, 80).split(), rng.randint(0, 5))
        for n in range(90)
    ]
    chain = [generate_text(3, 80).split()]
    while len(chain) < 30:
        chain.append(replace_random_words(chain[-1], 2))
    return [" ".join(words) for words in clusters + chain] + [
        f"{generate_text(4, 40)} {generate_text(n, n % 30)}" for n in range(5, 65)
    ]


def test_shingle_intersection_sizes_match_reference():
    texts = [
        "a b",
        "A\tb ",
        "a b c",
        "ab c",
        "a bc",
        "é",
        "É",
        "a\x00 b",
        "a a a a a",
        "a\xa0b",
    ]
    texts += ["x" * 99, "x" * 98 + "y"]
    sets = [reference_shingles(text, 3) for text in texts]
    assert pairwise_intersection_sizes(
        build_shingle_sets(pa.array(texts), 3)
    ).tolist() == [[len(a & b) for b in sets] for a in sets]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1])
def test_region_join_matches_brute_force(threshold):
    similarity = JaccardSpace(Fraction(str(threshold))).join(
        build_shingle_sets(pa.array(make_near_duplicate_texts()), 3)
    )
    actual = {
        pair: similarity[pair] for pair in zip(*np.nonzero(np.triu(similarity, 1)))
    }
    assert actual == reference_similar_pairs(make_near_duplicate_texts(), 3, threshold)


def test_oversized_regions_preserve_all_similar_pairs(spark):
    texts = make_near_duplicate_texts()
    expected = reference_similar_pairs(texts, 3, 0.8)
    join = JaccardJoin(make_corpus(spark, texts), 0.8, 3, block_documents=12)
    set_ids = {row.doc_id: bytes(row.set_id) for row in join.members().collect()}
    edges = [
        (sorted([bytes(a), bytes(b)]), score) for a, b, score in rows(join.links())
    ]
    expected_edges = {
        (*sorted([set_ids[a], set_ids[b]]), score)
        for (a, b), score in expected.items()
        if score < 1
    }
    assert sorted((*pair, score) for pair, score in edges) == sorted(expected_edges)

    component_ids = list(range(len(texts)))
    for a, b in expected:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]
    assert sorted(rows(join.groups().select("doc_id", "component_id"))) == list(
        enumerate(component_ids)
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    tile_row_counts, make_tiles = [], jaccard._tiles

    def tiles_spy(regions):
        tile_row_counts.append(make_tiles(regions).count())
        return make_tiles(regions)

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    texts = [f"{generate_text(0, 80)} copy{n}" for n in range(600)] + [
        f"{generate_text(1, 60)} {generate_text(n, 40)}" for n in range(2, 602)
    ]
    groups = JaccardJoin(make_corpus(spark, texts), block_documents=20).groups()
    assert sorted(rows(groups.select("doc_id", "component_id"))) == [
        (n, n * (n >= 600)) for n in range(1200)
    ]
    assert sum(tile_row_counts) < len(texts)


def test_handles_edge_case_rows_with_duplicates_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("officine.operators.joins.ROWS_PER_TASK", 2)
    long_text = generate_text(1, 50_000)
    words = generate_text(2, 12).split()
    docs = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "", 0, 3),
        (5, "Two words", 1, 4),
        (4, "two\tWORDS", 1, 4),
        (4, "two\tWORDS", 1, 4),
        (None, "two words", 1, 4),
        (None, "alone", 1, None),
        (7, " ".join(words), 10, 6),
        (6, " ".join(words[:11]), 9, 6),
        (6, " ".join(words[:10]), 8, 6),
        (9, long_text, 49_998, 8),
        (8, long_text + " more", 49_999, 8),
    ]
    df = with_clashing_columns(
        make_corpus(spark, [doc[1] for doc in docs], [doc[0] for doc in docs])
    )
    join = JaccardJoin(df, 0.9, 3)
    assert sorted(rows(join.groups()), key=repr) == sorted(
        ((n, size, group) for n, _, size, group in docs), key=repr
    )
    deduplicated_df = join.one_per_group()
    assert deduplicated_df.columns == df.columns
    assert sorted(rows(deduplicated_df.select("doc_id")), key=repr) == [
        (n,) for n in (1, 2, 3, 4, 6, 6, 8, None)
    ]
    assert rows(JaccardJoin(make_corpus(spark, [])).groups()) == []


def test_near_duplicate_groups_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = sql_rows(sample_dir, "documents", statements.NEAR_DUPLICATE_GROUPS)
    assert sorted(rows(queries.near_duplicate_groups(spark, sample_dir))) == sorted(
        expected
    )
