"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from officine.operators.centrality import shared_basket_rank
from officine.operators.graph import connected_components, nearest_sources
from officine.operators.joins import lookup_join
from officine.operators.median import exact_medians
from officine.operators.numbering import number_rows
from officine.operators.pairs import count_cooccurrences
from officine.operators.similarity import _count_shared, find_most_similar_sets
from officine.operators.typos import find_one_edit_pairs
from officine.sources.scratch import ScratchTable
from officine.sources.tables import create_literal_table
from tests.helpers import LARGE_DATA_CONF, rows, settings


@pytest.fixture
def draw():
    return random.Random(5)


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    facts_df = create_literal_table(spark, [("a",), ("",), (None,)], "key string")
    lookup_df = create_literal_table(
        spark, [("a", 1), (None, 2)], "key string, value int"
    )
    assert dict(rows(lookup_join(facts_df, lookup_df, ["key"]))) == {
        "a": 1,
        "": None,
        None: None,
    }
    assert dict(
        rows(lookup_join(facts_df, lookup_df, ["key"], null_is_a_key=True))
    ) == {"a": 1, "": None, None: 2}


def test_rows_are_numbered_across_partitions_ties_and_groups(spark, draw):
    values = [
        (draw.choice("aaab"), draw.choice([None, 0, 0, 0, draw.randrange(100)]))
        for _ in range(3000)
    ]
    with settings(spark, LARGE_DATA_CONF):
        df = create_literal_table(spark, values, "kind string, value int")
        numbered_rows = rows(
            number_rows(df, ["value"], "n", per=["kind"]).orderBy("kind", "n")
        )
    sorted_rows = sorted(
        values, key=lambda row: (row[0], -1 if row[1] is None else row[1])
    )
    groups = itertools.groupby(sorted_rows, key=lambda row: row[0])
    assert numbered_rows == [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, 1)
    ]


def test_medians_are_exact(spark, draw):
    values = [
        (draw.randrange(40), draw.choice([0, 8, 9, 10, draw.randrange(10**11)]))
        for _ in range(150)
    ]
    groups = {key: draw.sample(range(45), draw.randint(1, 5)) for key in range(80)}
    medians_df = exact_medians(
        create_literal_table(
            spark,
            [(key, member) for key in groups for member in groups[key]],
            "key int, member int",
        ),
        ["key"],
        create_literal_table(spark, values, "member int, value long"),
        "member",
        "value",
    )
    values_by_key = {
        key: [value for member, value in values if member in groups[key]]
        for key in groups
    }
    assert sorted(rows(medians_df)) == [
        (key, len(group), statistics.median(group))
        for key, group in values_by_key.items()
        if group
    ]


@pytest.mark.parametrize("tile_size", [1, 4, 128])
def test_cooccurrence_counts_are_independent_of_tile_size(spark, draw, tile_size):
    baskets = [draw.sample(range(40), size) for size in (1, 2, 2, 3, 5, 9, 30)] + [
        [1, 2, 3]
    ] * 20
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts_df = count_cooccurrences(
        create_literal_table(spark, basket_items, "basket int, item int"), tile_size
    )
    expected = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    assert sorted(rows(counts_df)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_finds_all_word_pairs_at_edit_distance_one(spark):
    alphabet = "aé😀"
    words = {
        "".join(letters)
        for length in range(5)
        for letters in itertools.product(alphabet, repeat=length)
    }
    edits = {
        (word, word[:pos] + letter + word[pos + 1 :])
        for word in words
        for pos in range(len(word))
        for letter in ("", *alphabet)
    }
    pairs_df = find_one_edit_pairs(
        create_literal_table(spark, [(word,) for word in words], "word string"), "word"
    )
    assert sorted(rows(pairs_df)) == sorted(
        {tuple(sorted(pair)) for pair in edits if pair[0] != pair[1]}
    )


@pytest.mark.parametrize(("length", "step"), [(20, 1), (81, 1), (30_000, 7500)])
def test_finds_edit_at_any_position_in_long_word(spark, length, step):
    word = "".join(chr(0x100 + pos % 5000) for pos in range(length))
    positions = [*range(0, length, step), length - 1]
    variants = {
        word[:pos] + new + word[pos + 1 :]
        for pos in positions
        for new in ("", "x", word[pos] + "y")
    }
    words_df = create_literal_table(
        spark, [(text,) for text in {word, *variants}], "word string"
    )
    pairs = rows(find_one_edit_pairs(words_df, "word"))
    assert {
        left if right == word else right
        for left, right in pairs
        if word in (left, right)
    } == variants


@pytest.mark.parametrize(
    "shape", ["no item is common", "sets have twins", "a third are the same"]
)
def test_similarity_matches_are_near_optimal_across_distributions(spark, draw, shape):
    sets = [draw.sample(range(300), draw.randint(5, 25)) for _ in range(900)]
    if shape == "sets have twins":
        sets = sets[:150] * 6
    elif shape == "a third are the same":
        sets[:300] = [sets[0]] * 300
    matrix = np.array([np.isin(range(300), items) for items in sets], dtype=float)
    overlap = matrix @ matrix.T
    similarity = overlap / (
        np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap
    ) - np.eye(len(sets))

    set_items = [(owner, item) for owner, items in enumerate(sets) for item in items]
    matches = find_most_similar_sets(
        create_literal_table(spark, set_items, "owner int, item int"), top=5
    ).collect()
    assert all(
        match.similarity == similarity[match.owner, match.other] for match in matches
    )
    sorted_scores = np.sort(similarity)
    assert len(matches) == 5 * len(sets)
    assert all(
        match.similarity >= 0.95 * sorted_scores[match.owner, -match.place]
        for match in matches
    )


def test_item_in_every_set_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []

    def count_shared_spy(pairs, postings):
        candidate_counts.append(pairs.count())
        return _count_shared(pairs, postings)

    monkeypatch.setattr("officine.operators.similarity._count_shared", count_shared_spy)
    item_expr = "explode(array(-1L) || sequence(9 * id, 9 * id + id % 7)) AS item"
    set_items_df = spark.range(3000).selectExpr("id AS owner", item_expr)
    assert find_most_similar_sets(set_items_df, top=5, quality=1).count() == 5 * 3000
    assert sum(candidate_counts) < 10 * 3000


def test_dissimilar_sets_do_not_materialize_all_candidate_pairs(
    spark, draw, monkeypatch
):
    candidate_counts = []

    def count_shared_spy(pairs, sets):
        candidate_counts.append(pairs.count())
        return _count_shared(pairs, sets)

    monkeypatch.setattr("officine.operators.similarity._count_shared", count_shared_spy)
    set_items = [
        (owner, item) for owner in range(1000) for item in draw.sample(range(150), 20)
    ]
    assert (
        find_most_similar_sets(
            create_literal_table(spark, set_items, "owner int, item int"), top=5
        ).count()
        == 5 * 1000
    )
    assert sum(candidate_counts) < 10 * len(set_items)


def test_rare_item_counts_are_exact_despite_bit_collisions(spark, draw):
    sizes = [5 + 3000 // rank for rank in range(1, 601)]
    sets = [
        {
            draw.choice([int(4000 ** draw.random()), draw.randrange(4000)])
            for _ in range(size)
        }
        for size in sizes
    ]
    sets += [sets[-1]] * 8 + [{-1, -2, -3}, {-1, -2, -4}, {-5}]
    expected = {}
    for owner, items in enumerate(sets):
        overlaps = [
            (len(items & other_set), len(other_set))
            for other, other_set in enumerate(sets)
            if other != owner
        ]
        scores = sorted(
            (
                shared / (len(items) + size - shared)
                for shared, size in overlaps
                if shared
            ),
            reverse=True,
        )
        expected |= {
            (owner, rank): similarity for rank, similarity in enumerate(scores[:5], 1)
        }

    set_items = [(owner, item) for owner, items in enumerate(sets) for item in items]
    matches = find_most_similar_sets(
        create_literal_table(spark, set_items, "owner int, item int"), top=5, quality=1
    ).collect()
    assert all(
        match.shared == len(sets[match.owner] & sets[match.other]) for match in matches
    )
    assert {
        (match.owner, match.place): match.similarity for match in matches
    } == expected


def test_connected_components_of_long_chain_star_and_self_loop(spark, draw):
    node_ids = [str(number) for number in draw.sample(range(10**6), 1500)]
    chain = node_ids[:1000]
    star = node_ids[1000:1499]
    self_loop = node_ids[1499:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (self_loop[0], self_loop[0]),
    ]
    components = defaultdict(set)
    for node, component in rows(
        connected_components(create_literal_table(spark, edges, "a string, b string"))
    ):
        components[component].add(node)
    assert sorted(components.values(), key=len) == [
        set(self_loop),
        set(star),
        set(chain),
    ]
    assert all(component in nodes for component, nodes in components.items())


def test_finds_nearest_source_at_any_distance(spark, draw):
    edges = [(node, node + 1, 1) for node in range(40)]
    edges += [
        (draw.randrange(30, 120), draw.randrange(30, 120), draw.randrange(3))
        for _ in range(90)
    ]
    directed_edges = edges + [
        (neighbour, node, length) for node, neighbour, length in edges
    ]
    sources = [(60, 0, "b"), (70, 0, "a"), (80, 2, "c"), (500, 1, "d")]
    expected = {node: (distance, source) for node, distance, source in sources}
    for _ in range(len(directed_edges)):
        for node, neighbour, length in directed_edges:
            if node in expected:
                candidate = (expected[node][0] + length, expected[node][1])
                expected[neighbour] = min(expected.get(neighbour, candidate), candidate)
    nearest_df = nearest_sources(
        create_literal_table(spark, sources, "node int, distance int, source string"),
        create_literal_table(
            spark, directed_edges, "node int, neighbour int, length int"
        ),
    )
    assert sorted(rows(nearest_df)) == sorted(
        (node, *label) for node, label in expected.items()
    )


def test_nearest_sources_converges_in_few_iterations_on_large_cycle(spark, monkeypatch):
    size = 6000
    writes = []
    original_replace = ScratchTable.replace
    monkeypatch.setattr(
        ScratchTable,
        "replace",
        lambda table, df: writes.append(original_replace(table, df)),
    )
    directed_edges = [
        (node, (node + step) % size, 1) for node in range(size) for step in (1, -1)
    ]
    nearest_df = nearest_sources(
        create_literal_table(
            spark, [(0, 0, "a")], "node int, distance int, source string"
        ),
        create_literal_table(
            spark, directed_edges, "node int, neighbour int, length int"
        ),
    )
    assert sorted(rows(nearest_df)) == [
        (node, min(node, size - node), "a") for node in range(size)
    ]
    assert len(writes) < 25


@pytest.mark.parametrize("hub_size", [1, 4, 128])
def test_pagerank_and_degree_are_independent_of_hub_size(spark, draw, hub_size):
    baskets = [
        draw.sample(range(30), size) for size in (1, 2, 2, 3, 3, 4, 4, 8, 12, 12)
    ] + [[0, 1], [0, 1], [30]]
    weights = np.zeros((31, 31))
    for src, dst in (
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    ):
        weights[src, dst] += 1
    items = np.flatnonzero(weights.any(axis=0))
    weights = weights[np.ix_(items, items)]
    scores = np.full(len(items), 1 / len(items))
    for _ in range(6):
        scores = 0.2 / len(items) + 0.8 * weights @ (scores / weights.sum(axis=0))

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    ranks_df = shared_basket_rank(
        create_literal_table(spark, basket_items, "basket int, item int"),
        6,
        0.8,
        hub_size,
    )
    expected = np.column_stack([items, np.count_nonzero(weights, axis=0), scores])
    np.testing.assert_allclose(sorted(rows(ranks_df)), expected, rtol=1e-12)
