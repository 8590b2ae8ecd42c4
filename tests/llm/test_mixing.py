"""Tests for source mixing: hand-computed targets, exponentially tilted sampling rates and rounding error."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from officine.llm import queries
from officine.llm.mixing import TOLERANCE, mix_sources, explode_copies
from officine.sources.tables import create_literal_table
from tests.helpers import LARGE_DATA_CONF, read_rows, rows, settings
from tests.llm.helpers import with_clashing_columns, split_words


def group_by_source(result):
    sources = defaultdict(list)
    for row in result:
        sources[row.source].append(row)
    return sources


def assert_near_targets(sources, max_copies):
    for docs in sources.values():
        target = docs[0].target
        assert sum(doc.rate * doc.size for doc in docs) == pytest.approx(
            target, rel=TOLERANCE
        )
        assert sum(doc.taken for doc in docs) == pytest.approx(
            target, TOLERANCE, max(doc.size for doc in docs) / 2
        )
        assert all(
            abs(doc.copies - doc.rate) < 1 and doc.taken <= max_copies * doc.size
            for doc in docs
        )


def test_sampling_rates_follow_one_exponential_tilt_per_source(spark):
    rng = random.Random(2)
    docs = [
        (n, "abcd"[n % 4], int(rng.lognormvariate(4, 0.7)) + 1) for n in range(4000)
    ]
    docs_df = create_literal_table(
        spark, docs, "doc_id long, source string, words long"
    )
    mixed_df = mix_sources(
        docs_df, {"a": 30, "b": 9, "c": 1}, max_copies=4, size=col("words")
    )
    sources = group_by_source(mixed_df.collect())
    assert_near_targets(sources, 4)
    total_words = sum(size for *_, size in docs)
    assert [sources[name][0].target / total_words for name in "abcd"] == pytest.approx(
        [0.75, 0.225, 0.025, 0]
    )
    for name in "abc":
        tilts = [
            math.log(3 * doc.rate / (4 - doc.rate)) / doc.size
            for doc in sources[name]
            if doc.size < 200
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
    low_fraction_docs = [
        doc for docs in sources.values() for doc in docs if 0.1 < doc.rate % 1 < 0.4
    ]
    assert sum(doc.copies - doc.rate for doc in low_fraction_docs) / len(
        low_fraction_docs
    ) == pytest.approx(0, abs=0.04)


def test_handles_edge_case_rows(spark):
    # In code point order, sources Z, a, é and null get weights 5, 2, 1 and 5. Z and null are capped at twice their size.
    docs = [
        (1, "w\tw\nw w", "Z"),
        (2, None, "Z"),
        (3, "", "Z"),
        (4, "w " * 3, None),
        (4, "w " * 3, None),
    ]
    docs += [
        (None, "w " * 300_000, "a"),
        *((n, "w " * 1000, "é") for n in range(10, 310)),
    ]
    docs_df = create_literal_table(
        spark, docs, "doc_id long, text string, source string"
    )
    mixed_df = mix_sources(with_clashing_columns(docs_df), (5, 2, 1), share=1.2).drop(
        "text"
    )
    sources = group_by_source(mixed_df.collect())
    remaining_budget = 1.2 * 600_010 - 20
    targets = {name: docs[0].target for name, docs in sources.items()}
    assert targets == pytest.approx(
        {"Z": 8, None: 12, "a": remaining_budget * 2 / 3, "é": remaining_budget / 3}
    )
    assert_near_targets(sources, 2)
    copies_df = (
        explode_copies(mixed_df)
        .filter("doc_id < 10 AND row = 'mine'")
        .select("doc_id", "copy_no")
    )
    assert sorted(rows(copies_df)) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (4, 1),
        (4, 2),
        (4, 2),
    ]
    assert rows(mix_sources(docs_df.limit(0), (1,))) == []


@pytest.mark.parametrize(
    "arguments",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "max_copies": 0}],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        mix_sources(spark.range(1), **arguments)


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample_dir):
    result = sorted(queries.source_mix(spark, sample_dir).collect())
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in result} == sizes
    sources = group_by_source(result)
    assert_near_targets(sources, 2)

    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted(sources))}
    scale = max(docs[0].target / weights[name] for name, docs in sources.items())
    for name, docs in sources.items():
        assert docs[0].source_size == sum(doc.size for doc in docs)
        assert docs[0].target == pytest.approx(
            min(scale * weights[name], 2 * docs[0].source_size)
        )
    assert sum(docs[0].target for docs in sources.values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": "200k"}
    ):
        assert sorted(queries.source_mix(spark, sample_dir).collect()) == result
