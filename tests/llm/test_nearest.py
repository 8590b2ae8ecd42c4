"""Tests for the pivot-distance index against a brute-force nearest-neighbour search."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from officine.llm import queries, statements
from officine.llm.nearest import SphereProjection, PivotIndex, Shard, quantise
from officine.sources.tables import create_literal_table
from tests.helpers import rows
from tests.llm.helpers import sql_rows, with_clashing_columns


def make_vector_table(spark, vectors):
    return create_literal_table(spark, vectors, "vec_id long, vector array<long>")


def reference_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_sharded_search_handles_clusters_ties_and_duplicates(spark):
    rng = np.random.default_rng(1)
    clustered = rng.integers(-60, 60, (8, 4))[rng.integers(0, 8, 1000)] + rng.integers(
        -3, 4, (1000, 4)
    )
    matrix = rng.permutation(
        np.vstack([clustered * rng.integers(1, 3, (1000, 1)), [[90, 90, 0, 1]] * 500])
    )
    vectors = [*enumerate(matrix.tolist()), (1500, [0, 0, 0, 0])]
    index = PivotIndex(
        make_vector_table(spark, vectors), vectors_per_pivot=100, shard_components=256
    )
    assert max(size for _, size in rows(index.entries.groupBy("shard").count())) == 64
    neighbours_df = index.search(make_vector_table(spark, vectors[::20]), 10)
    assert sorted(rows(neighbours_df)) == list(
        reference_top_k(vectors[::20], vectors, 10)
    )


def test_search_prunes_distant_annuli(monkeypatch):
    angles = np.linspace(0, np.pi, 10_000)
    vectors = np.round(1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    projection = SphereProjection(
        2, np.linalg.norm(vectors, axis=1).max(), np.array([[1.0, 0, 0]])
    )
    distances = np.sqrt(2 - 2 * vectors[:, 0] / projection.longest)
    entries = {
        "id": range(10_000),
        "vector": vectors.tolist(),
        "pivot": [0] * 10_000,
        "distance": distances,
    }
    calls, original_products = [], Shard._products
    monkeypatch.setattr(
        Shard, "_products", lambda *args: calls.append(1) or original_products(*args)
    )
    query_batch = pa.record_batch(
        {"id": [5000], "vector": [vectors[5000]], "to_beat": [-(2**63)]}
    )
    _, ids, _ = Shard(projection, pa.record_batch(entries)).search(query_batch, 5)
    expected = reference_top_k(
        [(5000, vectors[5000].tolist())], list(enumerate(vectors.tolist())), 5
    )
    assert ids.tolist() == [row[2] for row in expected] and len(calls) <= 2


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [3, 4]),
        (2, [3, 4]),
        (2, [3, 4]),
        (3, [-1]),
        (4, []),
        (5, [2**31 + 1, 1, 7]),
        (6, [2**31 + 1, 2]),
    ]
    invalid = [(7, None), (8, [1, None]), (None, [9, 9]), (9, [2**40, 0])]
    df = with_clashing_columns(make_vector_table(spark, valid + invalid))
    assert sorted(rows(PivotIndex(df).search(df, 10))) == list(
        reference_top_k(dict(valid).items(), valid, 10)
    )
    assert rows(PivotIndex(make_vector_table(spark, [])).search(df, 10)) == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = create_literal_table(
        spark, [(vector,) for vector in vectors], "v array<float>"
    )
    assert rows(df.select(quantise(col("v"), 1024))) == [([512, -1],)] + [(None,)] * 4


def test_sample_embeddings_match_reference_sql(spark, large_sample_dir):
    expected = sql_rows(large_sample_dir, "embeddings", statements.NEAREST_EMBEDDINGS)
    assert sorted(rows(queries.nearest_embeddings(spark, large_sample_dir))) == sorted(
        expected
    )
