"""Exact top-k inner product search with a pivot-distance index (iDistance, Jagadish et al., 2005).

An extra component projects all vectors onto a sphere, reducing maximum inner product search to nearest neighbour
search. Each vector is keyed by its nearest pivot and its distance to that pivot. The sorted keys are split into
shards, and each shard into annuli. By the triangle inequality, the difference between the pivot distances of a
query and an annulus is a lower bound on the distance to any vector in it. A search therefore expands outwards from
the query's pivot distance and stops once this bound exceeds the distance to its k-th best result.

Distances are used only for routing and pruning. Scores are computed and compared as integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    inline,
    lit,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from officine.llm.tasks import (
    add_computed_columns,
    split_batches_by_key,
    map_partitions,
)
from officine.llm.tokens import list_array, sizes_to_offsets
from officine.operators.joins import broadcast_if_small, lookup_join
from officine.operators.numbering import number_rows
from officine.sources.scratch import ScratchTable, materialise

VECTORS_PER_PIVOT = 1024
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 16
SHARD_COMPONENTS = 1 << 22
ANNULUS_VECTORS = 256

_NO_SCORE = np.iinfo(np.int64).min
_SLICE_COMPONENTS = 1 << 16


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector: str) -> DataFrame:
    """Return the non-null (`id`, `vector`, `square`) rows whose pairwise inner products cannot overflow a long."""
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return vectors.withColumn("square", sq_norm).filter(
        col("id").isNotNull() & (col("square") < 0.999 * 2.0**63)
    )


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dimension`. Products with indexed vectors are unaffected."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=dimension)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class SphereProjection:
    """Projection onto the unit sphere. Queries and vectors with the maximum norm, `longest`, map to the equator."""

    dimension: int
    longest: float
    pivots: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_pivots: int
    ) -> SphereProjection:
        """Fit the pivots with a few k-means iterations."""
        points = _project_to_sphere(sample, max_norm)
        pivots = points[:n_pivots] if len(points) else np.zeros((1, points.shape[1]))
        for _ in range(5 if len(points) else 0):
            nearest = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
            )
        return cls(sample.shape[1], max_norm, pivots)

    def from_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return the distance from each query to each pivot."""
        return _pairwise_distances(
            np.pad(queries / self._lengths(queries)[:, None], [(0, 0), (0, 1)]),
            self.pivots,
        )

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius for vectors with at least the given score, plus a rounding margin."""
        return (
            np.sqrt(
                np.maximum(
                    2 - 2.0 * scores / (self._lengths(queries) * self.longest), 0
                )
            )
            + 1e-6
        )

    @staticmethod
    def _lengths(queries: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(queries, axis=1), 1)


class PivotIndex:
    """An index of integer vectors. All vectors are indexed, with pivots fitted on a sample of at most 16,384.

    Rows are excluded, both as candidates and as queries, if the id, the vector or any component is null, or the
    squared norm overflows a long. Short vectors are zero-padded. Candidates are not deduplicated, so duplicate rows
    can occupy several ranks. An empty table returns no results, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector: str = "vector",
        vectors_per_pivot: int = VECTORS_PER_PIVOT,
        shard_components: int = SHARD_COMPONENTS,
    ):
        table = ScratchTable(_filter_valid_vectors(vectors, id_col, vector), "vectors")
        count, dimension, max_sq_norm = table.rows.agg(
            F.count("*"), F.max(size("vector")), F.max("square")
        ).first()
        n_pivots = min(-(-count // vectors_per_pivot), MAX_PIVOTS)
        dimension = dimension or 1
        sample = (
            table.rows.orderBy(xxhash64("id"))
            .limit(SAMPLE_PER_PIVOT * n_pivots)
            .toArrow()["vector"]
        )
        geometry = SphereProjection.fit(
            _to_matrix(sample.combine_chunks(), dimension),
            (max_sq_norm or 1) ** 0.5,
            n_pivots,
        )
        self._geometry = geometry_bc = vectors.sparkSession.sparkContext.broadcast(
            geometry
        )

        def assign_pivots(batch):
            sphere = geometry_bc.value
            distances = _pairwise_distances(
                _project_to_sphere(_to_matrix(batch, sphere.dimension), sphere.longest),
                sphere.pivots,
            )
            return distances.argmin(axis=1), distances.min(axis=1)

        table.replace(
            add_computed_columns(
                table.rows,
                "vector",
                assign_pivots,
                "pivot int, distance double",
                _SLICE_COMPONENTS,
            )
        )
        shard = expr(
            f"(place - 1) DIV {max(shard_components // dimension, 1)} * {MAX_PIVOTS} + pivot AS shard"
        )
        numbered = number_rows(table.rows, ["distance", "id"], "place", per=["pivot"])
        self.entries = numbered.select(shard, "pivot", "distance", "id", "vector")
        table.drop()
        distance_bounds = [
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
        ]
        shards = materialise(
            self.entries.groupBy("pivot", "shard").agg(*distance_bounds), "shards"
        )
        self._shards = broadcast_if_small(shards, shards.count())

    def search(
        self, queries: DataFrame, k: int, id_col: str = "vec_id", vector: str = "vector"
    ) -> DataFrame:
        """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

        Ties are broken by the smaller id, and candidates with the query's own id are excluded. Queries are
        deduplicated by id, keeping the lexicographically smallest vector. The first pass scans each query's nearest
        shard to get a score threshold, and the second scans only the shards that could meet it.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        unique_queries = (
            _filter_valid_vectors(queries, id_col, vector)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        nearest_pivot_routes = self._visits(
            unique_queries.withColumn("to_beat", lit(_NO_SCORE)), home_only=True
        )
        nearest_shards = nearest_pivot_routes.groupBy("id").agg(
            expr("min(struct(gap, shard)).shard AS first_shard")
        )
        unique_queries = materialise(
            unique_queries.join(nearest_shards, "id", "left"), "queries"
        )
        first_pass = unique_queries.selectExpr(
            "id", "vector", "first_shard AS shard"
        ).withColumn("to_beat", lit(_NO_SCORE))
        seed_results = materialise(
            self._scan(first_pass.filter("shard IS NOT NULL"), k), "seeds"
        )

        thresholds = seed_results.groupBy(col("query_id").alias("id")).agg(
            when(F.count("*") == k, F.min("score")).alias("bar")
        )
        bounded = unique_queries.join(thresholds, "id", "left").withColumn(
            "to_beat", coalesce("bar", lit(_NO_SCORE))
        )
        second_pass = self._visits(bounded).filter(
            "gap <= reach AND NOT shard <=> first_shard"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        candidates = seed_results.unionByName(self._scan(second_pass, k))
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _visits(self, queries: DataFrame, home_only: bool = False) -> DataFrame:
        """Route each query to the shards of pivot regions within its `reach`, with `gap` as a distance lower bound."""
        geometry_bc = self._geometry

        def route_queries(batch):
            sphere = geometry_bc.value
            packed = _to_matrix(batch, sphere.dimension + 1)
            distances = sphere.from_queries(packed[:, 1:])
            radii = sphere.reach(packed[:, 1:], packed[:, 0])
            # A vector is no closer to the query's pivot than to its own, so entire regions can be pruned.
            is_candidate = distances - distances.min(axis=1, keepdims=True) <= (
                0 if home_only else 2 * radii[:, None]
            )
            routes = pa.StructArray.from_arrays(
                [np.nonzero(is_candidate)[1], distances[is_candidate]],
                ["pivot", "distance"],
            )
            return radii, list_array(sizes_to_offsets(is_candidate.sum(axis=1)), routes)

        schema = "reach double, routes array<struct<pivot: int, distance: double>>"
        packed = queries.withColumn("packed", array_prepend("vector", col("to_beat")))
        routed = add_computed_columns(
            packed, "packed", route_queries, schema, _SLICE_COMPONENTS
        )
        probes = lookup_join(
            routed.select(*queries.columns, "reach", inline("routes")),
            self._shards,
            ["pivot"],
            "inner",
        )
        return probes.withColumn(
            "gap", expr("greatest(`inner` - distance, distance - `outer`, 0)")
        )

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top k per (query, shard) pair. Each shard stays in memory while its queries are streamed."""
        geometry_bc = self._geometry

        def scan_partition(batches):
            for _, shard_batches in groupby(
                split_batches_by_key(batches, "shard"), itemgetter(0)
            ):
                entries, shard = [], None
                for _, batch in shard_batches:
                    n_entries = batch["to_beat"].null_count
                    entries.append(batch[:n_entries])
                    if n_entries < len(batch):
                        shard = shard or Shard(
                            geometry_bc.value, pa.concat_batches(entries)
                        )
                        entries.clear()
                        yield shard.search(batch[n_entries:], k)

        combined = self.entries.unionByName(
            probes.select("shard", "id", "vector", "to_beat"), allowMissingColumns=True
        )
        partitioned = combined.repartition("shard").sortWithinPartitions(
            "shard", asc_nulls_last("distance")
        )
        return map_partitions(
            partitioned, scan_partition, "query_id long, vec_id long, score long"
        )


class Shard:
    """Vectors assigned to one pivot, sorted by distance to that pivot."""

    def __init__(self, geometry: SphereProjection, entries: pa.RecordBatch):
        self._geometry = geometry
        self._pivot = entries["pivot"][0].as_py()
        self._ids = entries["id"].to_numpy()
        self._vectors = _to_matrix(entries["vector"], geometry.dimension)
        distances = entries["distance"].to_numpy()
        annulus_starts = np.arange(0, len(entries), ANNULUS_VECTORS)
        self._inner = distances[annulus_starts]
        self._outer = np.maximum.reduceat(distances, annulus_starts)

    def search(
        self, probes: pa.RecordBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan annuli nearest first for each query, stopping when the next one cannot improve its top k."""
        query_ids = probes["id"].to_numpy()
        thresholds = probes["to_beat"].to_numpy().copy()
        queries = _to_matrix(probes["vector"], self._geometry.dimension)
        distances = self._geometry.from_queries(queries)[:, [self._pivot]]
        lower_bounds = np.maximum(self._inner - distances, distances - self._outer)
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for annuli in np.argsort(lower_bounds, axis=1).T:
            active = active[
                lower_bounds[active, annuli[active]]
                <= self._geometry.reach(queries[active], thresholds[active])
            ]
            for annulus in np.unique(annuli[active]):
                rows = active[annuli[active] == annulus]
                members = slice(
                    annulus * ANNULUS_VECTORS, (annulus + 1) * ANNULUS_VECTORS
                )
                products = self._products(queries[rows], self._vectors[members])
                products[query_ids[rows, None] == self._ids[members]] = _NO_SCORE
                scores[rows], ids[rows] = _merge_top_k(
                    scores[rows],
                    ids[rows],
                    products,
                    self._ids[members],
                    thresholds[rows],
                )
                thresholds[rows] = np.maximum(thresholds[rows], scores[rows, -1])
        rows, ranks = np.nonzero(scores > _NO_SCORE)
        return query_ids[rows], ids[rows, ranks], scores[rows, ranks]

    def _products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        # Doubles are much faster, and exact as long as every partial sum is below 2^53.
        if np.linalg.norm(queries, axis=1).max() * self._geometry.longest < 2.0**52:
            return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
        return queries @ vectors.T


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    products: np.ndarray,
    new_ids: np.ndarray,
    thresholds: np.ndarray,
):
    """Merge the products that meet each row's threshold into its top k, and return the updated scores and ids."""
    n, k = scores.shape
    rows, columns = np.nonzero(products >= thresholds[:, None])
    all_rows = np.concatenate([np.repeat(np.arange(n), k), rows])
    all_scores = np.concatenate([scores.ravel(), products[rows, columns]])
    all_ids = np.concatenate([ids.ravel(), new_ids[columns]])
    order = np.lexsort((all_ids, ~all_scores, all_rows))
    top_k = order[sizes_to_offsets(np.bincount(all_rows))[:-1, None] + np.arange(k)]
    return all_scores[top_k], all_ids[top_k]
