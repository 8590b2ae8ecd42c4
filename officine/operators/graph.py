"""Connected components, clustering and shortest paths, implemented as iterative joins.

Iterations are checkpointed to shared storage, which truncates query plans and lets a job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from officine.operators.joins import lookup_join, union_all
from officine.sources.scratch import ScratchTable, materialise

STEPS_PER_WRITE = 5
# A search that needs more iterations than this is traversing long chains, so it starts using shortcut arcs.
PLAIN_ITERATIONS = 3
# To merge, a cluster's edge weight to the target must be at least this fraction of its internal edge weight.
MIN_COHESION = 0.1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node points to the node with the lowest
    hash among itself and its neighbours, and nodes whose pointers lead to the same target are merged. The graph
    shrinks by a constant factor each round, so even a single long chain takes O(log n) iterations.
    """
    levels = []
    remaining = ScratchTable(edges.select("a", "b"), "edges")
    while not levels or not remaining.rows.isEmpty():
        merges = materialise(
            _find_merge_targets(remaining.rows, seed=len(levels)), "merges"
        )
        levels.append(merges)
        contracted = _follow_pointers(
            _follow_pointers(remaining.rows, "a", merges), "b", merges
        )
        remaining.replace(
            contracted.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    remaining.drop()
    labels = levels.pop()
    for merges in reversed(levels):
        labels = _follow_pointers(merges, "target", labels)
    return labels.withColumnRenamed("target", "component")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` it merges into, three pointer hops away."""
    endpoints = (
        expr(f"struct(xxhash64({seed}, {column}) AS draw, {column} AS node)")
        for column in ("a", "b")
    )
    pointers = (
        edges.select(
            least(*endpoints).alias("lower"), expr("explode(array(a, b)) AS node")
        )
        .groupBy("node")
        .agg(expr("min(lower).node AS target"))
    )
    return _follow_pointers(
        _follow_pointers(pointers, "target", pointers), "target", pointers
    )


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in `column` with its target, if it has one."""
    mapping = pointers.selectExpr(f"node AS {column}", "target AS _next")
    return (
        lookup_join(df, mapping, [column])
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )


def cluster_by_lift(cooccurrences: DataFrame, min_lift: float) -> DataFrame:
    """Label each `node` of the co-occurrences (`a`, `b`) with a `cluster`, identified by a representative node.

    Two clusters have a lift above 1 if they co-occur more often than their weighted degrees predict. Each cluster
    merges into the higher-degree cluster with which it has the highest lift above `min_lift`, until convergence.
    A cluster has only one merge target and never absorbs a higher-degree cluster, so a small cluster cannot bridge
    two large ones.

    Among many rare clusters, any co-occurrence has a high lift. Pairs that co-occur only once are therefore
    ignored, as are edges whose weight is low relative to the cluster's internal weight.
    """
    symmetric_pairs = cooccurrences.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    edges = ScratchTable(
        symmetric_pairs.groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1"),
        "links",
    )
    total_weight = edges.rows.agg(F.sum("n")).first()[0] or 0
    labels = materialise(
        edges.rows.selectExpr("a AS node", "a AS cluster").distinct(), "nodes"
    )
    while True:
        degrees = edges.rows.groupBy("a").agg(
            expr("sum(n) AS busy_a"), expr("sum(IF(a = b, n, 0)) AS within")
        )
        candidates = lookup_join(
            lookup_join(edges.rows, degrees, ["a"]),
            degrees.selectExpr("a AS b", "busy_a AS busy_b"),
            ["b"],
        )
        merge_targets = (
            candidates.filter("busy_a < busy_b OR busy_a = busy_b AND a < b")
            .withColumn("lift", expr("n / busy_a / busy_b") * total_weight)
            .filter(
                (col("lift") > min_lift) & (col("n") >= MIN_COHESION * col("within"))
            )
            .groupBy(col("a").alias("node"))
            .agg(expr("max(struct(lift, b)).b AS target"))
        )
        pointers = materialise(merge_targets, "joins")
        if pointers.isEmpty():
            edges.drop()
            return labels
        pointers = _follow_pointers(
            _follow_pointers(pointers, "target", pointers), "target", pointers
        )
        labels = _follow_pointers(labels, "cluster", pointers)
        contracted = _follow_pointers(
            _follow_pointers(edges.rows, "a", pointers), "b", pointers
        )
        edges.replace(contracted.groupBy("a", "b").agg(F.sum("n").alias("n")))


def nearest_sources(sources: DataFrame, arcs: DataFrame) -> DataFrame:
    """Compute multi-source shortest paths over bidirectional arcs (`node`, `neighbour`, `length`).

    `sources` holds the initial labels (`node`, `distance`, `source`). Every reachable node gets its minimum
    distance, with ties broken by the lowest source. Only labels that just improved are propagated again, until
    convergence; there is no limit on distance.
    """
    self_loop = "struct(node, node AS neighbour, 0 AS length)"
    graph = ScratchTable(
        arcs.selectExpr(
            f"inline(array(struct(node, neighbour, length), {self_loop}))"
        ).distinct(),
        "arcs",
    )
    shortcuts = _iter_shortcut_arcs(graph.rows.filter("node != neighbour"))
    labels = ScratchTable(
        sources.selectExpr(
            "node", "struct(distance, source) AS label", "true AS fresh"
        ),
        "labels",
    )
    for iteration in count():
        frontier = labels.rows.filter("fresh")
        if frontier.isEmpty():
            break
        search_arcs = (
            graph.rows
            if iteration < PLAIN_ITERATIONS
            else union_all([graph.rows, next(shortcuts)])
        )
        for _ in range(STEPS_PER_WRITE):
            frontier = (
                lookup_join(search_arcs, frontier, ["node"], "inner")
                .groupBy(col("neighbour").alias("node"))
                .agg(
                    expr(
                        "min(struct(label.distance + length AS distance, label.source AS source)) AS label"
                    )
                )
            )
        # On a tie the existing label is kept, because false sorts before true.
        candidates = union_all(
            [
                labels.rows.withColumn("fresh", lit(False)),
                frontier.withColumn("fresh", lit(True)),
            ]
        )
        labels.replace(
            candidates.groupBy("node")
            .agg(expr("min(struct(label, fresh)) AS best"))
            .select("node", "best.*")
        )
    graph.drop()
    return labels.rows.select("node", "label.*")


def _iter_shortcut_arcs(arcs: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts along chains of degree-2 nodes by path doubling: first 4 arcs long, then 16, and so on.

    A path cannot branch at a degree-2 node, so there are never more shortcuts than arcs. Each shortcut is a real
    path, so they speed up convergence without changing the result.
    """
    chain_nodes = arcs.groupBy("node").count().filter("count = 2")
    chain_arcs = lookup_join(arcs, chain_nodes, ["node"], "left_semi")
    paths = ScratchTable(
        chain_arcs.selectExpr("*", "neighbour AS second", "node AS last_but_one"),
        "shortcuts",
    )
    while True:
        for _ in range(2):
            next_paths = paths.rows.selectExpr("node AS neighbour", "struct(*) AS next")
            doubled = lookup_join(
                paths.rows, next_paths, ["neighbour"], "inner"
            ).filter("next.second != last_but_one")
            length_expr = "length + next.length AS length"
            paths.replace(
                doubled.selectExpr(
                    "node", "next.neighbour", length_expr, "second", "next.last_but_one"
                )
            )
        yield paths.rows.select(*arcs.columns)
