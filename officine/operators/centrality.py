"""PageRank over the graph of items that share baskets.

An edge's weight is the number of baskets its two items share. Only small baskets are expanded into edges. A large
basket becomes a hub node instead: it sums its items' contributions and sends the total back to each item, minus that
item's own contribution. This gives the same scores without generating every pair in the basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from officine.functions.fingerprints import set_fingerprint
from officine.operators.graph import STEPS_PER_WRITE
from officine.operators.joins import lookup_join, find_skewed_keys, union_all
from officine.operators.pairs import TILE_SIZE, count_cooccurrences
from officine.sources.scratch import ScratchTable, materialise


def shared_basket_rank(
    basket_items: DataFrame,
    iterations: int,
    damping: float,
    hub_threshold: int = TILE_SIZE,
) -> DataFrame:
    """Return each non-isolated `item` with its degree (`partners`) and PageRank `score`. Scores sum to 1.

    `basket_items` must hold distinct, non-null rows of `basket` and `item`, both of the same type. It is read
    several times.
    """
    hubs = find_skewed_keys(basket_items, ["basket"], hub_threshold)
    hub_items = (
        None
        if hubs is None
        else materialise(
            lookup_join(basket_items, hubs, ["basket"], "left_semi"), "spokes"
        )
    )
    small_baskets = (
        basket_items
        if hubs is None
        else lookup_join(basket_items, hubs, ["basket"], "left_anti")
    )
    direct_arcs = count_cooccurrences(small_baskets, tile_size=None).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (giver, item)",
        "false AS hub",
        "baskets AS weight",
        "baskets AS links",
    )
    # Each arc carries `weight` times its source's contribution and adds `links` to the target item's weighted degree.
    arcs = materialise(
        (
            direct_arcs
            if hub_items is None
            else union_all([direct_arcs, _build_hub_arcs(hub_items)])
        ),
        "arcs",
    )

    state = ScratchTable(
        arcs.groupBy("item").agg(F.sum("links").alias("total")), "scores"
    )
    uniform_score = 1 / max(state.rows.count(), 1)
    scores = state.rows.withColumn("score", lit(uniform_score))
    next_score = (
        expr("sum(gift * weight)") * damping + (1 - damping) * uniform_score
    ).alias("score")
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(
            arcs, _compute_contributions(scores, hub_items), ["giver", "hub"], "inner"
        )
        scores = contributions.groupBy("item").agg(
            expr("sum(links) AS total"), next_score
        )
        if (
            iteration % STEPS_PER_WRITE == 0
            or iteration == iterations
            or hub_items is not None
        ):
            state.replace(scores)
            scores = state.rows
    return scores.join(_count_partners(arcs, hub_items), "item").select(
        "item", "partners", "score"
    )


def _build_hub_arcs(hub_items: DataFrame) -> DataFrame:
    """Build two arcs per hub item: one from the hub, and a negative self-loop that cancels its own contribution."""
    return lookup_join(
        hub_items, hub_items.groupBy("basket").count(), ["basket"]
    ).selectExpr(
        "item",
        "stack(2, basket, true, 1L, count, item, false, -1L, -1L) AS (giver, hub, weight, links)",
    )


def _compute_contributions(scores: DataFrame, hub_items: DataFrame | None) -> DataFrame:
    """Compute each item's contribution per unit of edge weight, and the sum of these for each hub."""
    item_contributions = scores.selectExpr(
        "item AS giver", "false AS hub", "score / total AS gift"
    )
    if hub_items is None:
        return item_contributions
    hub_contributions = (
        lookup_join(
            hub_items.withColumnRenamed("item", "giver"),
            item_contributions,
            ["giver"],
            "inner",
        )
        .groupBy(col("basket").alias("giver"))
        .agg(lit(True).alias("hub"), F.sum("gift").alias("gift"))
    )
    return union_all([item_contributions, hub_contributions])


def _count_partners(arcs: DataFrame, hub_items: DataFrame | None) -> DataFrame:
    """Count the distinct other items that each item shares a basket with.

    Items in the same set of hubs have the same neighbours through those hubs, so these are computed once per set.
    """
    counts = arcs.filter("NOT hub AND giver != item").selectExpr(
        "item", "giver AS partner", "1 AS n"
    )
    if hub_items is not None:
        hub_sets = hub_items.groupBy("item").agg(
            set_fingerprint("basket").alias("kind")
        )
        hubs_by_set = (
            lookup_join(hub_items, hub_sets, ["item"])
            .select("kind", "basket")
            .distinct()
        )
        neighbours = lookup_join(
            hub_items.withColumnRenamed("item", "partner"),
            hubs_by_set,
            ["basket"],
            "inner",
        )
        neighbours = materialise(
            neighbours.select("kind", "partner").distinct(), "circles"
        )
        direct_only = lookup_join(
            lookup_join(counts, hub_sets, ["item"]),
            neighbours,
            ["kind", "partner"],
            "left_anti",
        )
        via_hubs = lookup_join(
            hub_sets,
            neighbours.groupBy("kind").agg(expr("count(*) - 1 AS n")),
            ["kind"],
        )
        counts = union_all([direct_only, via_hubs])
    return counts.groupBy("item").agg(F.sum("n").alias("partners"))
