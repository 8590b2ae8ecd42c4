"""Reports on safety alerts and the affected products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from officine.functions.text import link_target
from officine.operators.graph import nearest_sources
from officine.operators.joins import broadcast_if_small, lookup_join, union_all
from officine.operators.limits import validate_limit, top_n_rows
from officine.reports.terms import group_members
from officine.schemas import WITHDRAWAL
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import materialise

MAX_ALERTS = 500


def recent_alerts(catalogue: Catalogue, limit: int | None = 100) -> DataFrame:
    """Return the latest alerts with the product's name, holder and marketing status, where available.

    Alerts have no date, so the id is used as a proxy for recency. The limit is applied before the join to
    avoid shuffling the product table.
    """
    validate_limit("limit", limit, MAX_ALERTS)
    product_cols = ("denomination", "titulaire", "etat_commercialisation")
    latest_alerts = top_n_rows(catalogue.alerts, limit, desc("id"))
    affected_products = catalogue.products.select("cis", *product_cols).join(
        broadcast_if_small(latest_alerts.select("cis"), limit), "cis", "left_semi"
    )
    enriched_alerts = latest_alerts.join(
        broadcast_if_small(affected_products, limit), "cis", "left"
    )
    return top_n_rows(
        enriched_alerts.select(*latest_alerts.columns, *product_cols), limit, desc("id")
    )


def alerts_by_type(catalogue: Catalogue) -> DataFrame:
    """Count alerts per type, sorted by descending count."""
    return (
        catalogue.alerts.filter("type_info IS NOT NULL")
        .groupBy("type_info")
        .agg(count("*").alias("nb"))
        .orderBy(desc("nb"), "type_info")
    )


def alert_notices(catalogue: Catalogue) -> DataFrame:
    """Count alerts, products and holders per notice URL. Alerts without a parsable link are grouped under null."""
    per_product = catalogue.alerts.groupBy(
        link_target(col("lien_html")).alias("url"), "cis"
    ).agg(count("*").alias("alerts"), F.max("id").alias("last_id"))
    per_holder = (
        lookup_join(per_product, catalogue.products.select("cis", "titulaire"), ["cis"])
        .groupBy("url", "titulaire")
        .agg(
            F.sum("alerts").alias("alerts"),
            count("cis").alias("products"),
            F.max("last_id").alias("last_id"),
        )
    )
    return per_holder.groupBy("url").agg(
        F.sum("alerts").alias("nb_alertes"),
        F.sum("products").alias("nb_medicaments"),
        count("titulaire").alias("nb_laboratoires"),
        F.max("last_id").alias("last_id"),
    )


def withdrawal_reach(catalogue: Catalogue) -> DataFrame:
    """Return products reachable from a withdrawn product via generic groups, with the hop count and nearest source.

    Two products are one hop apart if they share a group. The search traverses groups rather than product
    pairs, so its cost is linear rather than quadratic in group size.
    """
    withdrawn = (
        catalogue.alerts.filter(
            (col("type_info") == WITHDRAWAL) & col("cis").isNotNull()
        )
        .select("cis")
        .distinct()
    )
    members = materialise(
        group_members(catalogue).selectExpr(
            "concat('group ', id_groupe) AS node", "cis"
        ),
        "members",
    )
    source_nodes = (
        lookup_join(members, withdrawn, ["cis"], "left_semi")
        .groupBy("node")
        .agg(lit(1).alias("distance"), F.min("cis").alias("source"))
    )
    reachable = lookup_join(
        members,
        nearest_sources(source_nodes, _build_group_edges(members)),
        ["node"],
        "inner",
    )
    return (
        union_all(
            [reachable, withdrawn.selectExpr("cis", "0 AS distance", "cis AS source")]
        )
        .groupBy("cis")
        .agg(expr("min(struct(distance AS hops, source AS nearest_source)) AS nearest"))
        .select("cis", "nearest.*")
    )


def _build_group_edges(members: DataFrame) -> DataFrame:
    """Build weighted, directed edges so that groups sharing a product are at distance 1.

    A product in two groups links them directly. A product in more than two becomes a hub node between them.
    """
    groups_per_product = members.groupBy("cis").agg(
        count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high")
    )
    direct_edges = groups_per_product.filter("n = 2").selectExpr(
        "stack(2, low, high, 1, high, low, 1) AS (node, neighbour, length)"
    )
    hub_edges = (
        lookup_join(
            members,
            groups_per_product.filter("n > 2").select("cis"),
            ["cis"],
            "left_semi",
        )
        .selectExpr("node AS member", "concat('product ', cis) AS hub")
        .selectExpr(
            "stack(2, member, hub, 0, hub, member, 1) AS (node, neighbour, length)"
        )
    )
    return union_all([direct_edges, hub_edges])
