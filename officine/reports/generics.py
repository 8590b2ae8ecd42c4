"""Reports on generic groups: membership, prices, time to generic entry and families of connected groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from officine.functions.values import from_cents, slashed_date
from officine.operators.graph import connected_components
from officine.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
    union_all,
)
from officine.operators.limits import validate_limit, top_n_rows
from officine.operators.median import sqrt_bucket, exact_medians
from officine.reports.terms import group_members, group_roles, priced_packs
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import materialise

MAX_GROUPS = 200


def generic_groups(catalogue: Catalogue, limit: int | None = 50) -> DataFrame:
    """Return the top groups by product count, each with its first label and a sorted, comma-separated holder list.

    Groups are ranked on counts first, so distinct holder names are collected only for the top groups.
    """
    validate_limit("limit", limit, MAX_GROUPS)
    sort_cols = (desc("nb_medicaments"), "id_groupe")
    group_sizes = catalogue.memberships.groupBy("id_groupe").agg(
        count_distinct("cis").alias("nb_medicaments")
    )
    top_groups = broadcast_if_small(top_n_rows(group_sizes, limit, *sort_cols), limit)
    members = (
        lookup_join(
            catalogue.memberships,
            top_groups,
            ["id_groupe"],
            "inner",
            null_is_a_key=True,
        )
        .groupBy("id_groupe", "nb_medicaments", "cis")
        .agg(F.min(struct("id", "libelle_groupe")).alias("first"))
    )
    groups = (
        lookup_join(members, catalogue.products.select("cis", "titulaire"), ["cis"])
        .groupBy("id_groupe", "nb_medicaments")
        .agg(
            F.min("first").alias("first"),
            sort_array(collect_set("titulaire")).alias("holders"),
        )
        .select(
            "id_groupe",
            "first.libelle_groupe",
            "nb_medicaments",
            when(size("holders") > 0, array_join("holders", ",")).alias("laboratoires"),
        )
    )
    return top_n_rows(groups, limit, *sort_cols)


def generic_price_gap(catalogue: Catalogue) -> DataFrame:
    """Compare the exact median prices of generics and originators in each group that has priced packs for both."""
    return (
        exact_medians(
            group_roles(catalogue),
            ["id_groupe", "originator"],
            priced_packs(catalogue),
            "cis",
            "cents",
        )
        .groupBy("id_groupe")
        .agg(
            expr("max(IF(originator, n, NULL)) AS originator_packs"),
            expr("max(IF(originator, NULL, n)) AS generic_packs"),
            expr("max(IF(originator, median, NULL)) / 100 AS originator_median"),
            expr("max(IF(originator, NULL, median)) / 100 AS generic_median"),
        )
        .filter("originator_packs > 0 AND generic_packs > 0")
        .withColumn("price_ratio", try_divide("generic_median", "originator_median"))
    )


def price_outliers(catalogue: Catalogue, factor: int = 10) -> DataFrame:
    """Return packs priced more than `factor` times above or below the exact median of a group they belong to.

    Groups are joined to a product's packs only for the price buckets that contain an outlier.
    """
    packs = materialise(
        priced_packs(catalogue).select("cip13", "cis", "cents"), "prices"
    )
    packs = packs.withColumn("band", sqrt_bucket("cents"))
    members = group_members(catalogue)
    medians = exact_medians(members, ["id_groupe"], packs, "cis", "cents")
    bucket_bounds = packs.groupBy("cis", "band").agg(
        F.min("cents").alias("lowest"), F.max("cents").alias("highest")
    )
    cents, median = col("cents"), col("median")

    def has_outlier(min_cents: Column, max_cents: Column) -> Column:
        return (min_cents * factor < median) | (max_cents > median * factor)

    candidates = lookup_join(
        lookup_join(members, medians, ["id_groupe"], "inner"),
        bucket_bounds,
        ["cis"],
        "inner",
    )
    return (
        salted_lookup_join(
            packs,
            candidates.filter(has_outlier(col("lowest"), col("highest"))),
            ["cis", "band"],
            "inner",
        )
        .filter(has_outlier(cents, cents))
        .select(
            "id_groupe",
            "cip13",
            "cis",
            from_cents(cents).alias("price"),
            (median / 100).alias("group_median"),
            col("n").alias("group_packs"),
        )
    )


def generic_entry_delay(catalogue: Catalogue) -> DataFrame:
    """Return each group's delay from originator to first generic, and its generic count within a year of that entry.

    Members are pre-aggregated by day, so each window partition is bounded by the number of distinct dates.
    """
    authorisation_dates = catalogue.products.select(
        "cis", slashed_date(col("date_amm")).alias("day")
    )
    daily_counts = (
        lookup_join(group_roles(catalogue), authorisation_dates, ["cis"], "inner")
        .groupBy("id_groupe", "originator", "day")
        .agg(count("*").alias("members"))
    )
    first_generic_date = expr("min(IF(originator, NULL, day))").over(
        Window.partitionBy("id_groupe")
    )
    return (
        daily_counts.withColumn("first_generic_date", first_generic_date)
        .groupBy("id_groupe", "first_generic_date")
        .agg(
            expr("min(IF(originator, day, NULL)) AS originator_date"),
            expr(
                "sum(IF(NOT originator AND datediff(day, first_generic_date) <= 365, members, 0)) AS followers"
            ),
        )
        .filter("originator_date IS NOT NULL")
        .selectExpr(
            "id_groupe",
            "originator_date",
            "first_generic_date",
            "datediff(first_generic_date, originator_date) AS delay_days",
            "followers AS first_year_generics",
        )
    )


def generic_families(catalogue: Catalogue) -> DataFrame:
    """Merge groups that share products into families (connected components), identified by their lowest group id.

    Each product's groups are linked to its primary group (`home`), the one with the lowest id, which needs at most
    one edge per membership. A product is counted only in its primary group, so it counts exactly once in its family.
    """
    members = catalogue.memberships.filter("id_groupe IS NOT NULL").select(
        "id_groupe", "cis"
    )
    primary_groups = materialise(
        members.filter("cis IS NOT NULL")
        .groupBy("cis")
        .agg(F.min("id_groupe").alias("home")),
        "homes",
    )
    secondary_groups = lookup_join(
        group_members(catalogue), primary_groups, ["cis"], "inner"
    ).filter("id_groupe != home")
    edges = secondary_groups.selectExpr("id_groupe AS a", "home AS b").distinct()
    components = connected_components(edges).toDF("id_groupe", "component")
    product_counts = (
        union_all(
            [
                members.selectExpr("id_groupe", "0 AS n"),
                primary_groups.selectExpr("home AS id_groupe", "1 AS n"),
            ]
        )
        .groupBy("id_groupe")
        .agg(F.sum("n").alias("products"))
    )
    groups = lookup_join(product_counts, components, ["id_groupe"]).withColumn(
        "component", coalesce("component", "id_groupe")
    )
    groups = materialise(groups, "families")
    families = groups.groupBy("component").agg(
        F.min("id_groupe").alias("family_id"),
        count("*").alias("family_groups"),
        F.sum("products").alias("family_products"),
    )
    return lookup_join(groups, families, ["component"]).select(
        "id_groupe", "family_id", "family_groups", "family_products"
    )
