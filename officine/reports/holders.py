"""Authorisation holder reports: portfolio size, share of generics and authorisation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from officine.functions.values import rounded_ratio
from officine.operators.joins import broadcast_if_small, lookup_join, union_all
from officine.operators.limits import validate_limit, top_n_rows
from officine.reports.terms import (
    active_substances,
    filter_authorised_since,
    group_members,
    is_marketed,
    is_reimbursed,
    filter_named_holders,
)
from officine.sources.catalogue import Catalogue

# Maximum values of `top` for the generic ranking and the yearly history.
MAX_RANKED_HOLDERS = 100
MAX_CHARTED_HOLDERS = 30
# Ratios are not meaningful for holders with fewer products than this.
MIN_PORTFOLIO_SIZE = 3

# Category labels for `holder_generic_split`.
WITH_GENERICS = "Développe des génériques"
WITHOUT_GENERICS = "Pas de génériques"


def _flag_generics(products: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Flag products that belong to any generic group, including originators. Products with a null code are dropped.

    Both sides have one row per code, so the join has no fan-out or key skew.
    """
    generic_codes = (
        catalogue.memberships.select("cis").distinct().withColumn("generic", lit(True))
    )
    return (
        products.filter("cis IS NOT NULL")
        .join(generic_codes, "cis", "left")
        .fillna({"generic": False})
    )


def holder_generic_ratio(catalogue: Catalogue, top: int | None = 30) -> DataFrame:
    """Return the largest holders with the percentage of their products in a generic group.

    Holders with fewer than `MIN_PORTFOLIO_SIZE` products are excluded.
    """
    validate_limit("top", top, MAX_RANKED_HOLDERS)
    total = col("total_medicaments")
    generic = col("avec_generique")
    ratios = (
        _flag_generics(filter_named_holders(catalogue.products), catalogue)
        .groupBy(col("titulaire").alias("laboratoire"))
        .agg(
            count("*").alias("total_medicaments"),
            count_if("generic").alias("avec_generique"),
        )
        .filter(total >= MIN_PORTFOLIO_SIZE)
        .withColumns(
            {
                "sans_generique": total - generic,
                "ratio_generique_pct": rounded_ratio(generic * 100, total, 1),
            }
        )
    )
    return top_n_rows(ratios, top, total.desc(), "laboratoire")


def holder_generic_split(catalogue: Catalogue) -> DataFrame:
    """Count holders and products inside and outside generic groups. A holder with both kinds counts in both rows."""
    holder_products = catalogue.products.filter("titulaire IS NOT NULL").select(
        "cis", "titulaire"
    )
    return (
        union_all(
            [
                _flag_generics(holder_products, catalogue),
                holder_products.filter("cis IS NULL"),
            ]
        )
        .groupBy(
            when(col("generic"), WITH_GENERICS)
            .otherwise(WITHOUT_GENERICS)
            .alias("categorie")
        )
        .agg(
            count_distinct("titulaire").alias("nb_laboratoires"),
            count("cis").alias("nb_medicaments"),
        )
        .orderBy("categorie")
    )


def holder_sizes(catalogue: Catalogue) -> DataFrame:
    """Return the product count (`nb`) for each holder name."""
    return (
        filter_named_holders(catalogue.products)
        .groupBy("titulaire")
        .agg(count("*").alias("nb"))
    )


def top_holders(catalogue: Catalogue, top: int | None = 10) -> DataFrame:
    """Return the holders with the most products across all years."""
    validate_limit("top", top, MAX_CHARTED_HOLDERS)
    return top_n_rows(holder_sizes(catalogue), top, desc("nb"), "titulaire")


def _count_yearly_authorisations(products: DataFrame, min_year: int) -> DataFrame:
    authorised_products = filter_authorised_since(
        filter_named_holders(products), min_year
    )
    return authorised_products.groupBy("titulaire", "annee").agg(
        count("*").alias("nb_amm")
    )


def top_holder_history(
    catalogue: Catalogue, top: int | None = 10, min_year: int = 1995
) -> DataFrame:
    """Count yearly authorisations for the `top_holders`. Years with no authorisations are omitted."""
    top_holder_names = broadcast_if_small(
        top_holders(catalogue, top).select("titulaire"), top
    )
    products = catalogue.products.join(top_holder_names, "titulaire", "left_semi")
    return _count_yearly_authorisations(products, min_year).orderBy(
        "annee", "titulaire"
    )


def holder_yearly_ranking(catalogue: Catalogue, min_year: int = 1995) -> DataFrame:
    """Return each holder's yearly authorisation count, its rank and share within the year, and its running total.

    Holders with equal counts share a rank, so only the distinct counts per year are ranked. This keeps each ranking
    partition below sqrt(2 * products in the year) rows, regardless of the number of holders.
    """
    counts = _count_yearly_authorisations(catalogue.products, min_year)
    year_window = Window.partitionBy("annee")
    rankings = (
        counts.groupBy("annee", "nb_amm")
        .agg(count("*").alias("tied"))
        .select(
            "annee",
            "nb_amm",
            (
                F.sum("tied").over(year_window.orderBy(desc("nb_amm")))
                - col("tied")
                + 1
            ).alias("year_rank"),
            (col("nb_amm") / expr("sum(nb_amm * tied)").over(year_window)).alias(
                "year_share"
            ),
        )
    )
    running_total = F.sum("nb_amm").over(
        Window.partitionBy("titulaire").orderBy("annee")
    )
    return lookup_join(
        counts, rankings, ["annee", "nb_amm"], null_is_a_key=True
    ).withColumn("running_total", running_total)


def holder_scorecard(catalogue: Catalogue) -> DataFrame:
    """Count products, packs, active substances, generic groups and alerts per holder.

    The child tables are aggregated per product and unioned rather than joined, so fan-out cannot inflate the counts.
    """
    products = filter_named_holders(catalogue.products)
    facts = union_all(
        [
            catalogue.packs.groupBy("cis").agg(
                count("*").alias("packs"), count_if(is_reimbursed()).alias("reimbursed")
            ),
            catalogue.alerts.groupBy("cis").agg(count("*").alias("alerts")),
            active_substances(catalogue),
            group_members(catalogue),
        ]
    )
    product_facts = products.select(
        "titulaire",
        lit(1).alias("products"),
        is_marketed().cast("int").alias("marketed"),
    )
    count_columns = ("products", "marketed", "packs", "reimbursed", "alerts")
    counts_by_code = (
        union_all(
            [
                lookup_join(
                    facts, products.select("cis", "titulaire"), ["cis"], "inner"
                ),
                product_facts,
            ]
        )
        .groupBy("titulaire", "code_substance", "id_groupe")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
    )
    return counts_by_code.groupBy("titulaire").agg(
        F.sum("products").alias("nb_medicaments"),
        F.sum("marketed").alias("commercialises"),
        F.sum("packs").alias("nb_presentations"),
        F.sum("reimbursed").alias("nb_rembourses"),
        count("code_substance").alias("nb_substances"),
        count("id_groupe").alias("nb_groupes"),
        F.sum("alerts").alias("nb_alertes"),
    )
