"""Marketing authorisations by year, form, procedure and route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    split,
    transform,
    trim,
)

from officine.functions.values import year_suffix
from officine.operators.limits import validate_limit, top_n_rows
from officine.reports.terms import filter_authorised_since, is_marketed
from officine.sources.catalogue import Catalogue


def authorisations_by_year(catalogue: Catalogue, min_year: int = 1990) -> DataFrame:
    """Count products per authorisation year, regardless of status. Years with no products are omitted."""
    products = filter_authorised_since(catalogue.products, min_year)
    return products.groupBy("annee").agg(count("*").alias("nb_amm")).orderBy("annee")


def authorisations_by_form(catalogue: Catalogue, top: int | None = 20) -> DataFrame:
    """Return the most common pharmaceutical forms with their product counts."""
    validate_limit("top", top)
    form_counts = (
        catalogue.products.filter("forme_pharma IS NOT NULL")
        .groupBy("forme_pharma")
        .agg(count("*").alias("nb"))
    )
    return top_n_rows(form_counts, top, desc("nb"), "forme_pharma")


def authorisations_by_type(catalogue: Catalogue) -> DataFrame:
    """Count products per procedure and status, largest first. Null statuses are kept; null procedures are excluded."""
    return (
        catalogue.products.filter("type_amm IS NOT NULL")
        .groupBy("type_amm", "statut_amm")
        .agg(count("*").alias("nb"))
        .orderBy(desc("nb"), "type_amm", "statut_amm")
    )


def authorisation_totals(catalogue: Catalogue) -> DataFrame:
    """Count products and holders over a cube of year, procedure and form.

    `grouping_level` is a bitmask of the rolled-up dimensions (year = 4, procedure = 2, form = 1) that distinguishes
    subtotals from null values. Products are pre-aggregated per holder before the cube expands each row eightfold.
    """
    dimensions = ("annee", "type_amm", "forme_pharma")
    per_holder = (
        catalogue.products.withColumn("annee", year_suffix(col("date_amm")))
        .groupBy(*dimensions, "titulaire")
        .count()
    )
    totals = per_holder.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        F.sum("count").alias("nb"),
        count_distinct("titulaire").alias("nb_laboratoires"),
    )
    return totals.select("grouping_level", *dimensions, "nb", "nb_laboratoires")


def administration_routes(catalogue: Catalogue) -> DataFrame:
    """Count products, marketed products and holders per route. A product counts once for each route it lists."""
    route_list_counts = catalogue.products.groupBy("voies_admin", "titulaire").agg(
        count("*").alias("products"), count_if(is_marketed()).alias("marketed")
    )
    routes = array_distinct(
        transform(split("voies_admin", ";"), lambda route: trim(route))
    )
    return (
        route_list_counts.withColumn("route", explode(routes))
        .filter(col("route") != "")
        .groupBy("route")
        .agg(
            F.sum("products").alias("nb_medicaments"),
            F.sum("marketed").alias("commercialises"),
            count_distinct("titulaire").alias("nb_laboratoires"),
        )
    )
