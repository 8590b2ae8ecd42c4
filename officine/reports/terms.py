"""Business definitions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col

from officine.functions.text import is_non_empty
from officine.functions.values import is_price, price_cents, year_suffix
from officine.schemas import ACTIVE_SUBSTANCE, MARKETED, ORIGINATOR
from officine.sources.catalogue import Catalogue


def is_marketed() -> Column:
    return col("etat_commercialisation").eqNullSafe(MARKETED)


def is_reimbursed() -> Column:
    """Return whether a pack has a non-empty reimbursement rate, regardless of its value."""
    return is_non_empty(col("taux_remboursement"))


def filter_named_holders(products: DataFrame) -> DataFrame:
    """Return products whose holder is neither null nor empty."""
    return products.filter(is_non_empty(col("titulaire")))


def filter_authorised_since(products: DataFrame, min_year: int) -> DataFrame:
    """Return products authorised in or after `min_year`, with the authorisation year as a string in `annee`."""
    products_with_year = products.withColumn("annee", year_suffix(col("date_amm")))
    return products_with_year.filter(col("annee").try_cast("int") >= min_year)


def active_components(catalogue: Catalogue) -> DataFrame:
    """Return composition rows that link a product to an active substance, including duplicates."""
    return catalogue.compositions.filter(
        col("nature_composant") == ACTIVE_SUBSTANCE
    ).filter("cis IS NOT NULL AND code_substance IS NOT NULL")


def active_substances(catalogue: Catalogue) -> DataFrame:
    """Return distinct pairs of product (`cis`) and active substance (`code_substance`)."""
    return active_components(catalogue).select("cis", "code_substance").distinct()


def group_members(catalogue: Catalogue) -> DataFrame:
    """Return distinct pairs of generic group (`id_groupe`) and product (`cis`)."""
    valid_memberships = catalogue.memberships.filter(
        "id_groupe IS NOT NULL AND cis IS NOT NULL"
    )
    return valid_memberships.select("id_groupe", "cis").distinct()


def group_roles(catalogue: Catalogue) -> DataFrame:
    """Return group members with a non-null generic type.

    `originator` is true if any of the member's rows in the group has the originator type.
    """
    return (
        catalogue.memberships.filter(
            "id_groupe IS NOT NULL AND cis IS NOT NULL AND type_generique IS NOT NULL"
        )
        .groupBy("id_groupe", "cis")
        .agg(bool_or(col("type_generique") == ORIGINATOR).alias("originator"))
    )


def priced_packs(catalogue: Catalogue) -> DataFrame:
    """Return packs with a well-formed price before fees, adding the parsed price as `cents`."""
    raw_price = col("prix_sans_honoraires")
    return catalogue.packs.filter(is_price(raw_price)).withColumn(
        "cents", price_cents(raw_price)
    )
