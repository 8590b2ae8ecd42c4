"""Pack price and reimbursement reports. Rates are grouped as raw strings, so `65%` and `65 %` are distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from officine.functions.text import is_non_empty
from officine.functions.values import (
    from_cents,
    lenient_amount,
    price,
    price_cents,
    rate_pct,
    rounded_ratio,
    slashed_date,
)
from officine.reports.terms import is_reimbursed, priced_packs
from officine.sources.catalogue import Catalogue


def reimbursement_breakdown(catalogue: Catalogue) -> DataFrame:
    """Count packs and distinct products per reimbursement rate, sorted by descending pack count."""
    return (
        catalogue.packs.filter(is_reimbursed())
        .groupBy("taux_remboursement")
        .agg(
            count("*").alias("nb_presentations"),
            count_distinct("cis").alias("nb_medicaments"),
        )
        .orderBy(desc("nb_presentations"), "taux_remboursement")
    )


def price_stats(catalogue: Catalogue) -> DataFrame:
    """Return the mean, min and max price before fees per rate, to two decimals, sorted by descending pack count.

    Prices are parsed leniently: text without a leading number becomes 0, and `1,234,56` becomes 1.234.
    `price_audit` lists the affected packs. Sums use decimal arithmetic, so they do not depend on partitioning.
    """
    raw_price = col("prix_sans_honoraires")
    return (
        catalogue.packs.filter(
            is_non_empty(raw_price) & col("taux_remboursement").isNotNull()
        )
        .select("taux_remboursement", lenient_amount(raw_price).alias("amount"))
        .groupBy("taux_remboursement")
        .agg(
            count("*").alias("nb"),
            rounded_ratio(F.sum("amount"), count("*"), 2).alias("prix_moyen"),
            F.round(F.min("amount"), 2).cast("double").alias("prix_min"),
            F.round(F.max("amount"), 2).cast("double").alias("prix_max"),
        )
        .orderBy(desc("nb"), "taux_remboursement")
    )


def approx_price_quantiles(
    catalogue: Catalogue,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of the well-formed prices per rate using a mergeable sketch.

    Each result is an observed price, with a relative rank error of at most `1 / accuracy` within its rate.
    """
    quantiles = percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        priced_packs(catalogue)
        .filter("taux_remboursement IS NOT NULL")
        .groupBy("taux_remboursement")
        .agg(count("*").alias("nb"), quantiles.alias("quantiles"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .select(
            "taux_remboursement",
            "percentile",
            "nb",
            from_cents(get("quantiles", "place")).alias("price"),
        )
    )


def typed_packs(catalogue: Catalogue) -> DataFrame:
    """Parse each pack's prices, rate and date into typed columns. Unparseable values become null."""
    return catalogue.packs.select(
        "cip13",
        "cis",
        price(col("prix_sans_honoraires")).alias("price"),
        price(col("prix_avec_honoraires")).alias("price_with_fee"),
        price(col("prix_honoraires")).alias("fee"),
        rate_pct(col("taux_remboursement")).alias("rate_pct"),
        slashed_date(col("date_declaration_commercialisation")).alias("declared_on"),
    )


def price_audit(catalogue: Catalogue) -> DataFrame:
    """Validate the three price columns and return one row per pack and failed check.

    `unreadable`: a price is non-empty but malformed. `thousands`: the price has a comma as a thousands separator,
    which `price_stats` parses incorrectly. `fee_mismatch`: price and fee do not add up to the price with fee.
    """
    price_columns = {
        "base": "prix_sans_honoraires",
        "fee": "prix_honoraires",
        "total": "prix_avec_honoraires",
    }
    checks = {
        "unreadable": " OR ".join(
            f"({raw_col} != '' AND {cents_col} IS NULL)"
            for cents_col, raw_col in price_columns.items()
        ),
        "thousands": "base IS NOT NULL AND prix_sans_honoraires LIKE '%,%,%'",
        "fee_mismatch": "base + fee != total",
    }
    failed_checks = array(
        *(when(expr(condition), problem) for problem, condition in checks.items())
    )
    return (
        catalogue.packs.withColumns(
            {
                cents_col: price_cents(col(raw_col))
                for cents_col, raw_col in price_columns.items()
            }
        )
        .select(
            "cip13", explode(failed_checks).alias("problem"), *price_columns.values()
        )
        .filter("problem IS NOT NULL")
    )
