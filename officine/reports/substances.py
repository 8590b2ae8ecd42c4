"""Active substance reports: supply concentration, co-occurrence and product equivalence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from officine.functions.fingerprints import set_fingerprint
from officine.functions.text import is_non_empty
from officine.operators.centrality import shared_basket_rank
from officine.operators.joins import lookup_join
from officine.operators.pairs import count_cooccurrences
from officine.reports.terms import (
    active_components,
    active_substances,
    is_marketed,
    filter_named_holders,
)
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import materialise


def substance_supply(catalogue: Catalogue) -> DataFrame:
    """Return the product count, holder count and supply concentration for each marketed active substance.

    `concentration` is the Herfindahl index, the sum of the holders' squared shares. It is 1 for a sole holder.
    """
    marketed_products = (
        filter_named_holders(catalogue.products)
        .filter(is_marketed())
        .select("cis", "titulaire")
    )
    return (
        lookup_join(active_substances(catalogue), marketed_products, ["cis"], "inner")
        .groupBy("code_substance", "titulaire")
        .agg(count("*").alias("n"))
        .groupBy("code_substance")
        .agg(
            expr("sum(n) AS nb_medicaments"),
            expr("count(*) AS nb_laboratoires"),
            expr("min(struct(-n, titulaire)).titulaire AS top_holder"),
            expr("max(n) / sum(n) AS top_share"),
            expr("sum(pow(n, 2)) / pow(sum(n), 2) AS concentration"),
        )
    )


def _build_baskets(catalogue: Catalogue) -> DataFrame:
    """Materialise product (`basket`) and active substance (`item`) pairs for market basket analysis."""
    return materialise(
        active_substances(catalogue).toDF("basket", "item"), "substances"
    )


def substance_pairs(catalogue: Catalogue) -> DataFrame:
    """Return pairs of active substances that co-occur in products. A `lift` of 1 indicates independence."""
    baskets = _build_baskets(catalogue)
    n_products = baskets.agg(count_distinct("basket")).scalar()
    item_counts = baskets.groupBy("item").count()
    pairs = count_cooccurrences(baskets).toDF("code_a", "code_b", "nb_both")
    pairs = lookup_join(pairs, item_counts.toDF("code_a", "nb_a"), ["code_a"])
    pairs = lookup_join(pairs, item_counts.toDF("code_b", "nb_b"), ["code_b"])
    return pairs.withColumn(
        "lift", expr("double(nb_both)") * n_products / expr("double(nb_a) * nb_b")
    )


def substance_centrality(
    catalogue: Catalogue, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the substance co-occurrence graph, with edges weighted by the number of shared products."""
    ranks = shared_basket_rank(_build_baskets(catalogue), iterations, damping)
    return ranks.toDF("code_substance", "nb_partners", "score")


def equivalent_products(catalogue: Catalogue) -> DataFrame:
    """Group products by form, active substances and doses, and count the marketed alternatives to each.

    Formulas are identified by their `set_fingerprint`, which avoids collecting their components into arrays.
    """
    components = (
        active_components(catalogue)
        .select("cis", "code_substance", "dosage")
        .distinct()
    )
    formulas = components.groupBy("cis").agg(
        set_fingerprint("code_substance", "dosage").alias("formula")
    )
    products = catalogue.products.select(
        "cis", "forme_pharma", is_marketed().cast("long").alias("marketed")
    )
    members = materialise(products.join(formulas, "cis"), "formulas")
    equivalence_classes = members.groupBy("forme_pharma", "formula").agg(
        F.min("cis").alias("class_id"),
        count("*").alias("class_size"),
        F.sum("marketed").alias("on_sale"),
    )
    return lookup_join(
        members, equivalence_classes, ["forme_pharma", "formula"], null_is_a_key=True
    ).selectExpr(
        "cis", "class_id", "class_size", "on_sale - marketed AS marketed_alternatives"
    )


def approx_frequent_substances(
    catalogue: Catalogue, min_share: float = 0.01
) -> DataFrame:
    """Find substances that appear in at least `min_share` of composition rows, using a frequent-items sketch.

    Runs in a single pass with no shuffle by substance. The count error is less than a tenth of that share. The
    threshold is lowered by the same margin to avoid false negatives, so substances just below it may be included.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must be between 0.0001 and 1, got {min_share}")
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    return (
        catalogue.compositions.filter(is_non_empty(col("code_substance")))
        .selectExpr(
            f"approx_top_k(code_substance, {top_k}, {max_tracked}) AS frequent",
            "count(*) AS n_total",
        )
        .selectExpr("inline(frequent) AS (code_substance, approx_rows)", "n_total")
        .filter(col("approx_rows") >= col("n_total") * (0.9 * min_share))
    )
