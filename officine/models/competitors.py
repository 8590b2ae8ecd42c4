"""Find holders with similar portfolios of active substances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from officine.operators.joins import lookup_join
from officine.operators.similarity import find_most_similar_sets
from officine.reports.terms import active_substances, filter_named_holders
from officine.sources.catalogue import Catalogue


def holder_substances(catalogue: Catalogue) -> DataFrame:
    """Return the distinct pairs of holder (`titulaire`) and active substance (`code_substance`) in its products."""
    holders = filter_named_holders(catalogue.products).select("cis", "titulaire")
    substances = lookup_join(active_substances(catalogue), holders, ["cis"], "inner")
    return substances.select("titulaire", "code_substance").distinct()


def closest_competitors(
    catalogue: Catalogue, top_k: int = 5, min_substances: int = 5
) -> DataFrame:
    """Return each holder's `top_k` most similar competitors, among holders with at least `min_substances` substances.

    `similarity` is the Jaccard similarity of the two substance sets. It is exact for every returned pair, but
    candidate selection is approximate; see `find_most_similar_sets`.
    """
    matches = find_most_similar_sets(
        holder_substances(catalogue).toDF("owner", "item"), top_k, min_substances
    )
    return matches.toDF("titulaire", "competitor", "place", "n_shared", "similarity")
