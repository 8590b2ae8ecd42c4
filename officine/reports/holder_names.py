"""Reports on spelling variants and typos in holder names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from officine.functions.evaluation import evaluate_once
from officine.functions.text import name_key
from officine.operators.joins import lookup_join
from officine.operators.typos import find_one_edit_pairs
from officine.reports.holders import holder_sizes
from officine.sources.catalogue import Catalogue


def holder_name_variants(catalogue: Catalogue) -> DataFrame:
    """Map names that differ only in case, accents, whitespace or punctuation to their most frequent spelling."""
    spellings = (
        holder_sizes(catalogue)
        .select(
            "titulaire",
            evaluate_once(name_key(col("titulaire"))).alias("name_key"),
            "nb",
        )
        .filter(col("name_key") != "")
    )
    canonical_names = spellings.groupBy("name_key").agg(
        expr("min(struct(-nb, titulaire)).titulaire AS canonical"),
        F.sum("nb").alias("nb_total"),
    )
    return lookup_join(spellings, canonical_names, ["name_key"])


def holder_name_typos(catalogue: Catalogue) -> DataFrame:
    """Return all pairs of holder names at Levenshtein distance 1, with their product counts."""
    pairs = find_one_edit_pairs(
        holder_sizes(catalogue).withColumnRenamed("titulaire", "name"), "name"
    )
    return pairs.select("name_a", "name_b", "nb_a", "nb_b")
