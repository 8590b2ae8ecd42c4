"""Predict the benefit grade from the text of an assessment."""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from officine.functions.text import is_non_empty, words
from officine.models.learning import classify, is_held_out
from officine.sources.catalogue import Catalogue

# The benefit grades, from lowest to highest.
GRADES = ("Insuffisant", "Faible", "Modéré", "Important", "Majeur")


def classify_benefit_opinions(catalogue: Catalogue, buckets: int = 2**16) -> DataFrame:
    """Return each benefit opinion's actual grade and the grade predicted from its unigrams and bigrams.

    The train/test split is by dossier to avoid leakage, since a dossier repeats the same text for several products.
    """
    grade = col("valeur_smr")
    opinions = catalogue.benefit.filter(is_non_empty(col("libelle_smr"))).select(
        "id",
        is_held_out(col("code_dossier_has")).alias("held_out"),
        when(grade.isin(*GRADES), grade).alias("actual_grade"),
        words(col("libelle_smr")).alias("words"),
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(opinions)
    examples = with_bigrams.withColumn("tokens", concat("words", "pairs"))
    return classify(examples, "actual_grade", "predicted_grade", buckets).drop(
        "words", "pairs", "tokens"
    )
