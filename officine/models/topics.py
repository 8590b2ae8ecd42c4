"""Extract topics from assessment opinions using co-word analysis.

Opinions are only a sentence or two long, too short for a model that estimates a topic mixture per document. Counts
are pooled across the corpus instead: a topic is a set of collocations that co-occur more often than by chance.
Collocations, co-occurrence edges and topics are all kept in DataFrames, so there is no limit on their number.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    row_number,
    split,
)

from officine.functions.evaluation import evaluate_once
from officine.functions.fingerprints import row_fingerprint
from officine.functions.text import is_non_empty, phrases
from officine.operators.graph import cluster_by_lift
from officine.operators.joins import lookup_join, union_all
from officine.operators.numbering import number_rows
from officine.schemas import ADDED_BENEFIT, BENEFIT
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import materialise

TERMS_PER_TOPIC = 5
# Co-occurrence window size, measured in collocations. This spans a few sentences.
CONTEXT = 12


def assessment_topics(catalogue: Catalogue, min_lift: float = 2.0) -> DataFrame:
    """Tag every benefit and added-benefit opinion with its topics, one row per opinion and topic.

    `weight` is the topic's share of the opinion's collocations, weighted by inverse document frequency (IDF). Topics
    are numbered by descending total weight, and `topic_terms` lists a topic's most frequent collocations. An opinion
    with no topics gets one row with a null topic. A lower `min_lift` gives fewer, broader topics. Texts are
    deduplicated first, so a dossier that covers many products does not become a topic of its own.
    """
    opinions = union_all(
        catalogue[feed.name].selectExpr(
            f"'{feed.name}' AS table_name", "id", "cis", f"libelle_{feed.name} AS text"
        )
        for feed in (BENEFIT, ADDED_BENEFIT)
    ).filter(is_non_empty(col("text")))
    text_key = row_fingerprint("text").alias("text_key")
    distinct_phrases = array_distinct(phrases(col("text"))).alias("phrases")
    texts = materialise(
        opinions.select("text").distinct().select(text_key, distinct_phrases), "phrases"
    )
    occurrences = texts.select(
        "text_key", posexplode("phrases").alias("place", "phrase")
    )
    collocations = materialise(
        _find_collocations(occurrences, texts.count()), "expressions"
    )

    edges = _build_cooccurrence_edges(
        lookup_join(occurrences, collocations, ["phrase"], "inner")
    )
    clustered_phrases = collocations.join(
        cluster_by_lift(edges, min_lift).toDF("phrase", "theme"), "phrase"
    )
    tags = (
        lookup_join(
            occurrences,
            _assign_topic_ids(materialise(clustered_phrases, "members")),
            ["phrase"],
            "inner",
        )
        .groupBy("text_key", "topic_id", "topic_terms")
        .agg(F.sum("rarity").alias("weight"))
        .withColumn(
            "weight",
            col("weight") / F.sum("weight").over(Window.partitionBy("text_key")),
        )
    )
    return lookup_join(
        opinions.select("table_name", "id", "cis", text_key), tags, ["text_key"]
    ).drop("text_key")


def _find_collocations(occurrences: DataFrame, n_texts: int) -> DataFrame:
    """Return the collocations with their document frequency (`uses`) and IDF (`rarity`).

    A collocation contains no stop words and appears in more than one text. It must also account for over a third of
    the occurrences of one of its words, which excludes words that are adjacent only by chance.
    """
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("french"))), " "
    )
    phrase_words = (
        occurrences.groupBy("phrase")
        .agg(count("*").alias("uses"))
        .filter("uses > 1")
        .withColumn("words", evaluate_once(split("phrase", " ")))
        .filter(~arrays_overlap("words", stop_words))
        .select("phrase", "uses", posexplode("words").alias("side", "word"))
    )
    word_counts = phrase_words.groupBy("side", "word").agg(
        F.sum("uses").alias("word_uses")
    )
    collocations = lookup_join(
        phrase_words, word_counts, ["side", "word"], "inner"
    ).filter("3 * uses > word_uses")
    # Scale to integer thousandths so that sums do not depend on row order.
    idf = ceil(1000 * log((n_texts + 1) / col("uses")))
    return collocations.select("phrase", "uses", idf.alias("rarity")).distinct()


def _build_cooccurrence_edges(occurrences: DataFrame) -> DataFrame:
    """Return one edge (`a`, `b`) per co-occurrence. Overlapping collocations form one longer phrase and are skipped."""
    return (
        occurrences.groupBy("text_key")
        .agg(expr("sort_array(collect_list(struct(place, phrase))).phrase AS in_order"))
        .select("in_order", posexplode("in_order").alias("place", "a"))
        .select("a", explode(F.slice("in_order", col("place") + 2, CONTEXT)).alias("b"))
        .filter("substring_index(a, ' ', -1) != substring_index(b, ' ', 1)")
    )


def _assign_topic_ids(clustered_phrases: DataFrame) -> DataFrame:
    """Add `topic_id` and `topic_terms` to each collocation, dropping topics with only one collocation."""
    frequency_window = Window.partitionBy("theme").orderBy(desc("uses"), "phrase")
    top_terms = (
        clustered_phrases.withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= TERMS_PER_TOPIC)
        .groupBy("theme")
        .agg(
            expr("sort_array(collect_list(struct(rank, phrase))).phrase AS topic_terms")
        )
        .filter("size(topic_terms) > 1")
    )
    topics = (
        clustered_phrases.groupBy("theme")
        .agg(expr("-sum(uses * rarity) AS lightness"))
        .join(top_terms, "theme")
    )
    numbered = number_rows(
        materialise(topics, "themes"), ["lightness", "theme"], "topic_id"
    )
    phrase_topics = lookup_join(clustered_phrases, numbered, ["theme"], "inner")
    return phrase_topics.select(
        "phrase", "rarity", col("topic_id").cast("int"), "topic_terms"
    )
