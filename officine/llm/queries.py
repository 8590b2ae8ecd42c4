"""Queries that apply the corpus operators to the tables in a data directory. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2

from officine.llm.bpe import encode_texts
from officine.llm.columns import in_fold, word_count
from officine.llm.importance import resample
from officine.llm.jaccard import JaccardJoin
from officine.llm.language import identify_languages, train_languages
from officine.llm.mixing import mix_sources
from officine.llm.nearest import PivotIndex, quantise
from officine.llm.repeats import remove_repeats
from officine.llm.secret_scan import RULES, find_secrets
from officine.llm.toxicity import score_toxicity, train_toxicity
from officine.llm.vocabulary import ENCODING_RANKS, MULTILINGUAL_RANKS, vocabulary_path
from officine.operators.joins import broadcast_if_small, lookup_join
from officine.sources.scratch import materialise
from officine.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_labelled_texts(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return `doc_id`, `text` and the label of each labelled document. Conflicting labels resolve to the maximum."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", label_col)
        .dropna()
    )
    deduped_labels = broadcast_if_small(
        labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col)), labels.count()
    )
    return lookup_join(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        deduped_labels,
        ["doc_id"],
        "inner",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus size, with at most two copies each."""
    sizes = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mix_sources(
        materialise(sizes, "sizes"),
        SOURCE_WEIGHTS,
        MIX_SHARE,
        max_copies=2,
        size=col("size"),
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards documents labelled high quality, using the positive rate as the sample fraction."""
    docs = read_corpus_table(spark, data_dir)
    labelled = _read_labelled_texts(spark, data_dir, "quality")
    positive_rate = labelled.agg(expr("coalesce(avg(int(quality = 1)), 1)")).first()[0]
    return resample(
        docs, labelled.filter("quality = 1"), round(positive_rate * docs.count())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on an 80% split. The rest are marked `held_out`."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 5, 0)
    )
    model = train_languages(
        docs.filter("NOT held_out AND doc_id IS NOT NULL"),
        vocabulary_path(MULTILINGUAL_RANKS),
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and return per-document counts and a digest of what remains."""
    return remove_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), min_length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on a 75% split. The rest are marked `held_out`."""
    held_out = in_fold("doc_id", 4, 2)
    model = train_toxicity(
        _read_labelled_texts(spark, data_dir, "toxic").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = score_toxicity(read_corpus_table(spark, data_dir), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir),
        vocabulary_path(ENCODING_RANKS),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the `spans` of all secrets, encoded or not.

    Spans cover the full match, so an assignment's span runs from the credential name to the end of its value.
    """

    def format_spans(secrets_col: str) -> Column:
        return expr(
            f"array_join(transform({secrets_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    scanned = find_secrets(read_corpus_table(spark, data_dir), whole_matches=True)
    return scanned.selectExpr(
        "doc_id", "secrets", "filter(secrets, s -> size(s.encodings) = 0) AS plain"
    ).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind, *_ in RULES
        ),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), threshold=0.9, width=3
    ).groups()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, quantised in steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 1024).alias("vector")
    )
    return PivotIndex(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)
