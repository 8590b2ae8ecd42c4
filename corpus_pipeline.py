"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the `documents` schema. Extra columns are ignored regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from officine.llm.bpe import encode_texts
from officine.llm.jaccard import JaccardJoin
from officine.llm.language import identify_languages, train_languages
from officine.llm.mixing import mix_sources, explode_copies
from officine.llm.queries import MIX_SHARE, SOURCE_WEIGHTS, read_corpus_table
from officine.llm.secret_scan import redact_secrets
from officine.llm.vocabulary import ENCODING_RANKS, MULTILINGUAL_RANKS, vocabulary_path
from officine.sources.scratch import ScratchTable

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose full text is confidently classified by a language identifier trained on the `lang` labels.

    Texts that are null, empty or contain no letters are dropped. Nulls in other columns are allowed, and duplicate
    rows are kept or dropped together. If no row has a language label, every text containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_languages(docs, vocabulary_path(MULTILINGUAL_RANKS))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs, model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Null ids sort last and duplicate rows are kept once. Texts that are null or have no words match no other text.
    """
    return JaccardJoin(
        docs.select(*DOCUMENT_COLUMNS), threshold=0.8, width=5
    ).one_per_group()


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder, and recompute `n_chars`.

    All rows are kept, including duplicates and nulls. Null text has a null `n_chars`.
    """
    redacted = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the input word count, split by source weight, with zero to two copies per document.

    Copies keep their id, and null is treated as a separate source. Texts with no words are kept once if their source
    has any words. Duplicate rows each get the same number of copies.
    """
    mixed = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS, MIX_SHARE, max_copies=2
    )
    return explode_copies(mixed).select(*DOCUMENT_COLUMNS)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each full text with its `token_ids`, and flag whether they decode back to the original.

    Returns one row per input row, including nulls and duplicates. Null and empty texts have no token ids.
    """
    encoded = encode_texts(
        docs.select(*DOCUMENT_COLUMNS), vocabulary_path(ENCODING_RANKS), round_trip=True
    )
    round_trips = "decoded = binary(coalesce(text, '')) AS round_trips"
    return encoded.selectExpr(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    table = ScratchTable(
        first_stage(spark, read_corpus_table(spark, sf_dir), sf_dir), "corpus"
    )
    for _, stage in remaining_stages:
        table.replace(stage(spark, table.rows, sf_dir))
    return table.rows
