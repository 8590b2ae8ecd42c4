"""Tests for the chained corpus pipeline stages on edge-case rows. The credential is fake."""

import base64
from collections import Counter

import pytest

import corpus_pipeline
from officine.llm.bpe import decode_ids
from officine.llm.vocabulary import ENCODING_RANKS, vocabulary_path
from officine.sources.tables import create_literal_table, write_table
from tests.helpers import rows
from tests.llm.helpers import DOCUMENTS_SCHEMA, generate_text, with_clashing_columns

ENCODED_SECRET = base64.b64encode(b"password=made-up-value").decode()
ROWS = [
    (1, None, "en", "a", None),
    (2, "", "en", "a", 0),
    (3, "123 !!!", "en", "a", 7),
    (5, generate_text(1, 200) + " more", "en", "a", None),
    (4, generate_text(1, 200), "en", "a", None),
    (6, generate_text(2, 50), None, None, None),
    (6, generate_text(2, 50), None, None, None),
    (7, f"{generate_text(3, 50)} {ENCODED_SECRET}", "en", "a", 1),
    (None, generate_text(4, 40_000), "en", "b", None),
]


def test_stages_filter_deduplicate_redact_mix_and_encode(spark, tmp_path):
    results = [create_literal_table(spark, ROWS, DOCUMENTS_SCHEMA)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_table(
                stage(spark, with_clashing_columns(results[-1]), "unused"),
                str(tmp_path / name),
            )
        )
    docs_df, known_language_df, deduplicated_df, redacted_df, mixed_df, encoded_df = (
        results
    )
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])

    def count_ids(df):
        return Counter(doc_id for (doc_id,) in rows(df.select("doc_id")))

    assert count_ids(known_language_df) == Counter([4, 5, 6, 6, 7, None])
    assert (
        count_ids(deduplicated_df) == count_ids(redacted_df) == Counter([4, 6, 7, None])
    )
    redacted_text = f"{generate_text(3, 50)} [SECRET]"
    assert rows(redacted_df.filter("doc_id = 7").select("text", "n_chars")) == [
        (redacted_text, len(redacted_text))
    ]
    assert (
        count_ids(mixed_df)
        == count_ids(encoded_df.filter("round_trips"))
        == {4: 2, 6: 2, 7: 2, None: 1}
    )
    decoded_df = decode_ids(
        encoded_df.filter("doc_id = 7"), vocabulary_path(ENCODING_RANKS)
    )
    assert rows(decoded_df.select("decoded")) == [(redacted_text.encode(),)] * 2


@pytest.mark.parametrize(
    ("name", "texts"),
    [
        ("language_id", ["word", "word"]),
        ("near_duplicates", [None, "", "word"]),
        ("secrets", [None, "", "word", "word"]),
        ("mixing", [None, "", "word", "word", "word", "word"]),
        ("encoding", [0, 0, 1, 1]),
    ],
)
def test_each_stage_handles_nulls_in_every_column(spark, name, texts):
    docs_df = create_literal_table(
        spark,
        [(None, text, None, None, None) for text in (None, "", "word", "word")],
        DOCUMENTS_SCHEMA,
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert Counter(
        row["n_tokens" if name == "encoding" else "text"] for row in result_df.collect()
    ) == Counter(texts)


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_literal_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(result_df) == [] and "token_ids" in result_df.columns
