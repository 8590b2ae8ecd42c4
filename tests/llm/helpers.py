"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb

from officine.sources.tables import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row _result key_a key_b content size rate copies target draw ticket source_size copy_no start removed kept score
    lang_pred label member pivots set_id n_shingles fingerprint secrets token_ids decoded log_weight id square pivot
""".split()


def make_corpus(spark, texts, ids=None):
    return create_literal_table(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def generate_text(seed, n_words):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sql_rows(data_dir, table_name, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(sql).fetchall()
