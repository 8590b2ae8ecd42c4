"""Find all string pairs at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, left, length, right, xxhash64


def find_one_edit_pairs(words: DataFrame, column: str) -> DataFrame:
    """Return the pairs of strings that differ by one character insertion, deletion or substitution.

    `words` must have one row per string and is read several times. Every column is returned twice: with suffix `_a`
    for the string that sorts first and `_b` for the other.

    A string of n characters gets 2n + 1 join keys: the prefix and suffix around each character and around each
    insertion point. Two strings share a key if and only if they are one edit apart, so the join produces only
    matching pairs, and the number of strings per key is at most the alphabet size plus one. Only hashes are
    shuffled; the resulting candidate pairs are verified against the original strings.
    """
    keys = _build_edit_keys(words.selectExpr(f"{column} AS word"))
    pairs = (
        keys.toDF("id_one", "key", "place")
        .join(keys.toDF("id_other", "key", "place").hint("merge"), ["key", "place"])
        .filter("id_one != id_other")
        .groupBy("id_one", "id_other")
        .agg(F.min("place").alias("place"))
    )

    def build_join_side(id_column: str, suffix: str) -> DataFrame:
        renamed = (col(name).alias(name + suffix) for name in words.columns)
        return words.select(xxhash64(column).alias(id_column), *renamed)

    word_a = col(f"{column}_a")
    word_b = col(f"{column}_b")
    prefix_len = col("place")
    suffix_len = greatest(length(word_a), length(word_b)) - prefix_len - 1
    return (
        pairs.join(build_join_side("id_one", "_a"), "id_one")
        .join(build_join_side("id_other", "_b"), "id_other")
        .filter((word_a < word_b) & (F.abs(length(word_a) - length(word_b)) <= 1))
        .filter(
            (left(word_a, prefix_len) == left(word_b, prefix_len))
            & (right(word_a, suffix_len) == right(word_b, suffix_len))
        )
        .drop(*pairs.columns)
    )


def _build_edit_keys(words: DataFrame) -> DataFrame:
    """Return each word's `id` with a `key` and `place` per insertion point (`skip` = 0) and character (`skip` = 1).

    Hashing the whole word for each key would be quadratic in its length. Instead, the word is split into about
    sqrt(n) chunks, and the text around each chunk is hashed once for all the keys in that chunk.
    """
    return (
        words.selectExpr("word", "xxhash64(word) AS id", "explode(array(0, 1)) AS skip")
        .selectExpr(
            "*",
            "length(word) - skip AS kept",
            "int(sqrt(length(word) - skip)) + 16 AS size",
        )
        .filter("kept >= 0")
        .selectExpr("*", "explode(sequence(0, kept, size)) AS start")
        .selectExpr(
            "id",
            "skip",
            "start",
            "xxhash64(left(word, start), substr(word, start + size + skip + 1)) AS around",
            "substr(word, start + 1, size + skip) AS piece",
            "least(size - 1, kept - start) AS last_cut",
        )
        .selectExpr("*", "explode(sequence(0, last_cut)) AS cut")
        .selectExpr(
            "id",
            "xxhash64(around, left(piece, cut), substr(piece, cut + skip + 1)) AS key",
            "start + cut AS place",
        )
    )
