"""Join and union helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from officine.functions.keys import random_row_salt
from officine.sources.scratch import materialise

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if `max_rows`, an upper bound on the row count, is known and small. Assumes narrow rows."""
    return (
        broadcast(df) if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS else df
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_is_a_key: bool = False,
) -> DataFrame:
    """Join `facts` to `lookup` on `keys`, where `facts` may be heavily skewed towards one key or null.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides come directly from
    a shuffle and no downstream step relies on the join's partitioning. A plain join next to an aggregation on the
    same key violates these conditions. A null-safe comparison has its own partitioning and so satisfies them, unless
    it is immediately followed by another lookup on the same keys.
    """
    if not null_is_a_key:
        keys_not_null = reduce(
            lambda left, right: left & right, (col(key).isNotNull() for key in keys)
        )
        lookup = lookup.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            facts = facts.filter(keys_not_null)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted `lookup_join`, for scanned facts whose exact duplicates must be kept rather than pre-aggregated.

    AQE detects skew by size in bytes, and duplicate rows compress to almost nothing, so skewed keys are detected by
    row count here. Their facts are salted across several tasks, and the matching `lookup` rows are replicated per
    salt. Pass `counts` if the `count` of facts per key is already known.
    """
    skewed_keys = _skewed_keys_from_counts(
        facts.groupBy(*keys).count() if counts is None else counts, keys, ROWS_PER_TASK
    )
    if skewed_keys is None:
        return lookup_join(facts, lookup, keys, how)
    salted_facts = assign_salt(
        facts.withColumn("draw", random_row_salt()), skewed_keys, keys
    )
    return lookup_join(
        salted_facts,
        replicate_per_salt(lookup, skewed_keys, keys),
        [*keys, "part"],
        how,
    ).drop("part")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows, or `None` if there are none.

    `parts` is the number of salt buckets needed to bring each key down to that size.
    """
    return _skewed_keys_from_counts(df.groupBy(*keys).count(), keys, max_rows)


def _skewed_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    skewed_counts = counts.filter(col("count") > max_rows)
    skewed_keys = materialise(
        skewed_counts.selectExpr(*keys, f"int(ceil(count / {max_rows})) AS parts"),
        "oversized",
    )
    n_keys = skewed_keys.count()
    return broadcast_if_small(skewed_keys, n_keys) if n_keys else None


def add_salt_count(
    df: DataFrame, skewed_keys: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add `parts`, the number of salt buckets for each row's key: 1 unless `find_skewed_keys` reported the key."""
    if skewed_keys is None:
        return df.withColumn("parts", lit(1))
    return lookup_join(df, skewed_keys, keys, null_is_a_key=True).fillna({"parts": 1})


def assign_salt(
    df: DataFrame, skewed_keys: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Assign each row a salt (`part`): its `draw` modulo the number of salt buckets for its key."""
    return (
        add_salt_count(df, skewed_keys, keys)
        .withColumn("part", expr("int(pmod(draw, parts))"))
        .drop("draw", "parts")
    )


def replicate_per_salt(
    df: DataFrame, skewed_keys: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value (`part`) of its key."""
    return (
        add_salt_count(df, skewed_keys, keys)
        .withColumn("part", expr("explode(sequence(0, parts - 1))"))
        .drop("parts")
    )
