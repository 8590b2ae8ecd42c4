"""The two table load strategies: upsert by key and full snapshot replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, struct

from officine.functions.keys import null_key_salt
from officine.operators.joins import union_all
from officine.operators.numbering import number_in_scan_order


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, followed by any `aggregates` over all rows with that key.

    This is an aggregation, so each task reduces a skewed key to one row map-side, before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_last"), *aggregates
    )
    return latest.select(*keys, "_last.*", *latest.columns[len(keys) + 1 :])


def upsert_by_key(
    current: DataFrame, incoming: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Upsert into `current`: overwrite matching rows in full (including nulls), insert new keys and keep the rest.

    `incoming` has the table's columns plus `load_no` (from 1), `block` and `line_id`. It may hold a whole backlog,
    which is merged in a single shuffle: the last line of the latest load wins. Rows with a null key are never
    deduplicated. `aggregates` are computed over all rows per key, where the existing row has `load_no` 0.
    """
    combined = union_all(
        [
            current.withColumn("load_no", lit(0)),
            incoming.select(*current.columns, "load_no", "block", "line_id"),
        ]
    )
    combined = combined.withColumn("_keyless", null_key_salt(key))
    merged = get_latest_per_key(
        combined, [key, "_keyless"], ["load_no", "block", "line_id"], *aggregates
    )
    return merged.select(*current.columns, *merged.columns[len(combined.columns) :])


def upsert_history(
    current: DataFrame, incoming: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return every row version that upserting the loads in sequence would produce, along with its next version.

    `incoming` has `load_no` (from 1) and `line_id`. The result has the key, `load_no` and `value_cols`, plus a `next`
    struct with the next version's `load_no` and values, which is null for the latest version. There is at most one
    row per key and load.
    """
    combined = union_all([current.withColumn("load_no", lit(0)), incoming])
    combined = combined.select(
        key, null_key_salt(key).alias("_keyless"), "load_no", "line_id", *value_cols
    )
    successor = lead(struct("load_no", *value_cols)).over(
        Window.partitionBy(key, "_keyless").orderBy("load_no")
    )
    versions = get_latest_per_key(combined, [key, "_keyless", "load_no"], ["line_id"])
    return versions.select(key, "load_no", *value_cols, successor.alias("next"))


def get_max_id(df: DataFrame) -> int:
    """Return the maximum `id` in a table, or 0 if it is empty."""
    return df.agg(F.max("id")).first()[0] or 0


def assign_ids(records: DataFrame, start: int) -> DataFrame:
    """Assign consecutive ids to feed records in load and line order, starting at `start + 1`."""
    return number_in_scan_order(records, ["load_no", "block"], "id", start)


def replace_snapshot(
    current: DataFrame,
    incoming: DataFrame,
    skipped_ids: int = 0,
    max_id: int | None = None,
) -> DataFrame:
    """Return one feed file's records as the new snapshot, keeping duplicates and continuing from the table's max id.

    `skipped_ids` reserves ids for earlier snapshots in a backlog, which are superseded without being written.
    Pass `max_id` if it is already known, to avoid scanning the table.
    """
    start = get_max_id(current) if max_id is None else max_id
    return assign_ids(incoming, start + skipped_ids).select(*current.columns)
