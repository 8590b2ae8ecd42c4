"""Individual load steps, for debugging where a line is dropped or modified before anything is committed.

Each plan lands a feed's deliveries and returns the output of the corresponding load step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from officine.jobs.intake import Intake
from officine.operators import loading, parsing
from officine.operators.numbering import number_in_scan_order
from officine.plans.workspace import Workspace
from officine.schemas import ALERTS, COMPOSITIONS, GROUPS, PACKS, PRODUCTS, get_feed
from officine.sources.store import open_catalogue


def _prepare_intake(spark: SparkSession, data_dir: str, name: str) -> Intake:
    feed = get_feed(name)
    workspace = Workspace(spark, data_dir)
    return Intake(spark, feed, workspace.land(workspace.archive.attempts([feed])))


def read_feed(
    spark: SparkSession, data_dir: str, feed: str = PRODUCTS.name
) -> DataFrame:
    """Return each line of the usable files, decoded and split into fields, with its line number and file width."""
    lines = number_in_scan_order(
        _prepare_intake(spark, data_dir, feed).lines(),
        ["block"],
        "line_no",
        per=["load_no"],
    )
    return lines.select("delivery_id", "file_width", "line_no", "fields")


def drop_bad_lines(
    spark: SparkSession, data_dir: str, feed: str = GROUPS.name
) -> DataFrame:
    """Drop blank lines and lines with more fields than their file's first line, preserving line numbers."""
    return parsing.drop_bad_lines(read_feed(spark, data_dir, feed), col("file_width"))


def conform_columns(
    spark: SparkSession, data_dir: str, feed: str = PACKS.name
) -> DataFrame:
    """Return the valid lines as records that conform to the feed's schema."""
    backlog = _prepare_intake(spark, data_dir, feed)
    return backlog.records().select("delivery_id", *backlog.feed.layout)


def stamp_load(
    spark: SparkSession, data_dir: str, feed: str = GROUPS.name
) -> DataFrame:
    """Return the records with their fetch timestamp in `updated_at`."""
    backlog = _prepare_intake(spark, data_dir, feed)
    return backlog.records().select(*backlog.feed.layout, "updated_at")


def assign_ids(
    spark: SparkSession, data_dir: str, feed: str = ALERTS.name, start: int = 0
) -> DataFrame:
    """Return the records with sequential ids that continue across files."""
    backlog = _prepare_intake(spark, data_dir, feed)
    return loading.assign_ids(backlog.records(), start).select(
        "id", "delivery_id", *backlog.feed.layout
    )


def upsert_by_key(
    spark: SparkSession, data_dir: str, feed: str = PRODUCTS.name
) -> DataFrame:
    """Return a keyed table after the upsert. `added_by` is the load that inserted the key, or 0 for an existing key."""
    key = get_feed(feed).key
    if not key:
        raise ValueError(f"{feed} has no key")
    current = open_catalogue(spark, data_dir)[feed]
    records = _prepare_intake(spark, data_dir, feed).records()
    return loading.upsert_by_key(
        current, records, key, F.min("load_no").alias("added_by")
    )


def replace_snapshot(
    spark: SparkSession, data_dir: str, feed: str = COMPOSITIONS.name
) -> DataFrame:
    """Return a snapshot table replaced by its latest usable file, or unchanged if there is none."""
    snapshot_feed = get_feed(feed)
    workspace = Workspace(spark, data_dir)
    if snapshot_feed.key:
        raise ValueError(f"{feed} is not a snapshot")
    current = open_catalogue(spark, data_dir)[feed]
    backlog = Intake(
        spark,
        snapshot_feed,
        workspace.land(workspace.archive.last_usable([snapshot_feed])),
    )
    return (
        loading.replace_snapshot(current, backlog.records())
        if backlog.usable
        else current
    )


def log_load(spark: SparkSession, data_dir: str, feed: str = ALERTS.name) -> DataFrame:
    """Load the usable files into a scratch store and return the full load log."""
    workspace = Workspace(spark, data_dir)
    return workspace.load(workspace.archive.usable([get_feed(feed)])).catalogue().log
