"""Streaming alert timeline. Alerts have no date, so each is emitted when it first appears in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from officine.jobs.intake import Intake
from officine.operators.joins import union_all
from officine.schemas import ALERTS
from officine.sources.releases import ReleaseStore
from officine.streaming.arrivals import process_feed_batches

TIMELINE_SCHEMA = "cis string, type_info string, lien_html string, delivery_id long, first_seen timestamp_ntz"


def track_new_alerts(
    stored_alerts: DataFrame, landing_dir: str, output_dir: str
) -> None:
    """Append alerts from newly landed files to `output_dir`, skipping those already stored or emitted."""
    spark = stored_alerts.sparkSession

    def write_batch(backlog: Intake, release_dir: str) -> None:
        known_alerts = union_all(
            [stored_alerts, read_alert_timeline(spark, output_dir)]
        )
        find_new_alerts(known_alerts, backlog.records()).write.parquet(release_dir)

    process_feed_batches(spark, ALERTS, landing_dir, output_dir, write_batch)


def read_alert_timeline(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all alerts emitted so far, each with the delivery in which it was first seen."""
    return ReleaseStore(spark, output_dir).read_all(TIMELINE_SCHEMA)


def find_new_alerts(known_alerts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the first delivery of each alert in `records`, excluding known alerts and all-null rows.

    Known alerts are tagged as load 0, so a single aggregation both deduplicates the records and excludes known alerts.
    """
    occurrences = union_all(
        [known_alerts.selectExpr(*ALERTS.layout, "0 AS load_no"), records]
    )
    return (
        occurrences.dropna(how="all", subset=list(ALERTS.layout))
        .groupBy(*ALERTS.layout)
        .agg(
            F.min("load_no").alias("first_load"),
            min_by("delivery_id", "load_no").alias("delivery_id"),
            min_by("updated_at", "load_no").alias("first_seen"),
        )
        .filter("first_load > 0")
        .drop("first_load")
    )
