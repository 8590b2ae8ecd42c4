"""Plans that run the streaming jobs on archived data.

Archived deliveries are replayed in `waves` batches. After each batch lands, the job starts, processes the
available data and stops, as it would on a monthly schedule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from officine.plans.workspace import Workspace
from officine.schemas import ALERTS, OK, PACKS, PRODUCTS
from officine.sources.feeds import Delivery
from officine.sources.store import log_entries_to_df, open_catalogue
from officine.streaming import (
    alert_timeline,
    feed_volume,
    holder_counts,
    pack_prices,
    refresh,
)
from officine.streaming.arrivals import write_receipts

ARRIVAL_BATCHES = 2


def _land_in_batches(
    workspace: Workspace, deliveries: Sequence[Delivery], waves: int
) -> Iterator[None]:
    """Land the deliveries in order in `waves` evenly sized batches, writing receipts and yielding after each."""
    for batch_index in range(waves):
        batch = deliveries[
            batch_index
            * len(deliveries)
            // waves : (batch_index + 1)
            * len(deliveries)
            // waves
        ]
        write_receipts(workspace.spark, workspace.landing_dir, workspace.land(batch))
        yield


def refresh_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = ARRIVAL_BATCHES,
) -> DataFrame:
    """Stream all deliveries in fetch order and return the successful loads with the resulting table statistics."""
    workspace = Workspace(spark, data_dir, output_dir)
    for _ in _land_in_batches(workspace, workspace.archive.attempts(), waves):
        refresh.refresh_stream(workspace.open_store(), workspace.landing_dir)
    loads = log_entries_to_df(spark, workspace.open_store().entries).filter(
        col("status") == OK
    )
    return loads.select(
        "delivery_id",
        "table_name",
        "executed_at",
        "rows_inserted",
        "table_rows",
        "max_id",
    )


def stream_late_pack_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = ARRIVAL_BATCHES,
) -> DataFrame:
    """Stream pack files in arrival order and return current prices. Late files never overwrite newer data."""
    workspace = Workspace(spark, data_dir, output_dir)
    table_path = f"{workspace.root}/pack_prices"
    deliveries_by_arrival = sorted(
        workspace.archive.attempts([PACKS]), key=lambda delivery: delivery.delivery_id
    )
    for _ in _land_in_batches(workspace, deliveries_by_arrival, waves):
        pack_prices.track_pack_prices(spark, workspace.landing_dir, table_path)
    return pack_prices.read_pack_prices(spark, table_path)


def stream_alert_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = ARRIVAL_BATCHES,
) -> DataFrame:
    """Return deduplicated new safety alerts, each with the fetch in which it first appeared."""
    workspace = Workspace(spark, data_dir, output_dir)
    table_path = f"{workspace.root}/alert_timeline"
    stored_alerts = open_catalogue(spark, data_dir).alerts
    for _ in _land_in_batches(workspace, workspace.archive.attempts([ALERTS]), waves):
        alert_timeline.track_new_alerts(
            stored_alerts, workspace.landing_dir, table_path
        )
    return alert_timeline.read_alert_timeline(spark, table_path)


def stream_holder_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = ARRIVAL_BATCHES,
) -> DataFrame:
    """Return product counts per holder, updated as product files arrive."""
    workspace = Workspace(spark, data_dir, output_dir)
    table_path = f"{workspace.root}/holder_counts"
    stored_products = open_catalogue(spark, data_dir).products
    for _ in _land_in_batches(workspace, workspace.archive.attempts([PRODUCTS]), waves):
        holder_counts.track_holder_counts(
            stored_products, workspace.landing_dir, table_path
        )
    return holder_counts.read_holder_counts(spark, table_path)


def stream_feed_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = ARRIVAL_BATCHES,
) -> DataFrame:
    """Count files, lines and bytes per feed and month from a stream of lines.

    Lines are assigned to batches by a hash of `line_id`, so each file is spread across the batches.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table_path = f"{workspace.root}/feed_volume"
    deliveries = workspace.archive.deliveries
    lines = workspace.archive.lines
    hash_bucket = pmod(xxhash64("line_id"), lit(waves))
    for batch_index in range(waves):
        lines.filter(hash_bucket == batch_index).write.parquet(
            f"{workspace.landing_dir}/wave-{batch_index}"
        )
        feed_volume.track_feed_volume(
            deliveries, f"{workspace.landing_dir}/wave-*", table_path
        )
    return feed_volume.read_feed_volume(spark, table_path)
