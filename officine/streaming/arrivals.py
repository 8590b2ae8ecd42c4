"""Streaming ingestion of complete feed files.

A large delivery lands as many part files, and its first line determines how the rest are parsed, so a micro-batch
must never contain a partial delivery. The producer therefore writes a receipt to `<landing>/receipts` once a file
has landed. The stream uses these receipts as its source, and each micro-batch reads the files they reference.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from officine.jobs.intake import Intake
from officine.schemas import TABLE_SCHEMAS, Feed, get_feed
from officine.sources.feeds import Delivery, sort_by_fetch_time
from officine.sources.files import Files
from officine.sources.releases import ReleaseStore

RECEIPT_SCHEMA = (
    StructType(list(TABLE_SCHEMAS["deliveries"]))
    .add("path", "string")
    .add("encoding", "string")
)


def write_receipts(
    spark: SparkSession, landing_dir: str, deliveries: Iterable[Delivery]
) -> None:
    """Write a receipt for each fully landed delivery. This operation is idempotent.

    A delivery without an ID is identified by its file's path, size and modification time, regardless of fetch time.
    """
    fs = Files(spark)
    for delivery in sort_by_fetch_time(deliveries):
        feed = get_feed(delivery.feed)
        receipt = {name: getattr(delivery, name) for name in RECEIPT_SCHEMA.names}
        receipt["path"] = delivery.path and fs.absolute(delivery.path)
        if delivery.delivery_id is None and delivery.path and delivery.succeeded:
            filename = f"{feed.name}-{hashlib.sha256(fs.identity(delivery.path).encode()).hexdigest()}.json"
        else:
            filename = f"{delivery.fetched_at:%Y%m%dT%H%M%S%f}-{feed.name}-{delivery.delivery_id}.json"
        with suppress(FileExistsError):
            fs.create_text(
                f"{landing_dir}/receipts/{filename}",
                json.dumps(receipt, default=datetime.isoformat),
            )


def start_available_now(
    writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint, processes all available data and stops."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def process_arrivals(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    process_batch: Callable[[list[Delivery], int], None],
) -> None:
    """Call `process_batch` with the deliveries that have new receipts and the batch ID, then stop.

    All pending deliveries form one micro-batch, so the entire backlog can be sorted by fetch time. The same batch
    is replayed after a crash, so `process_batch` must be idempotent.
    """
    Files(spark).make_folder(f"{landing_dir}/receipts")

    def process_receipts(receipts: DataFrame, batch_id: int) -> None:
        process_batch(
            sort_by_fetch_time(Delivery(**row.asDict()) for row in receipts.collect()),
            batch_id,
        )

    stream = (
        spark.readStream.schema(RECEIPT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{landing_dir}/receipts")
    )
    start_available_now(
        stream.writeStream.foreachBatch(process_receipts), checkpoint_dir
    ).awaitTermination()


def process_feed_batches(
    spark: SparkSession,
    feed: Feed,
    landing_dir: str,
    output_dir: str,
    write_batch: Callable[[Intake, str], None],
    complete: bool = False,
) -> None:
    """Call `write_batch` with each batch of a feed's usable files and a new release directory, then publish it.

    Batch n becomes release n + 1 of `output_dir`, reserving release 0 for the initial state. A replayed batch is
    skipped if its release exists, so each file is applied exactly once. Set `complete` when each release is a full
    snapshot of the output, which allows cleanup to delete earlier releases.
    """
    releases = ReleaseStore(spark, output_dir)

    def process_batch(deliveries: list[Delivery], batch_id: int) -> None:
        if releases.last_number() > batch_id:
            return
        backlog = Intake(spark, feed, deliveries)
        if backlog.usable:
            with releases.publishing(batch_id + 1, complete) as release_dir:
                write_batch(backlog, release_dir)

    process_arrivals(spark, landing_dir, f"{output_dir}/checkpoint", process_batch)
