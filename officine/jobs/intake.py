"""Read a feed's landed files as records and reject unusable deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from officine.operators.joins import union_all
from officine.operators.parsing import (
    conform_columns,
    drop_bad_lines,
    add_load_timestamp,
)
from officine.schemas import Feed
from officine.session import pin_file_splits
from officine.sources.feeds import Delivery, file_width, sort_by_fetch_time, read_feed
from officine.sources.files import Files

NO_RECORDS = "file has no records"


class Intake:
    """A feed's landed deliveries in fetch order, validated by inspecting the start of each file.

    `usable` lists successful deliveries with at least one record. `refused` maps the rest to their rejection reasons.
    """

    def __init__(self, spark: SparkSession, feed: Feed, deliveries: Sequence[Delivery]):
        self.spark = spark
        self._reader = pin_file_splits(spark)
        self.feed = feed
        self.usable: list[Delivery] = []
        self.refused: dict[Delivery, str] = {}
        fs = Files(spark)
        for delivery in sort_by_fetch_time(
            delivery for delivery in deliveries if delivery.feed == feed.name
        ):
            if not delivery.succeeded:
                self.refused[delivery] = (
                    f"fetch failed: status {delivery.http_status or 'unknown'}"
                )
            elif delivery.path and not fs.exists(delivery.path):
                self.refused[delivery] = f"file not found: {delivery.path}"
            elif width := delivery.path and (
                delivery.file_width or file_width(spark, delivery.path)
            ):
                self.usable.append(replace(delivery, file_width=width))
            else:
                self.refused[delivery] = NO_RECORDS

    def lines(self, deliveries: Sequence[Delivery] | None = None) -> DataFrame:
        """Read the given deliveries (default: all usable ones) and split each line into `fields`.

        Each row includes its file's `delivery_id`, `file_width` and `updated_at`. Line order is defined by `load_no`
        (the 1-based delivery index), `block` and `line_id`.
        """
        selected_deliveries = self.usable if deliveries is None else deliveries
        empty_delivery = Delivery(
            None, self.feed.name, datetime(1970, 1, 1), file_width=0
        )
        scans = (
            self._read(delivery, load_no)
            for load_no, delivery in enumerate(
                selected_deliveries or [empty_delivery], 1
            )
        )
        # A union runs in the session of its first DataFrame, so start with one from the caller's session.
        return union_all([self.spark.range(0).limit(0).select(), *scans])

    def records(self, deliveries: Sequence[Delivery] | None = None) -> DataFrame:
        """Return the valid rows from `lines`, with `fields` expanded into the feed's layout columns."""
        return conform_columns(
            drop_bad_lines(self.lines(deliveries), col("file_width")), self.feed.layout
        )

    def _read(self, delivery: Delivery, load_no: int) -> DataFrame:
        lineage_cols = {
            "delivery_id": lit(delivery.delivery_id).cast("long"),
            "file_width": lit(delivery.file_width),
            "load_no": lit(load_no),
        }
        lines_df = read_feed(self._reader, delivery.path, delivery.encoding)
        return add_load_timestamp(lines_df, delivery.fetched_at).withColumns(
            lineage_cols
        )
