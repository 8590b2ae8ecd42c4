"""The archive of fetched feed files, stored as a delivery metadata table and a raw lines table."""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    startswith,
    when,
)

from officine.functions.evaluation import evaluate_once
from officine.functions.lines import field_count
from officine.operators.joins import broadcast_if_small, union_all
from officine.operators.parsing import conform_columns, drop_bad_lines, split_lines
from officine.schemas import FEEDS, Feed
from officine.sources.feeds import Delivery, group_by_feed, sort_by_fetch_time
from officine.sources.files import Files
from officine.sources.tables import create_literal_table, read_table

_HEAD_LINES = 100
_HEADS_PER_SCAN = 32
_DELIVERY_METADATA_SCHEMA = "delivery_id long, feed string, fetched_at timestamp_ntz, file_width int, load_no int"


class Archive:
    """Archived deliveries, which can be queried in place or written to a landing folder for loading.

    Delivery metadata has one row per fetched file, regardless of file size. Like a file listing, it is cached on
    the driver, so every scan of the lines table can prune the deliveries that a job does not need.
    """

    def __init__(self, deliveries: DataFrame, lines: DataFrame):
        self.spark = lines.sparkSession
        self.deliveries = deliveries
        self.lines = lines
        self._starts: dict[int, int | None] = {}
        self._landings: dict[str, set[int]] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Archive:
        """The archive kept as `deliveries.parquet` and `feed_lines.parquet` in `data_dir`."""
        return cls(
            read_table(spark, data_dir, "deliveries"),
            read_table(spark, data_dir, "feed_lines"),
        )

    @cached_property
    def listing(self) -> list[Delivery]:
        """All deliveries in fetch order, including failed deliveries and those for unknown feeds."""
        rows = self.deliveries.select(
            "delivery_id", "feed", "fetched_at", "http_status"
        ).collect()
        return sort_by_fetch_time(Delivery(*row) for row in rows)

    def attempts(self, feeds: Iterable[Feed] = FEEDS.values()) -> list[Delivery]:
        """Return all deliveries for the given feeds in fetch order, including unusable ones."""
        feed_names = {feed.name for feed in feeds}
        return [delivery for delivery in self.listing if delivery.feed in feed_names]

    def usable(self, feeds: Iterable[Feed] = FEEDS.values()) -> list[Delivery]:
        """Return the feeds' successful deliveries that contain a record, in fetch order and with `file_width` set."""
        return self._keep_usable(self.attempts(feeds))

    def first_usable(self, feeds: Iterable[Feed] = FEEDS.values()) -> list[Delivery]:
        """Return the earliest usable delivery for each feed, without reading later ones."""
        return self._one_usable_per_feed(feeds, end=0)

    def last_usable(self, feeds: Iterable[Feed] = FEEDS.values()) -> list[Delivery]:
        """Return the latest usable delivery for each feed, without reading earlier ones."""
        return self._one_usable_per_feed(feeds, end=-1)

    def _one_usable_per_feed(self, feeds: Iterable[Feed], end: int) -> list[Delivery]:
        pending_by_feed = group_by_feed(
            delivery for delivery in self.attempts(feeds) if delivery.succeeded
        )
        selected = []
        while candidates := [
            pending.pop(end) for pending in pending_by_feed.values() if pending
        ]:
            for delivery in self._keep_usable(candidates):
                selected.append(delivery)
                del pending_by_feed[delivery.feed]
        return sort_by_fetch_time(selected)

    def _keep_usable(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        widths = self._widths(
            [delivery for delivery in deliveries if delivery.succeeded]
        )
        return [
            replace(delivery, file_width=widths[delivery.delivery_id])
            for delivery in deliveries
            if delivery.delivery_id in widths
        ]

    def _first_line_ids(self, deliveries: Sequence[Delivery]) -> dict[int, int]:
        """Return the minimum `line_id` of each non-empty delivery, without reading `line_bytes`."""
        uncached = [
            delivery
            for delivery in deliveries
            if delivery.delivery_id not in self._starts
        ]
        if uncached:
            min_ids = dict(
                self._lines_of(uncached).groupBy("delivery_id").min("line_id").collect()
            )
            self._starts.update(
                {
                    delivery.delivery_id: min_ids.get(delivery.delivery_id)
                    for delivery in uncached
                }
            )
        start_ids = {
            delivery.delivery_id: self._starts[delivery.delivery_id]
            for delivery in deliveries
        }
        return {key: start for key, start in start_ids.items() if start is not None}

    def _widths(self, deliveries: Sequence[Delivery]) -> dict[int, int]:
        """Return the field count of the first non-blank line of each delivery that has one.

        The first few lines are usually enough. Fall back to a full scan of a delivery only if they are all blank.
        """
        start_ids = self._first_line_ids(deliveries)
        if not start_ids:
            return {}
        # Simple comparisons allow predicate pushdown, so the Parquet reader skips pages outside these ranges.
        filters = [
            f"(delivery_id = {key} AND line_id < {start + _HEAD_LINES})"
            for key, start in start_ids.items()
        ]
        predicates = (
            " OR ".join(filters[i : i + _HEADS_PER_SCAN])
            for i in range(0, len(filters), _HEADS_PER_SCAN)
        )
        widths = _get_first_line_widths(union_all(map(self.lines.where, predicates)))
        unresolved_ids = start_ids.keys() - widths.keys()
        unresolved = [
            delivery
            for delivery in deliveries
            if delivery.delivery_id in unresolved_ids
        ]
        return (
            {**widths, **_get_first_line_widths(self._lines_of(unresolved))}
            if unresolved
            else widths
        )

    def _lines_of(self, deliveries: Iterable[Delivery]) -> DataFrame:
        return self.lines.filter(
            col("delivery_id").isin([delivery.delivery_id for delivery in deliveries])
        )

    def described_lines(self, usable_deliveries: Sequence[Delivery]) -> DataFrame:
        """Return all lines of the deliveries, enriched with `feed`, `fetched_at`, `file_width` and `load_no`.

        `load_no` is the 1-based sequence number of a delivery within its feed, in fetch order.
        """
        rows = [
            (
                delivery.delivery_id,
                delivery.feed,
                delivery.fetched_at,
                delivery.file_width,
                load_no,
            )
            for feed_deliveries in group_by_feed(usable_deliveries).values()
            for load_no, delivery in enumerate(feed_deliveries, 1)
        ]
        metadata_df = broadcast_if_small(
            create_literal_table(self.spark, rows, _DELIVERY_METADATA_SCHEMA), len(rows)
        )
        return self._lines_of(usable_deliveries).join(metadata_df, "delivery_id")

    def kept_lines(self, usable_deliveries: Sequence[Delivery]) -> DataFrame:
        """Split the enriched lines into `fields` and drop those that a load would reject."""
        return drop_bad_lines(
            split_lines(self.described_lines(usable_deliveries)), col("file_width")
        )

    def records(self, feed: Feed, usable_deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the valid lines of one feed, with a column for each field in its layout."""
        feed_deliveries = [
            delivery for delivery in usable_deliveries if delivery.feed == feed.name
        ]
        return conform_columns(self.kept_lines(feed_deliveries), feed.layout)

    def land(self, deliveries: Sequence[Delivery], landing_dir: str) -> list[Delivery]:
        """Write deliveries in their original tab-separated format and return them with `path` set.

        Each delivery becomes a folder of numbered part files, so large ones can be processed in parallel. Failed
        or empty deliveries get no path.
        """
        fs = Files(self.spark)
        folder = fs.new_folder(f"{landing_dir}/files", "landed")
        successful = [delivery for delivery in deliveries if delivery.succeeded]
        content = _escape_byte_order_marks(self._first_line_ids(successful).values())
        (
            self._lines_of(successful)
            .repartitionByRange("delivery_id", "line_id")
            .sortWithinPartitions("delivery_id", "line_id")
            .withColumn("place", monotonically_increasing_id())
            .select("delivery_id", content.cast("string").alias("value"))
            .write.partitionBy("delivery_id")
            .option("maxRecordsPerFile", 0)
            .text(folder, lineSep="\n")
        )
        paths = {
            int(name.partition("=")[2]): fs.absolute(f"{folder}/{name}")
            for name in fs.names(folder)
        }
        self._landings[folder] = set(paths)
        return [
            replace(delivery, path=paths.get(delivery.delivery_id))
            for delivery in deliveries
        ]

    def landings_within(self, delivery_ids: set[int]) -> list[str]:
        """Return the folders written by `land` that still exist and contain only deliveries in `delivery_ids`."""
        fs = Files(self.spark)
        return [
            folder
            for folder, ids in self._landings.items()
            if ids <= delivery_ids and fs.exists(folder)
        ]


def _get_first_line_widths(lines_df: DataFrame) -> dict[int, int]:
    counts_df = lines_df.withColumn(
        "fields", evaluate_once(field_count(col("line_bytes")))
    ).filter("fields > 0")
    return dict(
        counts_df.groupBy("delivery_id").agg(min_by("fields", "line_id")).collect()
    )


def _escape_byte_order_marks(first_line_ids: Iterable[int]) -> Column:
    """Return `line_bytes` with any BOM at the start of a part file doubled, because readers strip the first one."""
    bom = lit(codecs.BOM_UTF8)
    line = col("line_bytes")
    is_partition_start = col("place") == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    is_file_start = is_partition_start | col("line_id").isin(list(first_line_ids))
    return when(startswith(line, bom) & is_file_start, concat(bom, line)).otherwise(
        line
    )
