"""Feed file readers and delivery metadata."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from officine.operators.parsing import drop_blank_lines, split_lines
from officine.schemas import ENCODING, FEEDS, get_feed

MIN_HTTP_ERROR_STATUS = 400


@dataclass(frozen=True)
class Delivery:
    """A single attempt to fetch a complete feed file.

    `fetched_at` is a naive UTC timestamp. `path` is the file's landing path, if any. `file_width` is the
    field count of its first non-blank line, if known.
    """

    delivery_id: int | None
    feed: str
    fetched_at: datetime
    http_status: int | None = 200
    path: str | None = None
    encoding: str = ENCODING
    file_width: int | None = None

    @property
    def succeeded(self) -> bool:
        return self.http_status is not None and self.http_status < MIN_HTTP_ERROR_STATUS


def sort_by_fetch_time(deliveries: Iterable[Delivery]) -> list[Delivery]:
    """Sort deliveries by ascending fetch time, breaking ties by id. This may differ from arrival order."""
    return sorted(
        deliveries,
        key=lambda delivery: (delivery.fetched_at, delivery.delivery_id or 0),
    )


def group_by_feed(deliveries: Iterable[Delivery]) -> dict[str, list[Delivery]]:
    """Group deliveries by feed, oldest first. Feeds are in load order, omitting unknown feeds and empty groups."""
    sorted_deliveries = sort_by_fetch_time(deliveries)
    by_feed = {
        name: [delivery for delivery in sorted_deliveries if delivery.feed == name]
        for name in FEEDS
    }
    return {
        name: feed_deliveries
        for name, feed_deliveries in by_feed.items()
        if feed_deliveries
    }


def list_folder_deliveries(
    feed_dir: str, fetched_at: datetime | None = None, encoding: str = ENCODING
) -> list[Delivery]:
    """Return one delivery per feed for a folder of downloaded files. `fetched_at` defaults to the current time."""
    timestamp = fetched_at or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return [
        Delivery(
            None,
            feed.name,
            timestamp,
            path=f"{feed_dir}/{feed.file_name}",
            encoding=encoding,
        )
        for feed in FEEDS.values()
    ]


def override_paths(
    deliveries: Iterable[Delivery], paths: Mapping[str, str] | None
) -> list[Delivery]:
    """Override the landing path for the feeds named in `paths` and mark their deliveries as successful."""
    paths = {get_feed(name).name: path for name, path in (paths or {}).items()}
    return [
        (
            replace(
                delivery, path=paths[delivery.feed], http_status=200, file_width=None
            )
            if delivery.feed in paths
            else delivery
        )
        for delivery in deliveries
    ]


def _read_raw_lines(spark: SparkSession, path: str | None) -> DataFrame:
    """Read text lines from `path`, escaping glob characters so that Spark treats it as a literal path."""
    return spark.read.text(
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path) if path else [], lineSep="\n"
    )


def read_feed(
    spark: SparkSession, path: str | None, encoding: str = ENCODING
) -> DataFrame:
    """Read a feed file and split each line into `fields`, adding `block` and `line_id` to preserve line order.

    `path` is a file or a folder of numbered part files such as `part-9` and `part-10`. If it is `None`, the result
    is empty. Large files are read in parallel. LF is the only line separator, and quotes are treated as literals.
    """
    lines_df = _read_raw_lines(spark, path).selectExpr(
        "CAST(value AS BINARY) AS line_bytes",
        """struct(
            octet_length(_metadata.file_name) AS name_length,
            _metadata.file_name AS name,
            _metadata.file_block_start AS start
        ) AS block""",
        "monotonically_increasing_id() AS line_id",
    )
    return split_lines(lines_df, encoding)


def file_width(spark: SparkSession, path: str) -> int | None:
    """Return the field count of a feed file's first non-blank line, or `None` if there is no such line.

    The start of the first part file is usually enough. Fall back to a full scan only if it is not.
    """
    part_files = _read_raw_lines(spark, path).inputFiles()
    if not part_files:
        return None
    first_part = unquote(min(part_files, key=lambda part: (len(part), part)))
    head = (
        drop_blank_lines(read_feed(spark, first_part))
        .selectExpr("block.start", "size(fields) AS width")
        .first()
    )
    if head and head.start == 0:
        return head.width
    return (
        drop_blank_lines(read_feed(spark, path))
        .selectExpr("min_by(size(fields), (block, line_id))")
        .first()[0]
    )
