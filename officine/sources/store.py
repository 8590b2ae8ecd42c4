"""A versioned store of catalogue tables that can be refreshed while they are being read.

    <root>/store.json                      metadata about the store's initial state
    <root>/<table>.parquet                 the seed table, unless it is stored in another folder
    <root>/<table>/version-<unique>/       the Parquet output of one load, or the store's initial copy
    <root>/scrape_log/<first id>.json      the log entries of one load

A load writes a new folder and then appends log entries that point to it. Readers resolve tables through the log,
so a table version and its log entry become visible atomically, and orphaned files from failed loads are never read.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructType

from officine.operators.loading import get_max_id
from officine.schemas import CATALOGUE_SCHEMAS, FEEDS, LOG, LOG_SCHEMA, OK, Feed
from officine.session import run_concurrently
from officine.sources.catalogue import Catalogue
from officine.sources.files import Files
from officine.sources.tables import (
    create_literal_table,
    read_json,
    read_table,
    table_path,
)

# Bloom filters let a point lookup by product skip most of a table, regardless of row order.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#cis": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

LOG_ENTRY_SCHEMA = (
    StructType(list(LOG_SCHEMA))
    .add("delivery_id", LongType())
    .add("table_rows", LongType())
    .add("max_id", LongType())
    .add("location", StringType())
)


@dataclass(frozen=True, kw_only=True)
class LogEntry:
    """A load log row, extended with its delivery id and the resulting table's row count, max id and location."""

    id: int | None = None
    table_name: str
    rows_inserted: int | None = None
    status: str
    message: str | None = None
    executed_at: datetime
    delivery_id: int | None = None
    table_rows: int | None = None
    max_id: int | None = None
    location: str | None = None


class ConcurrentLoadError(RuntimeError):
    """Raised when another writer has committed to the store since this writer opened it."""


class Store:
    """A snapshot of the store at the time it was opened, plus any commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = Files(spark)
        self._log_dir = f"{root}/{LOG}"
        metadata = json.loads(self._files.read_text(_marker_path(root)))
        self._seed_dir = metadata["seed_dir"] or root
        self._last_seed_id = metadata["last_log_id"]
        self._copies: dict[str, str] = metadata.get("copies", {})
        log_rows = self._own_log().collect() if self._files.names(self._log_dir) else []
        self.entries = sorted(
            (LogEntry(**row.asDict()) for row in log_rows), key=lambda entry: entry.id
        )

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, seed_dir: str | None = None
    ) -> Store:
        """Open the store at `root`, creating it if it does not exist.

        A new store is seeded from the tables in `seed_dir`, which defaults to `root`. Seed tables are read in
        place and never modified. When seeding from `root`, missing tables are created empty with their schemas.
        """
        fs = Files(spark)
        if not fs.exists(_marker_path(root)):
            if seed_dir is None:
                _create_missing_tables(spark, root)
            elif fs.exists(_marker_path(seed_dir)):
                raise ValueError(f"{seed_dir} is itself a store; load into it directly")
            metadata = {
                "seed_dir": seed_dir and fs.absolute(seed_dir),
                "last_log_id": get_max_id(read_table(spark, seed_dir or root, LOG)),
            }
            fs.make_folder(f"{root}/{LOG}")
            fs.create_text(_marker_path(root), json.dumps(metadata))
        return cls(spark, root)

    @classmethod
    def copy_of(cls, source: Catalogue, root: str) -> Store:
        """Create a store by copying a catalogue and its log. Later loads supersede the copy like any other version."""
        spark, fs = source.spark, Files(source.spark)
        if fs.exists(_marker_path(root)):
            raise ValueError(f"{root} is already a store")
        source.log.write.parquet(table_path(root, LOG))
        locations = run_concurrently(
            spark,
            lambda feed: _write_version(fs, root, feed, source[feed.name]),
            FEEDS.values(),
        )
        metadata = {
            "seed_dir": None,
            "last_log_id": get_max_id(source.log),
            "copies": dict(zip(FEEDS, locations)),
        }
        fs.make_folder(f"{root}/{LOG}")
        fs.create_text(_marker_path(root), json.dumps(metadata))
        return cls(spark, root)

    @property
    def last_log_id(self) -> int:
        return self.entries[-1].id if self.entries else self._last_seed_id

    def logged_max_id(self, feed: Feed) -> int | None:
        """Return the max id logged by a snapshot table's latest successful load, or `None` if there is none."""
        successful_loads = [
            entry
            for entry in self.entries
            if entry.table_name == feed.name and entry.status == OK
        ]
        return successful_loads[-1].max_id if successful_loads else None

    def catalogue(self) -> Catalogue:
        """Return a snapshot of the current tables and log that is unaffected by later loads."""
        locations = self._locations()
        last_id = self.last_log_id

        def load_table(name: str) -> DataFrame:
            if name in locations:
                return self.spark.read.schema(CATALOGUE_SCHEMAS[name]).parquet(
                    f"{self.root}/{locations[name]}"
                )
            seed_df = read_table(self.spark, self._seed_dir, name)
            if name == LOG:
                return seed_df.unionByName(
                    self._own_log()
                    .filter(col("id") <= last_id)
                    .select(*seed_df.columns)
                )
            return seed_df

        return Catalogue(self.spark, load_table)

    def on_disk(self) -> Catalogue:
        """Read the seven tables from all files under the root, including superseded and uncommitted versions."""

        def load_table(name: str) -> DataFrame:
            folders = filter(
                self._files.exists, (f"{self.root}/{name}", table_path(self.root, name))
            )
            return self.spark.read.schema(FEEDS[name].schema).parquet(
                *folders, recursiveFileLookup=True
            )

        return Catalogue(self.spark, load_table)

    def write(self, feed: Feed, df: DataFrame) -> str:
        """Write a new table version and return its location. It is not visible to readers until committed."""
        return _write_version(self._files, self.root, feed, df)

    def commit(self, entries: Sequence[LogEntry]) -> list[LogEntry]:
        """Atomically append entries to the log, making the table versions they reference current.

        Commits use optimistic concurrency control: the log file is named after the next available id, so if two
        writers start from the same state, only the first succeeds.
        """
        new_entries = [
            replace(entry, id=log_id)
            for log_id, entry in enumerate(entries, self.last_log_id + 1)
        ]
        if new_entries:
            json_lines = "".join(
                json.dumps(asdict(entry), default=datetime.isoformat) + "\n"
                for entry in new_entries
            )
            try:
                self._files.create_text(
                    f"{self._log_dir}/{new_entries[0].id:012d}.json", json_lines
                )
            except FileExistsError as error:
                raise ConcurrentLoadError(
                    f"another load has been committed to {self.root}"
                ) from error
            self.entries += new_entries
        return new_entries

    def unused_versions(self) -> list[str]:
        """Return the version folders that are not current: superseded, orphaned or still being written."""
        current = set(self._locations().values())
        versions = (
            f"{name}/{version}"
            for name in FEEDS
            for version in self._files.names(f"{self.root}/{name}")
        )
        return [
            f"{self.root}/{version}" for version in versions if version not in current
        ]

    def superseded_versions(self, num_retained: int = 1) -> list[str]:
        """Return the folders safe to delete: superseded versions, except the latest `num_retained` per table.

        Only committed versions are considered, so in-progress writes are never included. The latest superseded
        versions are retained for readers that opened the store before the last load.
        """
        if num_retained < 0:
            raise ValueError(f"keep must not be negative, got {num_retained}")
        versions = dict.fromkeys(self._versions())
        histories = (
            [location for table, location in versions if table == name]
            for name in FEEDS
        )
        expired = (
            f"{self.root}/{location}"
            for history in histories
            for location in history[: -1 - num_retained]
        )
        return [folder for folder in expired if self._files.exists(folder)]

    def _versions(self) -> list[tuple[str, str]]:
        """Return the table name and location of every committed version, oldest first."""
        loaded_versions = (
            (entry.table_name, entry.location)
            for entry in self.entries
            if entry.status == OK
        )
        return [*self._copies.items(), *loaded_versions]

    def _locations(self) -> dict[str, str]:
        return dict(self._versions())

    def _own_log(self) -> DataFrame:
        return read_json(self.spark, self._log_dir, LOG_ENTRY_SCHEMA)


def open_catalogue(spark: SparkSession, path: str) -> Catalogue:
    """Open the current catalogue at `path`, which is either a store or a folder of `<table>.parquet` tables."""
    return (
        Store(spark, path).catalogue()
        if Files(spark).exists(_marker_path(path))
        else Catalogue.read(spark, path)
    )


def log_entries_to_df(spark: SparkSession, entries: Sequence[LogEntry]) -> DataFrame:
    """Convert log entries to a DataFrame."""
    return create_literal_table(spark, map(astuple, entries), LOG_ENTRY_SCHEMA)


def _marker_path(root: str) -> str:
    return f"{root}/store.json"


def _write_version(fs: Files, root: str, feed: Feed, df: DataFrame) -> str:
    folder = fs.new_folder(f"{root}/{feed.name}", "version")
    df.select(*feed.columns).write.options(**_BLOOM_FILTER_OPTIONS).parquet(folder)
    return f"{feed.name}/{posixpath.basename(folder)}"


def _create_missing_tables(spark: SparkSession, folder: str) -> None:
    def create_if_missing(name: str) -> None:
        create_literal_table(spark, [], CATALOGUE_SCHEMAS[name]).write.mode(
            "ignore"
        ).parquet(table_path(folder, name))

    run_concurrently(spark, create_if_missing, CATALOGUE_SCHEMAS)
