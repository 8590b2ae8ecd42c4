"""Loading landed feed files into the store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from officine.jobs.intake import Intake
from officine.operators.loading import replace_snapshot, upsert_by_key
from officine.schemas import ENCODING, ERROR, FEEDS, OK, Feed
from officine.session import run_concurrently, running
from officine.sources.feeds import (
    Delivery,
    group_by_feed,
    list_folder_deliveries,
    override_paths,
)
from officine.sources.scratch import release_shuffles
from officine.sources.store import LogEntry, Store, log_entries_to_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """The result of loading one feed's backlog: written, but not yet committed."""

    feed: Feed
    entries: list[LogEntry]
    failure: Exception | None = None


class RefreshFailed(RuntimeError):
    """Some feeds could not be loaded. Their tables are unchanged."""


def refresh_all(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    paths: Mapping[str, str] | None = None,
    only_if_empty: bool = False,
    fetched_at: datetime | None = None,
    encoding: str = ENCODING,
) -> DataFrame:
    """Load the seven feed files in `feed_dir` into the store at `root`, and return the new log entries.

    `paths` overrides the location of individual feeds. With `only_if_empty`, nothing is loaded if the store already
    has products. To resume an interrupted run, pass its `fetched_at` again.
    """
    deliveries = override_paths(
        list_folder_deliveries(feed_dir, fetched_at, encoding), paths
    )
    store = Store.create(spark, root)
    return log_entries_to_df(
        spark,
        (
            start_up(store, lambda: deliveries)
            if only_if_empty
            else refresh(store, deliveries)
        ),
    )


def start_up(store: Store, fetch: Callable[[], Iterable[Delivery]]) -> list[LogEntry]:
    """Fetch and load every feed if the store has no products yet, and do nothing otherwise."""
    return (
        refresh(store, fetch(), reload=True)
        if store.catalogue().products.isEmpty()
        else []
    )


def refresh(
    store: Store,
    deliveries: Iterable[Delivery],
    *,
    reload: bool = False,
    approve: Callable[[Load], None] | None = None,
    parallel_feeds: int = len(FEEDS),
) -> list[LogEntry]:
    """Load deliveries in fetch order and return the new log entries, one per delivery.

    Deliveries already logged as loaded are skipped unless `reload` is set, so rerunning an interrupted refresh
    resumes it. A failed, missing or empty file is logged as an error and leaves its table unchanged. Any other
    failure is handled the same way, and is also raised once the remaining feeds are committed.

    Feeds are written concurrently and committed one at a time, in the standard feed order. `approve` is called with
    each load just before its commit, and can abort the refresh by raising.
    """
    logged_keys = (
        set() if reload else {_log_entry_key(entry) for entry in store.entries}
    )
    backlogs = group_by_feed(
        delivery
        for delivery in dict.fromkeys(deliveries)
        if _log_entry_key(build_load_entry(delivery, 0)) not in logged_keys
    )
    catalogue = store.catalogue()

    def write_feed(name: str) -> Load:
        return _write_backlog(store, FEEDS[name], catalogue[name], backlogs[name])

    committed_entries, failures = [], {}
    with _shuffle_cleanup(store.spark), running(
        store.spark, write_feed, backlogs, parallel_feeds
    ) as loads:
        for load in loads:
            if approve:
                approve(load)
            for entry in store.commit(
                [
                    entry
                    for entry in load.entries
                    if _log_entry_key(entry) not in logged_keys
                ]
            ):
                logger.info(
                    "%s %s: %s",
                    entry.table_name,
                    entry.status,
                    entry.message or entry.rows_inserted,
                )
                committed_entries.append(entry)
            if load.failure:
                failures[load.feed.name] = load.failure
    if failures:
        raise RefreshFailed(f"could not load {', '.join(failures)}") from next(
            iter(failures.values())
        )
    return committed_entries


def write_loads(store: Store, deliveries: Iterable[Delivery]) -> list[LogEntry]:
    """Write the updated tables without committing them, and return the log entries to pass to `Store.commit`."""
    catalogue = store.catalogue()
    backlogs = group_by_feed(deliveries)
    with _shuffle_cleanup(store.spark):
        loads = run_concurrently(
            store.spark,
            lambda name: _write_backlog(
                store, FEEDS[name], catalogue[name], backlogs[name]
            ),
            backlogs,
        )
    for load in loads:
        if load.failure:
            raise RefreshFailed(f"could not load {load.feed.name}") from load.failure
    return [entry for load in loads for entry in load.entries]


def build_load_entry(
    delivery: Delivery, n_records: int, **table_metadata: int | str
) -> LogEntry:
    """Build the log entry for a loaded delivery. `n_records` counts the records read, before deduplication by key."""
    return LogEntry(
        table_name=delivery.feed,
        status=OK,
        rows_inserted=n_records,
        executed_at=delivery.fetched_at,
        delivery_id=delivery.delivery_id,
        **table_metadata,
    )


def _build_error_entry(delivery: Delivery, message: str) -> LogEntry:
    return LogEntry(
        table_name=delivery.feed,
        status=ERROR,
        message=message,
        executed_at=delivery.fetched_at,
        delivery_id=delivery.delivery_id,
    )


def _log_entry_key(entry: LogEntry) -> tuple:
    return entry.table_name, entry.delivery_id, entry.executed_at, entry.status


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Release shuffle files before and after a load, so that they do not accumulate on disk across steps."""
    release_shuffles(spark)
    yield
    release_shuffles(spark)


def _write_backlog(
    store: Store, feed: Feed, current: DataFrame, backlog: Sequence[Delivery]
) -> Load:
    """Apply a feed's whole backlog to its table in a single write."""
    try:
        intake = Intake(store.spark, feed, backlog)
        entries = [
            _build_error_entry(delivery, reason)
            for delivery, reason in intake.refused.items()
        ]
        if intake.usable:
            entries += (_write_upsert if feed.key else _write_snapshot)(
                store, current, intake
            )
    except Exception as failure:
        logger.exception("loading %s failed", feed.name)
        error_message = f"{type(failure).__name__}: {failure}".splitlines()[0]
        return Load(
            feed,
            [_build_error_entry(delivery, error_message) for delivery in backlog],
            failure,
        )
    return Load(
        feed,
        sorted(entries, key=lambda entry: (entry.executed_at, entry.delivery_id or 0)),
    )


def _count_records(intake: Intake, deliveries: Sequence[Delivery]) -> list[int]:
    load_counts = (
        intake.records(deliveries).groupBy("load_no").count().collect()
        if deliveries
        else []
    )
    return [count for _, count in sorted(load_counts)]


def _load_histogram(load_no_col: str, n_loads: int) -> Column:
    """Count the rows per load. The histogram is exact because it has a bin for each load and one for existing rows."""
    return expr(f"histogram_numeric(double({load_no_col}), {n_loads + 1}) AS tally")


def _histogram_to_counts(metrics: Observation, n_loads: int) -> list[int]:
    """Convert an observed `_load_histogram` to a list of row counts per load, with existing rows at index 0."""
    counts = [0] * (n_loads + 1)
    for load_no, n_rows in metrics.get["tally"]:
        counts[round(load_no)] += round(n_rows)
    return counts


def _write_upsert(store: Store, current: DataFrame, intake: Intake) -> list[LogEntry]:
    """Upsert the backlog with one scan and one shuffle, collecting metrics for the log in the same pass.

    Records are counted as they are scanned. Each key carries only the load that first inserted it and its record
    count, and these are aggregated as the table is written.
    """
    scan_metrics = Observation()
    write_metrics = Observation()
    n_loads = len(intake.usable)
    records = intake.records().observe(
        scan_metrics, _load_histogram("load_no", n_loads)
    )
    aggregates = expr("min(load_no) AS added_by"), expr(
        "count_if(load_no > 0) AS records"
    )
    table = upsert_by_key(current, records, intake.feed.key, *aggregates).observe(
        write_metrics,
        _load_histogram("added_by", n_loads),
        expr("sum(records) AS records"),
    )
    location = store.write(intake.feed, table)
    read_counts, insert_counts = _histogram_to_counts(scan_metrics, n_loads)[
        1:
    ], _histogram_to_counts(write_metrics, n_loads)
    # A scan task that is retried after an executor is lost is counted twice, but a write task never is.
    # Recount unless the two totals match and every file has at least one record.
    if sum(read_counts) != write_metrics.get["records"] or not all(read_counts):
        read_counts = _count_records(intake, intake.usable)
    return [
        build_load_entry(delivery, n_records, table_rows=n_rows, location=location)
        for delivery, n_records, n_rows in zip(
            intake.usable, read_counts, list(accumulate(insert_counts))[1:], strict=True
        )
    ]


def _write_snapshot(store: Store, current: DataFrame, intake: Intake) -> list[LogEntry]:
    """Write the latest snapshot. Superseded snapshots are only counted, for the log and to advance the id sequence."""
    *superseded, latest = intake.usable
    counts = _count_records(intake, superseded)
    observation = Observation()
    max_id = store.logged_max_id(intake.feed)
    table = replace_snapshot(
        current, intake.records([latest]), skipped_ids=sum(counts), max_id=max_id
    ).observe(
        observation,
        expr("count(*) AS size"),
        expr("min(id) AS first_id"),
        expr("max(id) AS last_id"),
    )
    location = store.write(intake.feed, table)
    metrics = observation.get
    if metrics["size"] != metrics["last_id"] - metrics["first_id"] + 1:
        raise RuntimeError(f"{latest.path} changed while it was being loaded")
    counts.append(metrics["size"])
    base_id = metrics["last_id"] - sum(counts)
    return [
        build_load_entry(
            delivery,
            count,
            table_rows=count,
            max_id=base_id + cumulative_count,
            location=location,
        )
        for delivery, count, cumulative_count in zip(
            intake.usable, counts, accumulate(counts)
        )
    ]
