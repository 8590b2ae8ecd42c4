"""Incremental refresh of the store as feed files land."""

from __future__ import annotations

from officine.jobs.refresh import refresh
from officine.sources.store import LogEntry, Store
from officine.streaming.arrivals import process_arrivals


def refresh_stream(
    store: Store, landing_dir: str, checkpoint_dir: str | None = None
) -> list[LogEntry]:
    """Load each newly landed file exactly once, oldest first, and return the new log entries.

    The checkpoint tracks which files have been discovered, while the store's log tracks which have been loaded.
    Replaying a batch after a crash, or even after losing the checkpoint, is therefore idempotent.

    Failed, missing and empty files are logged and skipped. An unreadable file fails the run after the other feeds
    have been loaded, and is retried until it is repaired or removed.
    """
    n_existing_entries = len(store.entries)
    process_arrivals(
        store.spark,
        landing_dir,
        checkpoint_dir or f"{store.root}/checkpoint",
        lambda deliveries, _: refresh(store, deliveries),
    )
    return store.entries[n_existing_entries:]
