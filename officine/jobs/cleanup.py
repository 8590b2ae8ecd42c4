"""Reclaim storage from data superseded by later loads and releases."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from officine.jobs.intake import NO_RECORDS
from officine.schemas import OK
from officine.sources.archive import Archive
from officine.sources.files import Files
from officine.sources.releases import ReleaseStore
from officine.sources.store import Store


@dataclass(frozen=True)
class CleanupResult:
    """Directories that were deleted (`freed`) or need manual deletion because another run created them (`left`)."""

    freed: list[str]
    left: list[str]


def clean_up(
    spark: SparkSession,
    root: str | None = None,
    outputs: Iterable[str] = (),
    archive: Archive | None = None,
    keep: int = 0,
) -> CleanupResult:
    """Delete superseded table versions in the store at `root` and superseded stream or job releases in `outputs`.

    If the store's source `archive` is given, each of its landing directories is also deleted once fully loaded.
    `keep` is the number of superseded versions to retain per table and output, for readers still using them.

    A directory is superseded only once a log entry or release references its successor, so current data, in-flight
    loads and unrelated files are never touched. Only directories created by this run are deleted; the rest are
    reported.
    """
    stale_dirs = [
        folder
        for output in outputs
        for folder in ReleaseStore(spark, output).superseded(keep)
    ]
    if root:
        store = Store(spark, root)
        stale_dirs += store.superseded_versions(keep)
        if archive:
            processed_ids = {
                entry.delivery_id
                for entry in store.entries
                if entry.status == OK or entry.message == NO_RECORDS
            }
            stale_dirs += archive.landings_within(processed_ids)
    fs = Files(spark)
    deleted_dirs = [folder for folder in stale_dirs if fs.free(folder)]
    return CleanupResult(
        deleted_dirs, [folder for folder in stale_dirs if folder not in deleted_dirs]
    )
