"""Batch loads of archived deliveries.

A load writes the deliveries that it needs as files to `<output_dir>/landing` and ingests them into the store in
`<output_dir>/store`. The tables in `data_dir` seed the store and are never modified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from officine.jobs import exports
from officine.jobs.cleanup import clean_up
from officine.jobs.refresh import Load, refresh, start_up, write_loads
from officine.operators.joins import union_all
from officine.plans.workspace import Workspace
from officine.reports.holders import holder_generic_ratio
from officine.reports.overview import table_sizes
from officine.schemas import (
    ADDED_BENEFIT,
    ALERTS,
    BENEFIT,
    COMPOSITIONS,
    FEEDS,
    GROUPS,
    OK,
    PACKS,
    PRODUCTS,
    Feed,
    get_feed,
)
from officine.sources.archive import Archive
from officine.sources.catalogue import Catalogue
from officine.sources.feeds import group_by_feed, override_paths
from officine.sources.scratch import materialise, make_work_path
from officine.sources.store import Store, log_entries_to_df, open_catalogue
from officine.sources.tables import create_literal_table


def refresh_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load each feed's latest delivery if usable, and summarise the seven tables. `paths` overrides feed paths."""
    workspace = Workspace(spark, data_dir, output_dir)
    latest_deliveries = [
        backlog[-1] for backlog in group_by_feed(workspace.archive.listing).values()
    ]
    store = workspace.open_store()
    new_entries = refresh(
        store, override_paths(workspace.land(latest_deliveries), paths)
    )
    successful_entries = [entry for entry in new_entries if entry.status == OK]
    sizes = table_sizes(
        store.catalogue(), skip={entry.table_name for entry in successful_entries}
    )
    sizes = sizes.toDF("table_name", "rows", "highest")
    return sizes.join(
        log_entries_to_df(spark, successful_entries), "table_name", "left"
    ).selectExpr(
        "table_name",
        "id IS NOT NULL AS loaded",
        "rows_inserted",
        "executed_at",
        "coalesce(table_rows, rows) AS table_rows",
        "coalesce(max_id, highest) AS max_id",
    )


def load_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every delivery of every feed, and return the new log entries with the table size after each load."""
    workspace = Workspace(spark, data_dir, output_dir)
    return log_entries_to_df(
        spark, workspace.load(workspace.archive.attempts()).entries
    ).drop("location")


def _load_feed_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.load(workspace.archive.attempts([feed])).catalogue()[feed.name]


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all product files and return the product table."""
    return _load_feed_backlog(spark, data_dir, output_dir, PRODUCTS)


def load_packs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all pack files by pack code and return the pack table."""
    return _load_feed_backlog(spark, data_dir, output_dir, PACKS)


def load_compositions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the composition table with each snapshot in order and return it. IDs are never reused."""
    return _load_feed_backlog(spark, data_dir, output_dir, COMPOSITIONS)


def load_groups_alerts_assessments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the group, alert and assessment tables from their latest usable files, and return their rows."""
    feeds = (GROUPS, ALERTS, BENEFIT, ADDED_BENEFIT)
    workspace = Workspace(spark, data_dir, output_dir)
    catalogue = workspace.load(workspace.archive.last_usable(feeds)).catalogue()
    return union_all(
        catalogue[feed.name].select(
            lit(feed.name).alias("table_name"),
            "id",
            "cis",
            array(*feed.layout).alias("fields"),
            "updated_at",
        )
        for feed in feeds
    )


def feeds_to_holder_ratio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all product and group files into an empty store, and report every holder's generic share from it."""
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.load(workspace.archive.attempts([PRODUCTS, GROUPS]), seeded=False)
    return holder_generic_ratio(store.catalogue(), top=None)


def first_run_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run startup twice on a new store with each feed's first delivery. It loads only if there are no products."""
    workspace = Workspace(spark, data_dir, output_dir)
    first_deliveries = [
        backlog[0] for backlog in group_by_feed(workspace.archive.listing).values()
    ]

    def run_startup(run_number: int) -> DataFrame:
        store = workspace.open_store(seeded=False)
        new_entries = start_up(store, lambda: workspace.land(first_deliveries))
        is_loaded = col("table_name").isin(
            [entry.table_name for entry in new_entries if entry.status == OK]
        )
        return table_sizes(store.catalogue()).select(
            lit(run_number).alias("start_no"),
            "table_name",
            is_loaded.alias("loaded"),
            "table_rows",
        )

    return union_all([run_startup(1), run_startup(2)])


class _SimulatedFailure(Exception):
    """Raised to interrupt a refresh when testing failure recovery."""


def refresh_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: str = COMPOSITIONS.name,
) -> DataFrame:
    """Test failure recovery: interrupt a refresh, count the visible rows, then resume from the load log.

    The refresh uses each feed's first usable delivery. It fails when `stop_at` is written but not yet committed.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    deliveries = workspace.land(workspace.archive.first_usable())
    feeds_before_failure = list(FEEDS)[: list(FEEDS.values()).index(get_feed(stop_at))]

    def inject_failure(load: Load) -> None:
        if load.feed.name not in feeds_before_failure:
            raise _SimulatedFailure

    def count_rows(store: Store, alias: str) -> DataFrame:
        return table_sizes(store.catalogue()).selectExpr(
            "table_name", f"table_rows AS {alias}"
        )

    store = workspace.open_store()
    counts_before = count_rows(store, "rows_before")
    with suppress(_SimulatedFailure):
        refresh(
            store,
            deliveries,
            approve=inject_failure,
            parallel_feeds=len(feeds_before_failure) + 1,
        )

    store = workspace.open_store()
    counts_at_failure = count_rows(store, "rows_at_stop")
    refresh(store, deliveries)

    load_counts = Counter(
        entry.table_name for entry in store.entries if entry.status == OK
    )
    load_counts_df = create_literal_table(
        spark,
        [(name, load_counts[name]) for name in FEEDS],
        "table_name string, ok_rows_added long",
    )
    return _merge_table_metrics(
        counts_before,
        counts_at_failure,
        count_rows(store, "rows_after"),
        load_counts_df,
    )


def vacuum_replaced_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all usable deliveries into a copy of the catalogue, vacuuming the data that they replace.

    One vacuum runs while each feed's last load is written but not yet committed, and another after the commit.
    The result has the visible row counts after each, and the row counts left on disk: one copy of every table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = Store.copy_of(open_catalogue(spark, data_dir), workspace.store_dir)
    backlogs = group_by_feed(workspace.archive.usable()).values()

    def vacuum_and_reopen() -> Catalogue:
        clean_up(spark, store.root, archive=workspace.archive)
        return open_catalogue(spark, store.root)

    refresh(
        store,
        workspace.land([delivery for backlog in backlogs for delivery in backlog[:-1]]),
    )
    pending_loads = write_loads(
        store, workspace.land([backlog[-1] for backlog in backlogs])
    )
    sizes_during = materialise(
        table_sizes(vacuum_and_reopen()).selectExpr(
            "table_name", "table_rows AS rows_during"
        ),
        "sizes",
    )
    store.commit(pending_loads)
    sizes_after = _measure_visible_and_disk_sizes(vacuum_and_reopen(), store.on_disk())

    successful_loads = store.catalogue().log.filter(
        (col("status") == OK) & col("table_name").isin(list(FEEDS))
    )
    return _merge_table_metrics(
        sizes_during, *sizes_after, successful_loads.groupBy("table_name").count()
    ).selectExpr(
        "table_name",
        "rows_during",
        "rows_after",
        "rows_on_disk",
        "max_id",
        "coalesce(count, 0) AS ok_log_rows",
    )


def _measure_visible_and_disk_sizes(
    visible: Catalogue, on_disk: Catalogue
) -> list[DataFrame]:
    """Return the visible `rows_after` and `max_id`, plus `rows_on_disk`, as inputs for `_merge_table_metrics`.

    A table whose files on disk are exactly its visible files is counted only once.
    """
    identical_tables = [
        name
        for name in FEEDS
        if set(visible[name].inputFiles()) == set(on_disk[name].inputFiles())
    ]
    is_fully_visible = col("table_name").isin(identical_tables)
    disk_sizes = table_sizes(on_disk).select(
        "table_name",
        when(is_fully_visible, col("table_rows")).alias("rows_after"),
        when(is_fully_visible, col("max_id")).alias("max_id"),
        col("table_rows").alias("rows_on_disk"),
    )
    return [
        disk_sizes,
        table_sizes(visible, skip=identical_tables).withColumnRenamed(
            "table_rows", "rows_after"
        ),
    ]


def _merge_table_metrics(*metric_dfs: DataFrame) -> DataFrame:
    metrics = union_all(metric_dfs)
    return metrics.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )


def read_feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the records of all usable deliveries, per feed and numbered in file order."""
    return exports.stage_records(
        Archive.read(spark, data_dir), output_dir or make_work_path(spark, "staged")
    )
