"""Month-end snapshots of the headline counts, computed without replaying the loads month by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from officine.operators.joins import broadcast_if_small, union_all
from officine.operators.loading import upsert_history
from officine.reports.overview import HEADLINE_COUNTS
from officine.reports.terms import is_marketed, is_reimbursed
from officine.schemas import ALERTS, GROUPS, PACKS, PRODUCTS, Feed
from officine.sources.archive import Archive
from officine.sources.catalogue import Catalogue
from officine.sources.feeds import Delivery
from officine.sources.tables import create_literal_table


def overview_by_month(catalogue: Catalogue, archive: Archive) -> DataFrame:
    """For each month with a fetch, return the counts after loading all usable deliveries fetched by month end.

    Counts are computed per table and load in a single pass over the records. Each month then uses the counts from
    each table's latest load as of month end.
    """
    feeds = (PRODUCTS, PACKS, GROUPS, ALERTS)
    deliveries = archive.usable(feeds)
    month_end_loads = [
        (
            month,
            feed.name,
            sum(
                delivery.feed == feed.name and _get_fetch_month(delivery) <= month
                for delivery in deliveries
            ),
        )
        for month in sorted(
            {_get_fetch_month(delivery) for delivery in archive.listing}
        )
        for feed in feeds
    ]

    def group_snapshots(feed: Feed, *columns: str) -> GroupedData:
        load_numbers = sorted(
            {load_no for _, name, load_no in month_end_loads if name == feed.name}
        )
        snapshots = _reconstruct_snapshots(
            load_numbers,
            feed,
            catalogue[feed.name],
            archive.records(feed, deliveries),
            columns,
        )
        return snapshots.groupBy(lit(feed.name).alias("feed"), "load_no")

    counts = union_all(
        [
            group_snapshots(PRODUCTS, "titulaire", "etat_commercialisation").agg(
                count("*").alias("total_medicaments"),
                count_if(is_marketed()).alias("commercialises"),
                count_distinct("titulaire").alias("laboratoires"),
            ),
            group_snapshots(PACKS, "cis", "taux_remboursement").agg(
                count_distinct(when(is_reimbursed(), col("cis"))).alias(
                    "rembourses_secu"
                )
            ),
            group_snapshots(GROUPS, "id_groupe").agg(
                count_distinct("id_groupe").alias("groupes_generiques")
            ),
            group_snapshots(ALERTS).agg(count("*").alias("alertes_retraits")),
        ]
    )
    months = create_literal_table(
        archive.spark, month_end_loads, "month_start date, feed string, load_no int"
    )
    return (
        months.join(
            broadcast_if_small(counts, len(month_end_loads)),
            ["feed", "load_no"],
            "left",
        )
        .groupBy("month_start")
        .agg(*(expr(f"coalesce(max({name}), 0) AS {name}") for name in HEADLINE_COUNTS))
    )


def _get_fetch_month(delivery: Delivery) -> date:
    return delivery.fetched_at.date().replace(day=1)


def _reconstruct_snapshots(
    load_numbers: list[int],
    feed: Feed,
    stored: DataFrame,
    records: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return a snapshot of the selected columns after each given load, identified by `load_no`."""
    if not feed.key:
        snapshots = union_all([stored.withColumn("load_no", lit(0)), records])
        return snapshots.filter(col("load_no").isin(load_numbers)).select(
            "load_no", *columns
        )
    return (
        upsert_history(stored, records, feed.key, columns)
        .withColumn("as_of", explode(lit(load_numbers).cast("array<int>")))
        .filter("as_of >= load_no AND (next IS NULL OR as_of < next.load_no)")
        .selectExpr("as_of AS load_no", *columns)
    )
