"""Headline KPIs and load status reports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    lit,
)

from officine.operators.joins import union_all
from officine.operators.limits import validate_limit, top_n_rows
from officine.reports.terms import is_marketed, is_reimbursed
from officine.schemas import FEEDS, OK
from officine.sources.catalogue import Catalogue

HEADLINE_COUNTS = (
    "total_medicaments",
    "commercialises",
    "alertes_retraits",
    "laboratoires",
    "groupes_generiques",
    "rembourses_secu",
)


def overview_kpis(catalogue: Catalogue) -> DataFrame:
    """Return a single row with the headline counts and the time of the last successful load.

    The counts cover products, marketed products, alerts, holders, generic groups and reimbursed products.
    Each table is scanned once and aggregated to one row; these rows are then merged.
    """
    table_metrics = union_all(
        [
            catalogue.products.agg(
                count("*").alias("total_medicaments"),
                count_if(is_marketed()).alias("commercialises"),
                count_distinct("titulaire").alias("laboratoires"),
            ),
            catalogue.alerts.selectExpr("count(*) AS alertes_retraits"),
            catalogue.memberships.selectExpr(
                "count(DISTINCT id_groupe) AS groupes_generiques"
            ),
            catalogue.packs.filter(is_reimbursed()).selectExpr(
                "count(DISTINCT cis) AS rembourses_secu"
            ),
            catalogue.log.filter(col("status") == OK).selectExpr(
                "max(executed_at) AS derniere_maj"
            ),
        ]
    )
    return table_metrics.selectExpr(
        *(f"max({name}) AS {name}" for name in (*HEADLINE_COUNTS, "derniere_maj"))
    )


def load_history(catalogue: Catalogue, limit: int | None = 50) -> DataFrame:
    """Return the most recently written load log entries, newest first."""
    validate_limit("limit", limit)
    return top_n_rows(catalogue.log, limit, desc("id"))


def table_sizes(catalogue: Catalogue, skip: Collection[str] = ()) -> DataFrame:
    """Return `table_rows` and `max_id` for each of the seven tables. `max_id` is null for keyed or empty tables.

    Tables in `skip` are not read and are reported as empty.
    """
    table_dfs = (
        catalogue[name].selectExpr(
            f"{index} AS place", "1 AS n", "bigint(NULL) AS id" if feed.key else "id"
        )
        for index, (name, feed) in enumerate(FEEDS.items())
        if name not in skip
    )
    zero_counts = catalogue.spark.range(0, len(FEEDS), 1, 1).selectExpr(
        "int(id) AS place", "0 AS n", "bigint(NULL) AS id"
    )
    return (
        union_all([zero_counts, *table_dfs])
        .groupBy("place")
        .agg(F.sum("n").alias("table_rows"), F.max("id").alias("max_id"))
        .select(
            get(lit(list(FEEDS)), "place").alias("table_name"), "table_rows", "max_id"
        )
    )


def load_health(catalogue: Catalogue) -> DataFrame:
    """Summarise each table's successful loads, the row counts of the last two, subsequent failures and stored rows.

    The log is ordered by execution time because concurrent runs write entries out of order. It has one row per
    load, so the window size is independent of table size.
    """
    newest_first = Window.partitionBy("table_name").orderBy(
        desc("executed_at"), desc("id")
    )
    loads = (
        catalogue.log.filter(col("table_name").isin(list(FEEDS)))
        .withColumn("good", col("status") == OK)
        .withColumn("good_since", count_if("good").over(newest_first))
    )
    return (
        union_all([loads, table_sizes(catalogue)])
        .groupBy("table_name")
        .agg(
            expr("count_if(good) AS n_loads"),
            expr("max(executed_at) FILTER (WHERE good) AS last_loaded_at"),
            expr(
                "max(rows_inserted) FILTER (WHERE good AND good_since = 1) AS last_rows"
            ),
            expr(
                "max(rows_inserted) FILTER (WHERE good AND good_since = 2) AS previous_rows"
            ),
            expr("count_if(good_since = 0) AS failures_since"),
            expr("max(table_rows) AS stored_rows"),
        )
    )
