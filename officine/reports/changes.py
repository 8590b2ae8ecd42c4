"""Change history between fetches, which upserts and snapshot overwrites do not preserve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from officine.functions.evaluation import evaluate_once
from officine.functions.fingerprints import row_fingerprint
from officine.functions.text import repair_encoding
from officine.functions.values import from_cents, price_cents
from officine.operators.joins import broadcast_if_small, union_all
from officine.operators.loading import get_latest_per_key
from officine.reports.terms import filter_named_holders
from officine.schemas import KEYED_FEEDS, PACKS, PRODUCTS, SNAPSHOT_FEEDS, Feed
from officine.sources.archive import Archive
from officine.sources.catalogue import Catalogue
from officine.sources.feeds import Delivery, group_by_feed
from officine.sources.tables import create_literal_table

VERSIONED_FIELDS = ("statut_amm", "etat_commercialisation", "titulaire")


def _deduplicate_per_delivery(
    archive: Archive, feed: Feed, deliveries: Sequence[Delivery], fields: Sequence[str]
) -> DataFrame:
    """Deduplicate records by key within each delivery, keeping the last line and dropping null keys."""
    delivery_cols = ("load_no", "delivery_id", "fetched_at")
    records = archive.records(feed, deliveries).filter(col(feed.key).isNotNull())
    return get_latest_per_key(
        records.select(feed.key, *delivery_cols, "line_id", *fields),
        [feed.key, *delivery_cols],
        ["line_id"],
    )


def product_changes(catalogue: Catalogue, archive: Archive) -> DataFrame:
    """Compare the latest usable file with the stored products and return those `added`, `changed` or `missing`.

    `changed_columns` lists the fields that differ. The result is empty if there is no usable file.
    """
    fields = [name for name in PRODUCTS.layout if name != PRODUCTS.key]
    latest_deliveries = archive.last_usable([PRODUCTS])
    records = archive.records(PRODUCTS, latest_deliveries).filter("cis IS NOT NULL")
    fetched = records.groupBy("cis").agg(
        max_by(struct(*fields), "line_id").alias("new")
    )
    stored = catalogue.products.filter("cis IS NOT NULL").select(
        "cis", struct(*fields).alias("old")
    )
    diff_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in fields
    )
    is_added = col("old").isNull()
    is_missing = col("new").isNull()
    change_type = (
        when(is_added, "added").when(is_missing, "missing").otherwise("changed")
    )
    changed_columns = when(is_added | is_missing, array()).otherwise(
        expr(f"array_compact(array({diff_sql}))")
    )
    return (
        (stored if latest_deliveries else stored.limit(0))
        .join(fetched, "cis", "full")
        .filter("NOT old <=> new")
        .select(
            "cis",
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )
    )


def product_versions(archive: Archive) -> DataFrame:
    """Build an SCD Type 2 history of each product's authorisation status, marketing status and holder.

    The current version has a null `valid_to`. Reverting to earlier values starts a new version. Absence from a
    file does not close a version.
    """
    product_window = Window.partitionBy("cis").orderBy("load_no")
    state = struct(*VERSIONED_FIELDS)
    return (
        _deduplicate_per_delivery(
            archive, PRODUCTS, archive.usable([PRODUCTS]), VERSIONED_FIELDS
        )
        .withColumn("unchanged", state.eqNullSafe(lag(state).over(product_window)))
        .filter("NOT unchanged")
        .select(
            "cis",
            row_number().over(product_window).alias("version_no"),
            *VERSIONED_FIELDS,
            col("fetched_at").alias("valid_from"),
            lead("fetched_at").over(product_window).alias("valid_to"),
        )
    )


def holder_transfers(catalogue: Catalogue, archive: Archive) -> DataFrame:
    """Count products transferred between each pair of holders, with first-seen and last-seen timestamps.

    The stored table is the baseline, and records without a holder are skipped. Misdecoded UTF-8 names are repaired
    first. Names are otherwise compared exactly, so a spelling change counts as a transfer.
    """
    stored = catalogue.products.filter("cis IS NOT NULL").selectExpr(
        "cis", "titulaire", "0 AS load_no"
    )
    fetched = _deduplicate_per_delivery(
        archive, PRODUCTS, archive.usable([PRODUCTS]), ["titulaire"]
    )
    return (
        filter_named_holders(union_all([stored, fetched]))
        .withColumn("titulaire", repair_encoding(col("titulaire")))
        .withColumn(
            "from_holder",
            lag("titulaire").over(Window.partitionBy("cis").orderBy("load_no")),
        )
        .filter("from_holder != titulaire")
        .groupBy("from_holder", col("titulaire").alias("to_holder"))
        .agg(
            count_distinct("cis").alias("nb_medicaments"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def pack_price_changes(archive: Archive) -> DataFrame:
    """Return every pack price change between fetches, skipping missing or malformed prices."""
    new_cents = col("cents")
    old_cents = col("old_cents")
    return (
        _deduplicate_per_delivery(
            archive, PACKS, archive.usable([PACKS]), ["prix_sans_honoraires"]
        )
        .withColumn("cents", evaluate_once(price_cents(col("prix_sans_honoraires"))))
        .filter(new_cents.isNotNull())
        .withColumn(
            "old_cents",
            lag(new_cents).over(Window.partitionBy("cip13").orderBy("load_no")),
        )
        .filter(new_cents != old_cents)
        .select(
            "cip13",
            "delivery_id",
            "fetched_at",
            from_cents(old_cents).alias("old_price"),
            from_cents(new_cents).alias("new_price"),
            from_cents(new_cents - old_cents).alias("difference"),
        )
    )


def snapshot_changes(catalogue: Catalogue, archive: Archive) -> DataFrame:
    """Count added, removed and unchanged rows per usable snapshot file, relative to the previous file or stored table.

    Rows are compared on all feed columns, and duplicates are counted. One aggregation counts each row's occurrences
    before and after each load. It shuffles fingerprints instead of full rows, and its width does not grow with the backlog.
    """
    deliveries = archive.usable(SNAPSHOT_FEEDS)
    load_rows = [
        (delivery.delivery_id, name, load_no)
        for name, backlog in group_by_feed(deliveries).items()
        for load_no, delivery in enumerate(backlog, 1)
    ]
    loads = create_literal_table(
        archive.spark, load_rows, "delivery_id long, feed string, step int"
    )
    fingerprints = union_all(
        snapshot.select(
            lit(feed.name).alias("feed"),
            "load_no",
            row_fingerprint(*feed.layout).alias("row"),
        )
        for feed in SNAPSHOT_FEEDS
        for snapshot in (
            catalogue[feed.name].withColumn("load_no", lit(0)),
            archive.records(feed, deliveries),
        )
    )
    return (
        fingerprints.selectExpr("*", "explode(array(load_no, load_no + 1)) AS step")
        .join(broadcast_if_small(loads, len(load_rows)), ["feed", "step"])
        .groupBy("delivery_id", "feed", "row")
        .agg(
            expr("count_if(load_no < step) AS before"),
            expr("count_if(load_no = step) AS after"),
        )
        .groupBy("delivery_id", "feed")
        .agg(
            expr("sum(greatest(after - before, 0)) AS n_added"),
            expr("sum(greatest(before - after, 0)) AS n_removed"),
            expr("sum(least(before, after)) AS n_kept"),
        )
    )


def delisted_entries(catalogue: Catalogue) -> DataFrame:
    """Return products and packs missing from their table's latest load, with the days from last update to that load."""

    def select_stale_rows(feed: Feed) -> DataFrame:
        table = catalogue[feed.name]
        latest_load_time = table.agg(F.max("updated_at")).scalar()
        return table.filter(col("updated_at") < latest_load_time).select(
            lit(feed.name).alias("table_name"),
            col(feed.key).alias("code"),
            "cis",
            "etat_commercialisation",
            col("updated_at").alias("last_seen"),
            datediff(latest_load_time, "updated_at").alias("days_behind"),
        )

    return union_all(map(select_stale_rows, KEYED_FEEDS))
