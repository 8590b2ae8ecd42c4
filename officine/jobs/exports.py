"""Exports for downstream systems: nested product documents and staged feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from officine.functions.evaluation import evaluate_once
from officine.functions.lines import field_count
from officine.operators.joins import union_all
from officine.operators.numbering import number_rows
from officine.operators.parsing import conform_columns, split_lines
from officine.reports.records import RECORD_SCHEMA, product_detail
from officine.schemas import CHILD_FEEDS, FEEDS, Feed
from officine.session import run_concurrently
from officine.sources.archive import Archive
from officine.sources.catalogue import Catalogue
from officine.sources.tables import read_json, write_json, write_table


def write_product_documents(catalogue: Catalogue, path: str) -> None:
    """Write one JSON line per product, including all six child arrays in full."""
    write_json(product_detail(catalogue), path)


def read_product_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported product documents using `RECORD_SCHEMA`."""
    return read_json(spark, path, RECORD_SCHEMA)


def summarise_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per document with its child array sizes and sorted pack codes."""
    return documents_df.selectExpr(
        "specialite.cis",
        "specialite.denomination",
        *(f"bigint(size({feed.name})) AS nb_{feed.name}" for feed in CHILD_FEEDS),
        "sort_array(array_compact(presentations.cip13)) AS pack_codes",
    )


def stage_records(archive: Archive, staging_dir: str) -> DataFrame:
    """Write the records of all usable deliveries to `<staging_dir>/<feed>`, with named fields and in file order.

    `record_no` is the 1-based position of a record within its delivery. Returns the union of the staged records
    from all feeds, with their fields as an array.
    """
    usable_deliveries = archive.usable()
    valid_lines_df = (
        archive.described_lines(usable_deliveries)
        .withColumn("n_fields", evaluate_once(field_count(col("line_bytes"))))
        .filter("n_fields BETWEEN 1 AND file_width")
        .selectExpr(
            "line_id", "delivery_id", "feed", "fetched_at AS updated_at", "line_bytes"
        )
    )
    numbered_df = number_rows(
        valid_lines_df, ["line_id"], "record_no", per=["delivery_id"]
    )

    def stage_feed(feed: Feed) -> DataFrame:
        records_df = conform_columns(
            split_lines(numbered_df.filter(col("feed") == feed.name)), feed.layout
        )
        return write_table(records_df, f"{staging_dir}/{feed.name}").select(
            "line_id",
            "delivery_id",
            "feed",
            "record_no",
            array(*feed.layout).alias("fields"),
            "updated_at",
        )

    return union_all(run_concurrently(archive.spark, stage_feed, FEEDS.values()))
