"""Change history of the catalogue across fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officine.reports import changes, monthly
from officine.sources.archive import Archive
from officine.sources.scratch import make_work_path
from officine.sources.store import open_catalogue
from officine.sources.tables import write_table


def overview_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end overview counts across the fetch history."""
    return monthly.overview_by_month(
        open_catalogue(spark, data_dir), Archive.read(spark, data_dir)
    )


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, changed or delisted in the latest file."""
    return changes.product_changes(
        open_catalogue(spark, data_dir), Archive.read(spark, data_dir)
    )


def product_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validity periods of each product's status, marketing state and holder (SCD Type 2)."""
    versions = changes.product_versions(Archive.read(spark, data_dir))
    return write_table(
        versions, output_dir or make_work_path(spark, "product-versions")
    )


def holder_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transferred products per previous and new holder."""
    return changes.holder_transfers(
        open_catalogue(spark, data_dir), Archive.read(spark, data_dir)
    )


def pack_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pack price change between fetches."""
    return changes.pack_price_changes(Archive.read(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the added, removed and unchanged rows for each snapshot file."""
    return changes.snapshot_changes(
        open_catalogue(spark, data_dir), Archive.read(spark, data_dir)
    )


def delisted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products and packs that are no longer in the feed."""
    return changes.delisted_entries(open_catalogue(spark, data_dir))
