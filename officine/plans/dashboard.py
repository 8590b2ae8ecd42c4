"""Standard dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officine.jobs import publish
from officine.reports import alerts, authorisations, generics, holders, overview, prices
from officine.sources.scratch import make_work_path
from officine.sources.store import open_catalogue


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's seven headline figures."""
    return overview.overview_kpis(open_catalogue(spark, data_dir))


def holder_generic_ratio(
    spark: SparkSession, data_dir: str, top: int | None = 30
) -> DataFrame:
    """Return the largest holders and the share of their products in generic groups."""
    return holders.holder_generic_ratio(open_catalogue(spark, data_dir), top)


def holder_generic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holders and products inside and outside generic groups."""
    return holders.holder_generic_split(open_catalogue(spark, data_dir))


def authorisations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authorisations per year since 1990."""
    return authorisations.authorisations_by_year(open_catalogue(spark, data_dir))


def top_holders(spark: SparkSession, data_dir: str, top: int | None = 10) -> DataFrame:
    """Return the holders with the most products."""
    return holders.top_holders(open_catalogue(spark, data_dir), top)


def top_holder_history(
    spark: SparkSession, data_dir: str, top: int | None = 10
) -> DataFrame:
    """Count yearly authorisations for the largest holders since 1995."""
    return holders.top_holder_history(open_catalogue(spark, data_dir), top)


def authorisations_by_form(
    spark: SparkSession, data_dir: str, top: int | None = 20
) -> DataFrame:
    """Return the most common pharmaceutical forms."""
    return authorisations.authorisations_by_form(open_catalogue(spark, data_dir), top)


def authorisations_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per authorisation procedure and status."""
    return authorisations.authorisations_by_type(open_catalogue(spark, data_dir))


def reimbursement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packs and products per reimbursement rate."""
    return prices.reimbursement_breakdown(open_catalogue(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum price per reimbursement rate."""
    return prices.price_stats(open_catalogue(spark, data_dir))


def recent_alerts(
    spark: SparkSession, data_dir: str, limit: int | None = 100
) -> DataFrame:
    """Return the latest safety alerts with their products."""
    return alerts.recent_alerts(open_catalogue(spark, data_dir), limit)


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count safety alerts per type."""
    return alerts.alerts_by_type(open_catalogue(spark, data_dir))


def generic_groups(
    spark: SparkSession, data_dir: str, limit: int | None = 50
) -> DataFrame:
    """Return the largest generic groups with their holders."""
    return generics.generic_groups(open_catalogue(spark, data_dir), limit)


def load_history(
    spark: SparkSession, data_dir: str, limit: int | None = 50
) -> DataFrame:
    """Return the latest load log entries."""
    return overview.load_history(open_catalogue(spark, data_dir), limit)


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all standard reports together as JSON, and return the row count of each."""
    root = output_dir or make_work_path(spark, "reports")
    publish.publish_reports(open_catalogue(spark, data_dir), root)
    return publish.count_report_rows(spark, root)
