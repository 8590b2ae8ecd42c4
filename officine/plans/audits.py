"""Data quality checks for the fetched files and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officine.jobs import cleaning
from officine.reports import (
    feed_checks,
    holder_names,
    overview,
    prices,
    quality,
    schedule,
)
from officine.sources.archive import Archive
from officine.sources.scratch import make_work_path
from officine.sources.store import open_catalogue
from officine.sources.tables import write_table


def feed_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's layout and report the lines that a load would drop."""
    return feed_checks.feed_layout_check(Archive.read(spark, data_dir))


def rejected_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines that loads reject for having too many fields to a quarantine directory."""
    rejected = feed_checks.rejected_lines(Archive.read(spark, data_dir))
    return write_table(rejected, output_dir or make_work_path(spark, "quarantine"))


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each product or pack file."""
    return feed_checks.feed_key_conflicts(Archive.read(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per delivery and per feed using sketches."""
    return feed_checks.approx_feed_coverage(Archive.read(spark, data_dir))


def truncated_deliveries(
    spark: SparkSession, data_dir: str, min_share: float = 0.8
) -> DataFrame:
    """Find deliveries that are much smaller than usual and probably truncated."""
    return feed_checks.truncated_deliveries(
        open_catalogue(spark, data_dir), Archive.read(spark, data_dir), min_share
    )


def feed_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines in each delivery that are not encoded as Latin-1."""
    return feed_checks.feed_encoding_check(Archive.read(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of each child table against the product table."""
    return quality.orphan_audit(open_catalogue(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column for missing values, padding, cardinality and length."""
    return quality.column_profile(open_catalogue(spark, data_dir))


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packs with unparseable, incorrectly parsed or inconsistent prices."""
    return prices.price_audit(open_catalogue(spark, data_dir))


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness, recent failures and size of each table's loads."""
    return overview.load_health(open_catalogue(spark, data_dir))


def missed_refreshes(
    spark: SparkSession, data_dir: str, due_hour: int = schedule.DUE_HOUR
) -> DataFrame:
    """Report whether each table's monthly refresh was on time, was late, failed or never ran."""
    return schedule.missed_refreshes(open_catalogue(spark, data_dir), due_hour)


def publish_clean_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables with cleaned text, and quarantine rows with missing keys, orphans and duplicates."""
    return cleaning.publish_clean_catalogue(
        open_catalogue(spark, data_dir), output_dir or make_work_path(spark, "clean")
    )


def holder_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holder names that differ only in case, accents, whitespace or punctuation."""
    return holder_names.holder_name_variants(open_catalogue(spark, data_dir))


def holder_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of holder names at edit distance 1."""
    return holder_names.holder_name_typos(open_catalogue(spark, data_dir))
