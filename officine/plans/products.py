"""Product search, listing and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officine.jobs import exports
from officine.reports import prices, records, search
from officine.sources.scratch import make_work_path
from officine.sources.store import open_catalogue
from officine.sources.tables import read_table, write_table


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of results for each search in `user_requests`."""
    return search.answer_search_requests(
        open_catalogue(spark, data_dir), read_table(spark, data_dir, "user_requests")
    )


def rejected_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches in `user_requests` whose limit or offset is out of range."""
    return search.refused_searches(read_table(spark, data_dir, "user_requests"))


def product_detail(
    spark: SparkSession, data_dir: str, cis: str | None = None
) -> DataFrame:
    """Return the nested record for every product, or only for `cis` if given."""
    return records.product_detail(open_catalogue(spark, data_dir), cis)


def requested_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested record for each detail request in `user_requests`."""
    return records.answer_detail_requests(
        open_catalogue(spark, data_dir), read_table(spark, data_dir, "user_requests")
    )


def catalogue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, numbered and paginated in search order."""
    return search.catalogue_pages(open_catalogue(spark, data_dir))


def export_product_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every product as a JSON document, then read the documents back and summarise them."""
    path = output_dir or make_work_path(spark, "product-records")
    exports.write_product_documents(open_catalogue(spark, data_dir), path)
    return exports.summarise_documents(exports.read_product_documents(spark, path))


def export_typed_packs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pack table with prices, rates and dates parsed into typed columns."""
    packs = prices.typed_packs(open_catalogue(spark, data_dir))
    return write_table(packs, output_dir or make_work_path(spark, "typed-packs"))
