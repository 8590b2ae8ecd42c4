"""Publish the standard reports as JSON for a dashboard or API to serve."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from officine.operators.joins import union_all
from officine.reports import alerts, authorisations, generics, holders, overview, prices
from officine.session import run_concurrently
from officine.sources.catalogue import Catalogue
from officine.sources.files import Files
from officine.sources.releases import ReleaseStore
from officine.sources.tables import create_literal_table, read_json, write_json

STANDARD_REPORTS: dict[str, Callable[[Catalogue], DataFrame]] = {
    report.__name__: report
    for report in (
        overview.overview_kpis,
        holders.holder_generic_ratio,
        holders.holder_generic_split,
        authorisations.authorisations_by_year,
        holders.top_holders,
        holders.top_holder_history,
        authorisations.authorisations_by_form,
        authorisations.authorisations_by_type,
        prices.reimbursement_breakdown,
        prices.price_stats,
        alerts.recent_alerts,
        alerts.alerts_by_type,
        generics.generic_groups,
        overview.load_history,
    )
}


def publish_reports(catalogue: Catalogue, root: str) -> str:
    """Compute all standard reports from a single catalogue snapshot and publish them atomically.

    Each report is written as JSON lines to its own directory in a new release. Readers see the previous release
    until all reports are complete. Returns the release directory.
    """
    with ReleaseStore(catalogue.spark, root).publishing(complete=True) as release_dir:

        def write_report(name: str) -> tuple[str, dict]:
            report_df = STANDARD_REPORTS[name](catalogue)
            write_json(report_df, f"{release_dir}/{name}")
            return name, report_df.schema.jsonValue()

        schemas = dict(
            run_concurrently(catalogue.spark, write_report, STANDARD_REPORTS)
        )
        Files(catalogue.spark).create_text(
            f"{release_dir}/schemas.json", json.dumps(schemas)
        )
    return release_dir


def read_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the reports in the current release, keyed by name."""
    release_dir = ReleaseStore(spark, root).current()
    if release_dir is None:
        raise FileNotFoundError(f"no reports have been published in {root}")
    schemas = json.loads(Files(spark).read_text(f"{release_dir}/schemas.json"))
    return {
        name: read_json(spark, f"{release_dir}/{name}", StructType.fromJson(schema))
        for name, schema in schemas.items()
    }


def count_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Read back each published report and return its row count."""
    reports = read_reports(spark, root)
    zero_counts_df = create_literal_table(
        spark, [(name, 0) for name in reports], "report string, n int"
    )
    tagged_dfs = (
        df.select(lit(name).alias("report"), lit(1).alias("n"))
        for name, df in reports.items()
    )
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("report")
        .agg(F.sum("n").alias("n_rows"))
    )
