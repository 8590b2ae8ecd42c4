"""Analyses of holders, substances, generics, prices, assessments and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officine.reports import (
    alerts,
    assessments,
    authorisations,
    generics,
    holders,
    prices,
    substances,
)
from officine.sources.store import open_catalogue


def holder_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each holder's products, packs, substances, generic groups and alerts."""
    return holders.holder_scorecard(open_catalogue(spark, data_dir))


def holder_yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each holder's yearly authorisations, with rank, share and running total."""
    return holders.holder_yearly_ranking(open_catalogue(spark, data_dir))


def authorisation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and holders by year, procedure and form, with all subtotals."""
    return authorisations.authorisation_totals(open_catalogue(spark, data_dir))


def administration_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and holders per route of administration."""
    return authorisations.administration_routes(open_catalogue(spark, data_dir))


def substance_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the supply concentration of each active substance."""
    return substances.substance_supply(open_catalogue(spark, data_dir))


def substance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of active substances that co-occur in products, with their lift."""
    return substances.substance_pairs(open_catalogue(spark, data_dir))


def substance_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of substances in combination products."""
    return substances.substance_centrality(open_catalogue(spark, data_dir))


def approx_frequent_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the substances in at least one percent of composition rows using a sketch."""
    return substances.approx_frequent_substances(open_catalogue(spark, data_dir))


def equivalent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with the same form, substances and doses."""
    return substances.equivalent_products(open_catalogue(spark, data_dir))


def generic_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median prices of generics and originators in each group."""
    return generics.generic_price_gap(open_catalogue(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packs priced a factor of ten above or below their group's median."""
    return generics.price_outliers(open_catalogue(spark, data_dir))


def generic_entry_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first generic entry for each originator."""
    return generics.generic_entry_delay(open_catalogue(spark, data_dir))


def generic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge generic groups that share products into connected components."""
    return generics.generic_families(open_catalogue(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per reimbursement rate using a sketch."""
    return prices.approx_price_quantiles(open_catalogue(spark, data_dir))


def latest_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current benefit and added-benefit grades."""
    return assessments.latest_assessments(open_catalogue(spark, data_dir))


def benefit_at_pack_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benefit grade as of each pack's declaration date."""
    return assessments.benefit_at_pack_launch(open_catalogue(spark, data_dir))


def benefit_by_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate current benefit grades and reimbursement rates."""
    return assessments.benefit_by_reimbursement(open_catalogue(spark, data_dir))


def alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products and holders affected by each safety notice."""
    return alerts.alert_notices(open_catalogue(spark, data_dir))


def withdrawal_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that a withdrawal may affect through shared generic groups."""
    return alerts.withdrawal_reach(open_catalogue(spark, data_dir))
