"""Machine learning on the catalogue: prediction, clustering, topic modelling and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officine.models import companies, competitors, opinions, packs, segments, topics
from officine.sources.archive import Archive
from officine.sources.store import open_catalogue


def predict_reimbursement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the reimbursement rate of each pack."""
    return packs.predict_reimbursement_rate(open_catalogue(spark, data_dir))


def predict_pack_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each pack."""
    return packs.predict_pack_price(open_catalogue(spark, data_dir))


def classify_benefit_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each opinion's benefit grade from its text."""
    return opinions.classify_benefit_opinions(open_catalogue(spark, data_dir))


def assessment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the topics of each opinion."""
    return topics.assessment_topics(open_catalogue(spark, data_dir))


def holder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster holders into five segments with similar portfolios."""
    return segments.holder_segments(open_catalogue(spark, data_dir))


def closest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holder's five closest competitors by the similarity of their substance sets."""
    return competitors.closest_competitors(open_catalogue(spark, data_dir))


def resolve_holder_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelt, renamed and joint holder names to companies (entity resolution)."""
    return companies.resolve_holder_companies(
        open_catalogue(spark, data_dir), Archive.read(spark, data_dir)
    )
