"""Cluster holders into segments with similar portfolios, such as generic manufacturers and originators."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from officine.operators.joins import union_all
from officine.reports.holders import MIN_PORTFOLIO_SIZE
from officine.reports.terms import is_marketed, is_reimbursed, filter_named_holders
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import materialise

PROFILE_FEATURES = ("marketed", "generic", "reimbursed", "alert")
SHARE_COLUMNS = tuple(f"{feature}_share" for feature in PROFILE_FEATURES)


def holder_profiles(catalogue: Catalogue) -> DataFrame:
    """Return the share of each holder's products that are marketed, generic, reimbursed or subject to an alert.

    Holders with fewer than `MIN_PORTFOLIO_SIZE` products are excluded.
    """
    sources = {
        "generic": catalogue.memberships,
        "reimbursed": catalogue.packs.filter(is_reimbursed()),
        "alert": catalogue.alerts,
    }
    flags = (
        union_all(
            df.selectExpr("cis", f"true AS {feature}")
            for feature, df in sources.items()
        )
        .groupBy("cis")
        .agg(*(F.max(feature).alias(feature) for feature in sources))
    )
    return (
        filter_named_holders(catalogue.products)
        .filter("cis IS NOT NULL")
        .select("cis", "titulaire", is_marketed().alias("marketed"))
        .join(flags, "cis", "left")
        .groupBy("titulaire")
        .agg(
            count("*").alias("nb_medicaments"),
            *(
                expr(f"count_if({feature}) / count(*) AS {share}")
                for feature, share in zip(PROFILE_FEATURES, SHARE_COLUMNS)
            ),
        )
        .filter(col("nb_medicaments") >= MIN_PORTFOLIO_SIZE)
    )


def holder_segments(
    catalogue: Catalogue, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return `holder_profiles` with a k-means `segment`. Holders are weighted equally and features are not scaled."""
    profiles = materialise(holder_profiles(catalogue), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    # Many small holders have identical profiles, so fit on the distinct profiles, weighted by count.
    points = assembler.transform(profiles.groupBy(*SHARE_COLUMNS).count())
    # The default solver fails if it ends up with fewer centroids than segments.
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=100,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
    return kmeans.fit(points).transform(assembler.transform(profiles)).drop("features")
