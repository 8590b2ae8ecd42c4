"""Reports on current benefit grades and the grades in effect at pack launch.

Assessments without a product code or a valid date are ignored. Ties on date go to the highest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last, lit

from officine.functions.evaluation import evaluate_once
from officine.functions.values import compact_date, rate_pct, slashed_date
from officine.operators.joins import salted_lookup_join, union_all
from officine.sources.catalogue import Catalogue


def _select_opinions(assessments: DataFrame, grade_col: str) -> DataFrame:
    """Select `cis` and an `opinion` struct of (day, id, grade), which sorts chronologically."""
    opinion_date = evaluate_once(compact_date(col("date_avis_commission")))
    return (
        assessments.withColumn("day", opinion_date)
        .filter("cis IS NOT NULL AND day IS NOT NULL")
        .selectExpr("cis", f"struct(day, id, {grade_col} AS grade) AS opinion")
    )


def latest_assessments(catalogue: Catalogue) -> DataFrame:
    """Return each assessed product's latest benefit and added-benefit grades. Null grades are not forward-filled."""
    opinions = union_all(
        [
            _select_opinions(catalogue.benefit, "valeur_smr").toDF("cis", "smr"),
            _select_opinions(catalogue.added_benefit, "valeur_asmr").toDF(
                "cis", "asmr"
            ),
        ]
    )
    return (
        opinions.groupBy("cis")
        .agg(F.max("smr").alias("smr"), F.max("asmr").alias("asmr"))
        .select("cis", "smr.day", "smr.grade", "asmr.day", "asmr.grade")
        .toDF("cis", "smr_date", "valeur_smr", "asmr_date", "valeur_asmr")
    )


def benefit_at_pack_launch(catalogue: Catalogue) -> DataFrame:
    """Return every pack with the benefit assessment in effect on its declaration date.

    This as-of join unions launches and assessments into one row per product and date, then forward-fills the
    latest opinion. This avoids a many-to-many join and bounds each window partition by the number of distinct dates.
    """
    declared_on = evaluate_once(slashed_date(col("date_declaration_commercialisation")))
    packs = catalogue.packs.select(
        "cip13", "cis", "taux_remboursement", declared_on.alias("declared_on")
    )
    launches = packs.filter("cis IS NOT NULL AND declared_on IS NOT NULL").withColumn(
        "launch", lit(True)
    )
    opinions = _select_opinions(catalogue.benefit, "valeur_smr").withColumn(
        "declared_on", col("opinion.day")
    )
    fill_window = (
        Window.partitionBy("cis")
        .orderBy("declared_on")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    opinions_at_launch = (
        union_all([launches, opinions])
        .groupBy("cis", "declared_on")
        .agg(F.max("opinion").alias("opinion"), F.max("launch").alias("launch"))
        .withColumn("opinion", last("opinion", ignorenulls=True).over(fill_window))
        .filter("launch AND opinion IS NOT NULL")
    )
    return salted_lookup_join(
        packs, opinions_at_launch, ["cis", "declared_on"]
    ).selectExpr(
        *packs.columns,
        "opinion.id AS smr_id",
        "opinion.day AS smr_date",
        "opinion.grade AS valeur_smr",
    )


def benefit_by_reimbursement(catalogue: Catalogue) -> DataFrame:
    """Count packs and products per current benefit grade and reimbursement rate, with the share of the grade's packs."""
    grades = (
        _select_opinions(catalogue.benefit, "valeur_smr")
        .groupBy("cis")
        .agg(expr("max(opinion).grade AS valeur_smr"))
    )
    rates = catalogue.packs.groupBy(
        "cis", rate_pct(col("taux_remboursement")).alias("rate_pct")
    ).count()
    pack_count = col("nb_presentations")
    return (
        rates.join(grades, "cis")
        .groupBy("valeur_smr", "rate_pct")
        .agg(
            F.sum("count").alias("nb_presentations"), count("*").alias("nb_medicaments")
        )
        .withColumn(
            "grade_share",
            pack_count / F.sum(pack_count).over(Window.partitionBy("valeur_smr")),
        )
    )
