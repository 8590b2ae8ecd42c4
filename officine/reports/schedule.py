"""Check the load log against the monthly refresh schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from officine.operators.joins import union_all
from officine.schemas import FEEDS, OK
from officine.sources.catalogue import Catalogue

DUE_HOUR = 7


def missed_refreshes(catalogue: Catalogue, due_hour: int = DUE_HOUR) -> DataFrame:
    """Classify each table's monthly refresh as `on_time`, `late`, `failed` or `missed`.

    A refresh is due on the first of the month at `due_hour` UTC, and each attempt is assigned to the most recently
    due refresh. A refresh is on time if a load succeeded on its due date. The output covers every month from the
    first attempt on any table to the last, including months with no attempts.
    """
    if due_hour not in range(24):
        raise ValueError(f"due_hour must be from 0 to 23, got {due_hour}")
    month = expr(f"trunc(date(executed_at - INTERVAL {due_hour} HOURS), 'month')")
    attempts = catalogue.log.filter(col("table_name").isin(list(FEEDS))).withColumn(
        "month", month
    )
    schedule = (
        attempts.agg(
            expr("sequence(min(month), max(month), INTERVAL 1 MONTH) AS months")
        )
        .select(explode("months").alias("month"))
        .withColumn("table_name", explode(lit(list(FEEDS))))
    )
    outcome = (
        when(col("n_attempts") == 0, "missed")
        .when(col("first_loaded_at").isNull(), "failed")
        .when(col("first_loaded_at").cast("date") == col("month"), "on_time")
        .otherwise("late")
    )
    return (
        union_all([schedule, attempts])
        .groupBy("table_name", "month")
        .agg(
            count("executed_at").alias("n_attempts"),
            F.min(when(col("status") == OK, col("executed_at"))).alias(
                "first_loaded_at"
            ),
        )
        .withColumn(
            "due_at",
            expr(f"make_timestamp_ntz(year(month), month(month), 1, {due_hour}, 0, 0)"),
        )
        .select(
            "table_name",
            "due_at",
            "n_attempts",
            "first_loaded_at",
            outcome.alias("outcome"),
        )
    )
