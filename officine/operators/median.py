"""Exact medians for groups of any size, with any number of values per group member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, sqrt

from officine.functions.evaluation import evaluate_once
from officine.operators.joins import lookup_join


def sqrt_bucket(value_col: str) -> Column:
    """Bucket by integer square root. Values up to v fall into sqrt(v) buckets of at most 2 * sqrt(v) values each."""
    return floor(sqrt(value_col))


def exact_medians(
    members: DataFrame,
    keys: Sequence[str],
    values: DataFrame,
    member_col: str,
    value_col: str,
) -> DataFrame:
    """Return the count `n` and exact `median` of each group's member values, which must be non-negative integers.

    `members` must hold distinct, non-null rows of `keys` and `member_col`, and `values` holds rows of `member_col`
    and `value_col`. For an even number of values, the median is the mean of the middle two.

    Groups are never joined to all their values, which would be quadratic for a member that has many values and
    belongs to many groups. Instead, a histogram identifies the buckets that contain each group's median, and only
    those are expanded. This also means that no task processes a whole group.
    """
    counts = values.groupBy(member_col, value_col).agg(count("*").alias("weight"))
    counts = counts.withColumn("band", evaluate_once(sqrt_bucket(value_col)))
    total_weight = F.sum("weight").alias("weight")
    contains_median = expr("2 * through >= n AND 2 * (through - weight) <= n")

    group_window = Window.partitionBy(*keys)
    median_buckets = (
        lookup_join(
            members,
            counts.groupBy(member_col, "band").agg(total_weight),
            [member_col],
            "inner",
        )
        .groupBy(*keys, "band")
        .agg(total_weight)
        .withColumns(
            {
                "n": F.sum("weight").over(group_window),
                "through": F.sum("weight").over(group_window.orderBy("band")),
            }
        )
        .filter(contains_median)
        .selectExpr(*keys, "band", "n", "through - weight AS before")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        lookup_join(
            lookup_join(members, median_buckets, keys, "inner"),
            counts,
            [member_col, "band"],
            "inner",
        )
        .groupBy(*median_buckets.columns, value_col)
        .agg(total_weight)
        .withColumn("through", col("before") + F.sum("weight").over(bucket_window))
        .filter(contains_median)
        .groupBy(*keys, "n")
        .agg(avg(value_col).alias("median"))
    )
