"""Assign consecutive row numbers without moving all rows to a single partition.

Each task numbers its own block of rows. Per-block row counts then give the offset to add to each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from officine.operators.joins import broadcast_if_small
from officine.sources.scratch import materialise


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1, ascending by the `order_by` columns with nulls first.

    Numbering restarts for each value of the `per` columns, which must be low-cardinality and non-null. Tied rows get
    consecutive numbers. Large groups and ties are spread across as many tasks as needed. `df` must come from a scan,
    so that a retried task partitions its rows deterministically.
    """
    ranked = (
        df.withColumn("_tie", monotonically_increasing_id())
        .repartitionByRange(*per, *order_by, "_tie")
        .sortWithinPartitions(*per, *order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_block"),
            monotonically_increasing_id().alias(output_col),
        )
    )
    return _apply_block_offsets(
        materialise(ranked, "sorted"), per, ["_block"], output_col, 0
    ).drop("_block")


def number_in_scan_order(
    df: DataFrame,
    block_cols: Sequence[str],
    output_col: str,
    start: int = 0,
    per: Sequence[str] = (),
) -> DataFrame:
    """Number rows from `start + 1` in file scan order, without a shuffle.

    `block_cols` must identify each row's file split and sort in file order. `df` may have been filtered and
    projected since the scan, but not shuffled. It is scanned twice, so read it with `pin_file_splits`.
    """
    return _apply_block_offsets(
        df.withColumn(output_col, monotonically_increasing_id()),
        per,
        block_cols,
        output_col,
        start,
    )


def _apply_block_offsets(
    df: DataFrame,
    per: Sequence[str],
    block_cols: Sequence[str],
    id_col: str,
    start: int,
) -> DataFrame:
    """Offset row numbers that are consecutive within each block so that they are consecutive across blocks."""
    keys = [*per, *block_cols]
    stats = df.groupBy(*keys).agg(
        F.min(id_col).alias("_first"),
        F.max(id_col).alias("_last"),
        count("*").alias("_n"),
    )
    running_window = (
        Window.partitionBy(*per)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_if_gapless = when(
        expr("_last - _first + 1 = _n"),
        start + F.sum("_n").over(running_window) - col("_last"),
    )
    observation = Observation()
    metrics = [count("*").alias("blocks"), count("_shift").alias("gapless")]
    offsets = materialise(
        stats.select(*keys, offset_if_gapless.alias("_shift")).observe(
            observation, *metrics
        ),
        "shifts",
    )
    n_blocks = observation.get["blocks"]
    n_gapless = observation.get["gapless"]
    if n_gapless < n_blocks:
        raise ValueError("rows must be numbered before they are shuffled")
    offset = coalesce(
        "_shift", raise_error("the input changed while it was being numbered")
    )
    with_offsets = df.join(broadcast_if_small(offsets, n_blocks), keys, "left")
    return with_offsets.withColumn(id_col, col(id_col) + offset).select(*df.columns)
