"""Helpers for controlling where Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive expression. Use as a top-level `select` column.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection. A generator
    acts as a barrier, because the optimiser cannot push a filter on its output column below it.
    """
    return explode(array(expr))
