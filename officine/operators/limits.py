"""Helpers for top-N reports with a caller-supplied limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def validate_limit(name: str, value: int | None, maximum: int | None = None) -> None:
    """Raise `ValueError` if the limit is negative or exceeds `maximum`. `None` means no limit."""
    if value is None:
        return
    if value < 0:
        raise ValueError(f"{name} must not be negative, got {value}")
    if maximum is not None and value > maximum:
        raise ValueError(f"{name} must be at most {maximum}, got {value}")


def top_n_rows(df: DataFrame, limit: int | None, *order_by: Column | str) -> DataFrame:
    """Return the first `limit` rows in sort order, or all rows for `None`. Each task keeps only its local top N."""
    ordered = df.orderBy(*order_by)
    return ordered if limit is None else ordered.limit(limit)
