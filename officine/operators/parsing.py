"""Parse raw feed file lines into records with named columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, split

from officine.functions.evaluation import evaluate_once
from officine.functions.lines import field_value, decode_line
from officine.schemas import ENCODING


def split_lines(lines: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Decode `line_bytes` and split it on tabs, replacing it with the `fields` array."""
    fields = split(decode_line(col("line_bytes"), encoding), "\t")
    return lines.withColumn("fields", evaluate_once(fields)).drop("line_bytes")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop split lines that are empty or contain only spaces. A line of tabs is not blank."""
    return lines.filter("size(fields) > 1 OR trim(fields[0]) != ''")


def drop_bad_lines(lines: DataFrame, max_fields: Column | int) -> DataFrame:
    """Drop blank lines and lines with more fields than the file's first line. Lines with fewer fields are kept."""
    return drop_blank_lines(lines).filter(size("fields") <= max_fields)


def conform_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `fields` with one column per name in `columns`. Extra fields are dropped and missing ones are null."""
    return lines.withColumns(
        {name: field_value(index) for index, name in enumerate(columns)}
    ).drop("fields")


def add_load_timestamp(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add `updated_at`, a single UTC `TIMESTAMP_NTZ` for the whole load, independent of the session time zone."""
    return records.withColumn(
        "updated_at", expr(f"TIMESTAMP_NTZ '{loaded_at.isoformat()}'")
    )
