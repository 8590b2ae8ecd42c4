"""Column expressions for parsing feed lines. The format has no header or quoting, and values are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    endswith,
    expr,
    lit,
    octet_length,
    replace,
    when,
)

from officine.schemas import ENCODING

# Values parsed as null: the empty string and the default pandas NA markers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def field_count(line_bytes: Column) -> Column:
    """Count tab-separated fields without decoding the line. Returns 0 if the line is empty or only spaces."""
    raw_line = line_bytes.cast("string")
    is_blank = ~raw_line.contains("\t") & raw_line.rlike(r"\A *\r?\z")
    return when(is_blank, 0).otherwise(
        octet_length(raw_line) - octet_length(replace(raw_line, lit("\t"))) + 1
    )


def decode_line(line_bytes: Column, encoding: str = ENCODING) -> Column:
    """Decode a line, stripping the trailing carriage return of a CRLF line ending."""
    length = octet_length(line_bytes) - endswith(line_bytes, lit(b"\r")).cast("int")
    return decode(line_bytes.substr(lit(1), length), encoding)


def field_value(index: int | str) -> Column:
    """Return `fields[index]`, or null if it is missing or in `NULL_TOKENS`. `index` may be a SQL expression."""
    field = f"get(fields, {index})"
    max_length = max(map(len, NULL_TOKENS))
    tokens = ",".join(NULL_TOKENS)
    return expr(
        f"IF(octet_length({field}) <= {max_length} AND find_in_set({field}, '{tokens}') > 0, NULL, {field})"
    )
