"""Parse numbers and dates from feed text. Invalid input returns null unless noted otherwise, and never fails a job."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    signum,
    substring,
    when,
)

PRICE_TYPE = "decimal(11,2)"

_YEAR_FROM_1900 = "(?:19|[2-9][0-9])[0-9]{2}"
_NUMERIC_PREFIX = r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_MAX_AMOUNT = 1e15


def year_suffix(date_text: Column) -> Column:
    """Return the last four characters if they are all digits. The rest of the date is not validated."""
    suffix = substring(date_text, -4, 4)
    return when(suffix.rlike("[0-9]{4}"), suffix)


def slashed_date(text: Column) -> Column:
    """Parse a DD/MM/YYYY date. Returns null if it is invalid or before 1900."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR_FROM_1900}\z"),
        iso_date.try_cast("date"),
    )


def compact_date(text: Column) -> Column:
    """Parse a YYYYMMDD date. Returns null if it is invalid or before 1900."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(
        text.rlike(rf"\A{_YEAR_FROM_1900}[0-9]{{4}}\z"), iso_date.try_cast("date")
    )


def rate_pct(label: Column) -> Column:
    """Extract the percentage from a reimbursement label such as `65%` or `65 %`."""
    return regexp_extract(label, r"\A([0-9]{1,3}) ?%\z", 1).try_cast("int")


def is_price(text: Column) -> Column:
    """Check whether text matches the publisher's price format: `12,50`, or `1,234,56` with a thousands separator."""
    return text.rlike(r"\A[0-9]{1,6}(?:,[0-9]{3})?,[0-9]{2}\z")


def price_cents(text: Column) -> Column:
    """Parse a well-formed price as integer cents, for exact sorting and summing."""
    return when(is_price(text), replace(text, lit(",")).try_cast("long"))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal price."""
    return (cents.cast("decimal(11,0)") * lit(Decimal("0.01"))).cast(PRICE_TYPE)


def price(text: Column) -> Column:
    """Parse a well-formed price as a decimal. The last comma is the decimal separator."""
    return from_cents(price_cents(text))


def lenient_amount(text: Column) -> Column:
    """Parse the numeric prefix of text, treating commas as decimal points. Returns 0 if there is none.

    Keeps six decimal places. Amounts are clamped to +/-10^15 so that sums cannot overflow.
    """
    decimal_type = "decimal(22,6)"
    numeric_prefix = regexp_extract(
        replace(text, lit(","), lit(".")), _NUMERIC_PREFIX, 1
    )
    approx_value = numeric_prefix.try_cast("double")
    return (
        when(
            F.abs(approx_value) > _MAX_AMOUNT,
            (signum(approx_value) * _MAX_AMOUNT).cast(decimal_type),
        )
        .when(F.abs(approx_value) >= 1e-7, numeric_prefix.try_cast(decimal_type))
        .otherwise(lit(0).cast(decimal_type))
    )


def rounded_ratio(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide an integer or decimal by a positive count. Returns a double, rounded once, half away from zero."""
    scale = 10**decimals
    scaled_quotient = call_function(
        "div", F.abs(dividend) * (2 * scale) + divisor, divisor * 2
    )
    return when(dividend < 0, -scaled_quotient).otherwise(scaled_quotient) / scale
