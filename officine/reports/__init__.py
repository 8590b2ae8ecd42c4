"""Reports on the catalogue. Each takes a `Catalogue` or an `Archive` and returns a DataFrame.

String comparisons are sensitive to case, accents and whitespace. Ties are broken by code point, nulls first.
"""
