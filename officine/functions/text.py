"""Column expressions for text matching and normalisation."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    encode,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    translate,
    try_validate_utf8,
    when,
)

from officine.schemas import ENCODING

# Accented uppercase Latin-1 letters that have an ASCII equivalent, and those equivalents.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"

# Bytes that are control codes in Latin-1 but printable characters in Windows-1252.
_WINDOWS_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if bytes([byte]).decode("cp1252", "ignore")
)


def is_non_empty(text: Column) -> Column:
    """Check that text is neither null nor empty. Whitespace-only values count as non-empty."""
    return text.isNotNull() & (text != "")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so `É` and `é` remain distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_pattern(lowered_text: Column, pattern: str) -> Column:
    """Check whether text already normalised with `lower_ascii` contains a LIKE-style pattern.

    `%` matches any sequence of characters and `_` matches exactly one. There is no escape character.
    """
    lowered_pattern = pattern.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    segments = [segment for segment in lowered_pattern.split("%") if segment]
    if len(segments) == 1 and "_" not in segments[0]:
        return lowered_text.contains(segments[0])
    # Atomic groups commit to each segment's earliest match, avoiding catastrophic backtracking with many wildcards.
    atomic_groups = (
        "(?>.*?" + ".".join(map(re.escape, segment.split("_"))) + ")"
        for segment in segments
    )
    return lowered_text.rlike(r"(?s)\A" + "".join(atomic_groups))


def to_unaccented_upper(text: Column) -> Column:
    """Convert lowercase and accented Latin letters to uppercase ASCII."""
    return translate(
        text,
        string.ascii_lowercase + ACCENTED + ACCENTED.lower(),
        string.ascii_uppercase + UNACCENTED * 2,
    )


def name_key(name: Column) -> Column:
    """Normalise a name to an uppercase matching key without accents, spaces or punctuation."""
    return regexp_replace(to_unaccented_upper(name), "[^A-Z0-9]+", "")


def repair_encoding(text: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1, which turns `É` into two other characters."""
    repaired = try_validate_utf8(encode(text, ENCODING).cast("string"))
    return coalesce(when(~text.rlike(r"[^\x00-\xFF]"), repaired), text)


def clean_text(text: Column) -> Column:
    """Repair UTF-8 or Windows-1252 text decoded as Latin-1, and trim regular and non-breaking spaces.

    Returns null if the result is empty.
    """
    repaired = translate(
        repair_encoding(text),
        _WINDOWS_BYTES.decode(ENCODING),
        _WINDOWS_BYTES.decode("cp1252"),
    )
    # Both decoding errors produce a character in this range, so most values can skip the repair.
    may_need_repair = (octet_length(text) != length(text)) & text.rlike(r"[\x80-\xBF]")
    trimmed = btrim(
        when(may_need_repair, repaired).otherwise(text), lit(" \N{NO-BREAK SPACE}")
    )
    return nullif(trimmed, lit(""))


def link_target(html: Column) -> Column:
    """Extract the first properly quoted `href` value from HTML, verbatim. Returns null if there is none."""
    attribute = regexp_substr(html, lit("""(?i)href=(?:"[^"]*"|'[^']*')"""))
    return regexp_extract(attribute, r"(?s)=.(.*).", 1)


def words(text: Column) -> Column:
    """Tokenise text into lowercase words, dropping markup, digits and punctuation."""
    return regexp_extract_all(_normalise_html_text(text), lit(r"\p{L}+"), 0)


def phrases(text: Column) -> Column:
    """Extract all lowercase bigrams whose words are separated by a single space."""
    bigram_pattern = r"(?=(\p{L}++ \p{L}+))?\p{L}+"
    return array_remove(
        regexp_extract_all(_normalise_html_text(text), lit(bigram_pattern), 1), ""
    )


def _normalise_html_text(text: Column) -> Column:
    return regexp_replace(lower(text), "</?[a-z][^<>]*>", ".")
