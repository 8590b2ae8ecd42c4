"""Document fingerprints as a homomorphic multiset hash (Bellare and Micciancio, 1997), using only column expressions.

Each paragraph (non-empty line) is hashed to a high-dimensional vector. A fingerprint is the lane-wise sum of these
vectors modulo 2^32. It therefore depends on paragraph counts but not on their order, and can be updated
incrementally by adding or subtracting a paragraph's vector, without reading the rest of the text.

A paragraph's lane values are zero-centred and use 16 of the 32 bits. This also makes a fingerprint a random
projection of the paragraph counts, so `estimate_cosine_similarity` does not need the text either. The hash is not
designed to resist adversarial input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    lpad,
    md5,
    shiftleft,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 128


def _wrap_int32(lane: Column) -> Column:
    """Wrap a long to a signed int, modulo 2^32."""
    return shiftright(shiftleft(lane, 32), 32).cast("int")


def _accumulate(initial: Column, text: Column, sign: int) -> Column:
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")

    def add_digest(acc: Column, digest: Column) -> Column:
        return transform(
            acc,
            lambda total, lane: total + sign * shiftright(xxhash64(lane, digest), 48),
        )

    digests = transform(paragraphs, lambda paragraph: unhex(md5(paragraph)))
    return aggregate(
        digests,
        initial.cast("array<long>"),
        add_digest,
        lambda acc: transform(acc, _wrap_int32),
    )


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """Compute the fingerprint of a full text as an array of ints. Null and empty texts hash to all zeros."""
    return add_paragraphs(array_repeat(lit(0), lanes), text)


def add_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Add the paragraphs of a text to a fingerprint."""
    return _accumulate(lanes, paragraphs, 1)


def delete(lanes: Column, paragraphs: Column) -> Column:
    """Remove the paragraphs of a text from a fingerprint. This inverts `add_paragraphs` and commutes with it."""
    return _accumulate(lanes, paragraphs, -1)


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, in [0, 1] with an error of about 1 / sqrt(lanes).

    Equal fingerprints give exactly 1. An empty text has a similarity of 0 with any non-empty text.
    """

    def dot(u: Column, v: Column) -> Column:
        return aggregate(
            zip_with(u, v, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    hex_lanes = transform(
        lanes,
        lambda lane: lpad(F.hex(lane.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return lower(array_join(hex_lanes, ""))


def fingerprint_documents(
    docs: DataFrame, text: str = "text", lanes: int = LANES
) -> DataFrame:
    """Add the `fingerprint` of each full text, regardless of length. Null and empty texts hash to all zeros.

    Rows are hashed independently, so duplicate rows get equal fingerprints and empty input gives empty output. Other
    columns, including nulls, are preserved, but an existing `fingerprint` column is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(col(text), lanes))


def combine_fingerprints(
    df: DataFrame, keys: Sequence[str] = (), lanes: int = LANES
) -> DataFrame:
    """Sum fingerprints lane-wise into one `fingerprint` per group, such as a shard or a whole corpus."""
    lane_sums = (
        coalesce(F.sum(col("fingerprint")[lane]), lit(0)) for lane in range(lanes)
    )
    totals = df.groupBy(*keys).agg(array(*lane_sums).alias("fingerprint"))
    return totals.withColumn("fingerprint", transform("fingerprint", _wrap_int32))
