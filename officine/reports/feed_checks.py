"""Data quality checks to run on fetched feed files before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    decode,
    expr,
    is_valid_utf8,
    octet_length,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from officine.functions.evaluation import evaluate_once
from officine.functions.fingerprints import row_fingerprint
from officine.functions.lines import field_count, field_value, decode_line
from officine.operators.joins import union_all
from officine.schemas import ENCODING, FEEDS, KEYED_FEEDS, Feed
from officine.sources.archive import Archive
from officine.sources.catalogue import Catalogue
from officine.sources.feeds import MIN_HTTP_ERROR_STATUS


def _build_feed_lookup_sql(values_by_feed: Mapping[str, int]) -> str:
    """Build a SQL CASE expression that maps the `feed` column to its value, or null for an unknown feed."""
    return (
        "CASE feed "
        + " ".join(
            f"WHEN '{name}' THEN {value}" for name, value in values_by_feed.items()
        )
        + " END"
    )


def _count_lines_by_type(lines: DataFrame) -> DataFrame:
    """Compute each delivery's width and line counts by type in one pass, shuffling only a count per line width."""
    counts_by_width = lines.groupBy(
        "delivery_id", field_count(col("line_bytes")).alias("fields")
    ).agg(count("*").alias("n"), F.min("line_id").alias("first_line"))
    first_width = expr("min_by(fields, IF(fields > 0, first_line, NULL))")
    conditions = {
        "n_lines": "true",
        "n_blank": "fields = 0",
        "n_rejected": "fields > file_width",
        "n_short": "fields > 0 AND fields < file_width",
    }
    return (
        counts_by_width.withColumn(
            "file_width", first_width.over(Window.partitionBy("delivery_id"))
        )
        .groupBy("delivery_id", "file_width")
        .agg(
            *(
                expr(f"sum(IF({condition}, n, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def feed_layout_check(archive: Archive) -> DataFrame:
    """Validate each delivery's layout and count the lines that are blank or have too many or too few fields.

    `verdict` is the first match among `failed`, `unknown` (unrecognised feed), `empty`, `narrow` or `wide` (fewer
    or more fields than the feed's schema), and `ok`.
    """
    expected_width = expr(
        _build_feed_lookup_sql({name: len(feed.layout) for name, feed in FEEDS.items()})
    )
    status = col("http_status")
    width = col("file_width")
    verdict = (
        when(status.isNull() | (status >= MIN_HTTP_ERROR_STATUS), "failed")
        .when(expected_width.isNull(), "unknown")
        .when(width.isNull(), "empty")
        .when(width < expected_width, "narrow")
        .when(width > expected_width, "wide")
        .otherwise("ok")
    )
    return (
        archive.deliveries.join(
            _count_lines_by_type(archive.lines), "delivery_id", "left"
        )
        .fillna(0, ["n_lines", "n_blank", "n_rejected", "n_short"])
        .select(
            "delivery_id",
            "feed",
            "n_lines",
            "n_blank",
            width,
            "n_rejected",
            "n_short",
            verdict.alias("verdict"),
        )
    )


def rejected_lines(archive: Archive) -> DataFrame:
    """Return the lines of usable deliveries that a load rejects for having more fields than the file's first line."""
    line = col("line_bytes")
    return (
        archive.described_lines(archive.usable())
        .withColumn("field_count", evaluate_once(field_count(line)))
        .filter("field_count > file_width")
        .select(
            "line_id",
            "delivery_id",
            "feed",
            "file_width",
            "field_count",
            decode_line(line).alias("line_text"),
        )
    )


def feed_key_conflicts(archive: Archive) -> DataFrame:
    """Return the duplicate keys in each product or pack file, with the line that an upsert would keep.

    `n_versions` is 1 for exact duplicates. Records are compared by fingerprint to keep the shuffle small.
    """
    deliveries = archive.usable(KEYED_FEEDS)
    records = union_all(
        archive.records(feed, deliveries).select(
            "delivery_id",
            col(feed.key).alias("key_value"),
            "feed",
            row_fingerprint(*feed.layout).alias("version"),
            "line_id",
        )
        for feed in KEYED_FEEDS
    )
    return (
        records.filter("key_value IS NOT NULL")
        .groupBy("delivery_id", "key_value", "feed", "version")
        .agg(count("*").alias("copies"), F.max("line_id").alias("line_id"))
        .groupBy("delivery_id", "key_value", "feed")
        .agg(
            F.sum("copies").alias("n_records"),
            count("*").alias("n_versions"),
            F.max("line_id").alias("winning_line_id"),
        )
        .filter("n_records > 1")
    )


def approx_feed_coverage(archive: Archive) -> DataFrame:
    """Count records and estimate distinct products per usable delivery, with feed subtotals (null `delivery_id`).

    A theta sketch is built per delivery, and the sketches are unioned per feed. The standard error is 0.8%,
    and counts up to 16,384 are exact.
    """
    precision = 14
    cis = field_value(
        _build_feed_lookup_sql(
            {name: feed.layout.index("cis") for name, feed in FEEDS.items()}
        )
    )
    sketches = (
        archive.kept_lines(archive.usable())
        .groupBy("feed", "delivery_id")
        .agg(
            count("*").alias("n_records"),
            theta_sketch_agg(cis, precision).alias("sketch"),
        )
    )
    return sketches.groupingSets(
        [["feed", "delivery_id"], ["feed"]], "feed", "delivery_id"
    ).agg(
        F.sum("n_records").alias("n_records"),
        theta_sketch_estimate(theta_union_agg("sketch", precision)).alias(
            "approx_products"
        ),
    )


def truncated_deliveries(
    catalogue: Catalogue, archive: Archive, min_share: float = 0.8, lookback: int = 3
) -> DataFrame:
    """Return usable deliveries that are probably truncated, with a record count below `min_share` of the baseline.

    Such a file passes every other check, and loading it as a snapshot would delete the missing rows. The baseline is
    the maximum record count of the previous `lookback` loads. The history starts with the stored table's last load.
    """

    def count_stored_records(feed: Feed) -> DataFrame:
        table = catalogue[feed.name]
        if feed.key:
            table = table.filter(
                col("updated_at") == table.agg(F.max("updated_at")).scalar()
            )
        return table.selectExpr(
            f"'{feed.name}' AS feed", "0 AS load_no", "count(*) AS n_records"
        )

    fetched_counts = (
        archive.kept_lines(archive.usable())
        .groupBy("delivery_id", "feed", "fetched_at", "load_no")
        .agg(count("*").alias("n_records"))
    )
    lookback_window = (
        Window.partitionBy("feed").orderBy("load_no").rowsBetween(-lookback, -1)
    )
    return (
        union_all([fetched_counts, *map(count_stored_records, FEEDS.values())])
        .withColumn("usual_records", F.max("n_records").over(lookback_window))
        .withColumn("share", try_divide("n_records", "usual_records"))
        .filter(col("share") < min_share)
        .drop("load_no")
    )


def feed_encoding_check(archive: Archive) -> DataFrame:
    """Count the lines in each usable delivery that would be corrupted by decoding them as Latin-1.

    `n_utf8` counts non-ASCII lines that are valid UTF-8, which is rare for real Latin-1 text. `n_windows` counts
    the remaining lines that contain a byte that is a control code in Latin-1 but punctuation in Windows-1252.
    """
    line, text = col("line_bytes"), col("text")
    has_non_ascii = octet_length(text) > octet_length(line)
    is_utf8 = is_valid_utf8(line.cast("string"))
    return (
        archive.described_lines(archive.usable())
        .withColumn("text", decode(line, ENCODING))
        .groupBy("delivery_id", "feed")
        .agg(
            count("*").alias("n_lines"),
            count_if(has_non_ascii).alias("n_non_ascii"),
            count_if(has_non_ascii & is_utf8).alias("n_utf8"),
            count_if(~is_utf8 & text.rlike(r"[\x80-\x9F]")).alias("n_windows"),
        )
    )
