"""Build a clean copy of the catalogue for analysis by repairing text and quarantining invalid or duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, struct, when

from officine.functions.fingerprints import row_fingerprint
from officine.functions.keys import random_row_salt
from officine.functions.text import clean_text
from officine.operators.joins import lookup_join, union_all
from officine.schemas import FEEDS, PRODUCTS, Feed
from officine.session import run_concurrently
from officine.sources.catalogue import Catalogue
from officine.sources.releases import ReleaseStore
from officine.sources.scratch import ScratchTable, materialise_partitioned
from officine.sources.tables import table_path

KEPT = "kept"
QUARANTINE = "quarantine"


def publish_clean_catalogue(catalogue: Catalogue, root: str) -> DataFrame:
    """Publish all seven tables as one release under `root`, and return each row's cleaned `fields` and `outcome`.

    Valid rows are cleaned and written to `<table>.parquet`. Rejected rows are written to `quarantine/<table>.parquet`
    with their original values and outcome. The source catalogue is not modified.
    """
    classified_tables = classify_rows(catalogue)
    with ReleaseStore(catalogue.spark, root).publishing(complete=True) as release_dir:

        def publish_table(feed: Feed) -> DataFrame:
            df = materialise_partitioned(
                _clean_rows_with_originals(classified_tables[feed], feed),
                "judged",
                "is_kept",
            )
            valid_df = df.filter("is_kept")
            rejected_df = df.filter("NOT is_kept")
            valid_df.select(*feed.columns).write.parquet(
                table_path(release_dir, feed.name)
            )
            rejected_df.select("stored.*").write.parquet(
                table_path(f"{release_dir}/{QUARANTINE}", feed.name)
            )
            return df.select(
                "table_name",
                "row_key",
                array(*_text_columns(feed)).alias("fields"),
                "outcome",
            )

        return union_all(
            run_concurrently(catalogue.spark, publish_table, classified_tables)
        )


def classify_rows(catalogue: Catalogue) -> dict[Feed, DataFrame]:
    """Label each table's original rows with the first `outcome` that applies to their cleaned values.

    - `no_key`: the product code, or a pack's own code, is missing.
    - `orphan`: the product code has no match in the products table.
    - `repeat`: the row duplicates another remaining row. Products and packs are deduplicated by key, keeping the
      latest row and breaking ties by lowest original key. Other rows are deduplicated on all fields, keeping the
      lowest id.
    - `kept`: none of the above.

    Classification shuffles only keys and fingerprints. Full rows are joined only to the rejected rows, on a unique
    join key.
    """
    rejected_df = _find_rejected_rows(catalogue)

    def classify_table(feed: Feed) -> DataFrame:
        source_df = catalogue[feed.name]
        key_field = feed.schema[0]
        feed_rejected_df = rejected_df.filter(col("table_name") == feed.name)
        outcomes_df = feed_rejected_df.select(
            col("row_key").try_cast(key_field.dataType).alias("_rejected"), "outcome"
        )
        is_keyless = col("_keyless")
        # Rows with missing keys never match and may be numerous, so salt their join key to avoid skew.
        join_key = when(
            is_keyless, random_row_salt().cast(key_field.dataType)
        ).otherwise(col(key_field.name))
        df = source_df.withColumn("_keyless", _is_key_missing(feed)).withColumn(
            "_key", join_key
        )
        df = df.join(
            outcomes_df, (col("_key") == col("_rejected")) & ~is_keyless, "left"
        )
        outcome = when(is_keyless, "no_key").otherwise(coalesce("outcome", lit(KEPT)))
        return df.select(*source_df.columns, outcome.alias("outcome"))

    return {feed: classify_table(feed) for feed in FEEDS.values()}


def _find_rejected_rows(catalogue: Catalogue) -> DataFrame:
    """Return the `table_name`, `row_key` and `outcome` of orphaned and duplicate rows across all tables."""
    dedup_keys_df = union_all(
        _build_dedup_keys(catalogue[feed.name], feed) for feed in FEEDS.values()
    )
    product_keys_df = _clean_rows(catalogue.products, PRODUCTS).select("cis").distinct()
    table = ScratchTable(
        lookup_join(
            dedup_keys_df, product_keys_df.withColumn("known", lit(True)), ["cis"]
        ).drop("cis"),
        "rejects",
    )

    matched_df = table.rows.filter("known")
    dedup_cols = ["table_name", "identity"]
    precedence = struct("age", "id", "row_key")
    groups_df = matched_df.groupBy(*dedup_cols).agg(
        F.min(precedence).alias("winner"), count("*").alias("rivals")
    )
    outcome = "CASE WHEN known IS NULL THEN 'orphan' WHEN row_key != winner.row_key THEN 'repeat' END AS outcome"
    outcomes_df = lookup_join(
        table.rows, groups_df.filter("rivals > 1"), dedup_cols
    ).selectExpr("table_name", "row_key", outcome)
    table.replace(outcomes_df.filter("outcome IS NOT NULL"))
    return table.rows


def _build_dedup_keys(source_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the product code, deduplication key (`identity`) and sort key (`age` or `id`) of fully keyed rows."""
    dedup_key = row_fingerprint(feed.key) if feed.key else row_fingerprint(*feed.layout)
    sort_key = (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - updated_at AS age")
        if feed.key
        else col("id")
    )
    cleaned_df = _clean_rows(source_df.filter(~_is_key_missing(feed)), feed)
    return cleaned_df.select(
        "table_name", "row_key", "cis", dedup_key.alias("identity"), sort_key
    )


def _clean_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Clean the text columns, and add `table_name` and `row_key` (the original value of the first column)."""
    lineage_cols = {
        "table_name": lit(feed.name),
        "row_key": col(feed.columns[0]).cast("string"),
    }
    return df.withColumns(lineage_cols).withColumns(
        {name: clean_text(col(name)) for name in feed.layout}
    )


def _clean_rows_with_originals(classified_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean rows and add `is_kept`, preserving the original values of rejected rows in the `stored` struct."""
    is_kept = col("outcome") == KEPT
    original_row = when(~is_kept, struct(*classified_df.columns))
    return _clean_rows(
        classified_df.withColumns({"stored": original_row, "is_kept": is_kept}), feed
    )


def _is_key_missing(feed: Feed) -> Column:
    return clean_text(col("cis")).isNull() | clean_text(col(feed.key or "cis")).isNull()


def _text_columns(feed: Feed) -> list[str]:
    return [name for name in feed.columns if name in feed.layout]
