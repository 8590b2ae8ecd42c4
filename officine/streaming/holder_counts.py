"""Product counts per holder, updated as products are added or change holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from officine.jobs.intake import Intake
from officine.operators.loading import upsert_by_key
from officine.reports.terms import is_marketed, filter_named_holders
from officine.schemas import PRODUCTS
from officine.sources.releases import ReleaseStore
from officine.sources.tables import write_table
from officine.streaming.arrivals import process_feed_batches

COUNTS_SCHEMA = "titulaire string, nb long, commercialises long"


def track_holder_counts(products: DataFrame, landing_dir: str, output_dir: str) -> None:
    """Update the counts in `output_dir` from newly landed product files, using `products` as the initial state.

    Each release stores the product-to-holder mapping alongside the counts. The next batch needs it to remove a
    product from its previous holder's count.
    """
    spark = products.sparkSession
    releases = ReleaseStore(spark, output_dir)
    initial_state = products.filter("cis IS NOT NULL").select(
        "cis", "titulaire", is_marketed().alias("marketed")
    )

    def write_batch(backlog: Intake, release_dir: str) -> None:
        state = (
            releases.read(initial_state.schema, "owners")
            if releases.last_number() > 0
            else initial_state
        )
        updates = (
            backlog.records()
            .filter("cis IS NOT NULL")
            .withColumn("marketed", is_marketed())
        )
        _write_counts(
            write_table(upsert_by_key(state, updates, "cis"), f"{release_dir}/owners"),
            release_dir,
        )

    process_feed_batches(
        spark, PRODUCTS, landing_dir, output_dir, write_batch, complete=True
    )
    if releases.current() is None:
        with releases.publishing(0, complete=True) as release_dir:
            _write_counts(initial_state, release_dir)


def read_holder_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the total and marketed product counts per holder as of the latest batch."""
    return ReleaseStore(spark, output_dir).read(COUNTS_SCHEMA, "counts")


def _write_counts(product_holders: DataFrame, release_dir: str) -> None:
    counts = (
        filter_named_holders(product_holders)
        .groupBy("titulaire")
        .agg(count("*").alias("nb"), count_if("marketed").alias("commercialises"))
    )
    counts.write.parquet(f"{release_dir}/counts")
