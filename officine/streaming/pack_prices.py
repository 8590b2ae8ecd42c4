"""Current pack prices from files that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from officine.jobs.intake import Intake
from officine.operators.joins import union_all
from officine.schemas import PACKS
from officine.sources.releases import ReleaseStore
from officine.streaming.arrivals import process_feed_batches

VALUE_COLUMNS = ("cis", "taux_remboursement", "prix_sans_honoraires")
STATE_SCHEMA = """
    cip13 string, cis string, taux_remboursement string, prix_sans_honoraires string,
    updated_at timestamp_ntz, delivery_id long, first_seen timestamp_ntz, n_deliveries long
"""


def track_pack_prices(spark: SparkSession, landing_dir: str, output_dir: str) -> None:
    """Merge newly landed pack files into the table of current prices in `output_dir`."""

    def write_batch(backlog: Intake, release_dir: str) -> None:
        state = ReleaseStore(spark, output_dir).read(STATE_SCHEMA)
        merge_prices(state, backlog.records()).write.parquet(release_dir)

    process_feed_batches(
        spark, PACKS, landing_dir, output_dir, write_batch, complete=True
    )


def read_pack_prices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each pack's latest fetched values, first fetch time and delivery count."""
    return ReleaseStore(spark, output_dir).read(STATE_SCHEMA).drop("delivery_id")


def merge_prices(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge records from any number of loads into the state.

    The state tracks which fetch each row came from, so a late file only overwrites older values. No watermark is
    needed, and late files are never dropped.
    """
    latest_columns = [
        f"latest.{name}" for name in (*VALUE_COLUMNS, "updated_at", "delivery_id")
    ]
    return (
        union_all([state, updates.filter("cip13 IS NOT NULL")])
        .groupBy("cip13")
        .agg(
            F.max(
                struct("updated_at", "delivery_id", "block", "line_id", *VALUE_COLUMNS)
            ).alias("latest"),
            expr("min(coalesce(first_seen, updated_at)) AS first_seen"),
            expr(
                "coalesce(max(n_deliveries), 0) + count(DISTINCT load_no) AS n_deliveries"
            ),
        )
        .select("cip13", *latest_columns, "first_seen", "n_deliveries")
    )
