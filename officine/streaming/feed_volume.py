"""Monthly file, line and byte counts per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, trunc

from officine.schemas import TABLE_SCHEMAS
from officine.session import clone_session
from officine.sources.feeds import MIN_HTTP_ERROR_STATUS
from officine.sources.releases import ReleaseStore
from officine.streaming.arrivals import start_available_now

# Spark keeps one state store per shuffle partition. A cluster may use thousands, far too many for this small state.
STATE_STORES = 4
VOLUME_SCHEMA = "feed string, month_start date, n_deliveries long, n_lines long, n_bytes long, longest_line int"


def track_feed_volume(
    deliveries: DataFrame,
    lines_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Update the totals in `output_dir` from new Parquet files in `lines_dir`, which may be a glob.

    The streaming state holds one row per delivery, regardless of delivery size. State never expires, so lines may
    arrive out of order and arbitrarily late. Only lines from successful fetches are counted.
    """
    spark = deliveries.sparkSession
    releases = ReleaseStore(spark, output_dir)
    successful_deliveries = deliveries.filter(
        col("http_status") < MIN_HTTP_ERROR_STATUS
    ).select(
        "delivery_id",
        "feed",
        trunc(col("fetched_at").cast("date"), "month").alias("month_start"),
    )

    def publish_totals(delivery_totals: DataFrame, _: int) -> None:
        # Every batch contains the complete totals, so republishing a replayed batch is safe.
        monthly_volume = (
            delivery_totals.join(successful_deliveries, "delivery_id")
            .groupBy("feed", "month_start")
            .agg(
                count("*").alias("n_deliveries"),
                F.sum("n_lines").alias("n_lines"),
                F.sum("n_bytes").alias("n_bytes"),
                F.max("longest_line").alias("longest_line"),
            )
        )
        with releases.publishing(complete=True) as release_dir:
            monthly_volume.write.parquet(release_dir)

    streaming_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(STATE_STORES)}
    )
    reader = streaming_session.readStream.schema(TABLE_SCHEMAS["feed_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    length = octet_length("line_bytes")
    totals = (
        reader.parquet(lines_dir)
        .groupBy("delivery_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum(length).alias("n_bytes"),
            F.max(length).alias("longest_line"),
        )
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(publish_totals)
    start_available_now(writer, f"{output_dir}/checkpoint").awaitTermination()


def read_feed_volume(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the totals per feed and fetch month as of the latest batch."""
    return ReleaseStore(spark, output_dir).read(VOLUME_SCHEMA)
