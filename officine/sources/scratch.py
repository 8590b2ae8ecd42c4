"""Intermediate results materialised to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from officine.session import clone_session
from officine.sources.files import Files, make_unique_path
from officine.sources.tables import create_literal_table, write_table


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="officine-"))
    return sc.getCheckpointDir()


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output path."""
    return make_unique_path(get_shared_folder(spark), prefix)


class ScratchTable:
    """A DataFrame materialised to the shared folder and read back as `rows`.

    Materialising truncates the lineage, keeps generated ids stable and gives the optimiser accurate size statistics.
    """

    def __init__(self, df: DataFrame, prefix: str):
        self._label = prefix
        self._write(df)

    def _write(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self._folder = Files(spark).temporary_folder(
            get_shared_folder(spark), self._label
        )
        self.rows = write_table(df, f"{self._folder.path}/rows")

    def replace(self, df: DataFrame) -> None:
        """Replace the contents with `df`, which may be derived from the current rows, then delete the old files."""
        previous_folder = self._folder
        self._write(df)
        previous_folder.remove()

    def drop(self) -> None:
        """Delete the table's files now instead of at application exit."""
        self._folder.remove()


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once and store the result for the lifetime of the application."""
    return ScratchTable(df, prefix).rows


def materialise_partitioned(df: DataFrame, prefix: str, flag_column: str) -> DataFrame:
    """Materialise `df` partitioned by the boolean `flag_column`, so filters on it benefit from partition pruning."""
    spark = df.sparkSession
    path = (
        f"{Files(spark).temporary_folder(get_shared_folder(spark), prefix).path}/rows"
    )
    # Concurrent writers let each task skip the sort. A union is written using its left DataFrame's session.
    write_session = clone_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    )
    create_literal_table(write_session, [], df.schema).union(df).write.partitionBy(
        flag_column
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark cleans up the shuffle files of completed steps.

    Spark only removes them once their plans are garbage collected, which can take half an hour on an idle JVM.
    """
    spark._jvm.System.gc()
