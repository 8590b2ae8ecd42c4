"""Helpers for creating and configuring Spark sessions and running concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from `spark-submit` unless provided."""
    builder = SparkSession.builder.appName("officine").config(
        map={"spark.ui.enabled": "false", **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, without affecting the original session or its queries."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def pin_file_splits(spark: SparkSession) -> SparkSession:
    """Return a session whose file scans produce deterministic input splits in any query that uses them.

    By default the split size depends on the number of available cores, so two scans can differ if an executor
    is lost or added between them.
    """
    key = "spark.sql.files.minPartitionNum"
    return clone_session(
        spark,
        {key: spark.conf.get(key, None) or str(spark.sparkContext.defaultParallelism)},
    )


@contextmanager
def running(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> Iterator[Iterator[Result]]:
    """Run independent Spark jobs concurrently and yield an iterator over their results in input order.

    On exit, cancel pending jobs and wait for running jobs to finish.
    """
    pool = ThreadPoolExecutor(workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently so that small jobs do not leave the cluster idle."""
    with running(spark, job, items) as results:
        return list(results)
