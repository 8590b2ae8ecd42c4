"""Helpers for capturing executed physical plans from the Spark event log."""

import json
from contextlib import contextmanager

# Prevent Spark from truncating long file paths in plan metadata.
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@contextmanager
def executed_plans(spark, folder):
    """Yield a list that is populated on exit with the final physical plan of each execution, as nested dicts."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    plans = []
    try:
        yield plans
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = (
        json.loads(line)
        for line in (folder / "events").read_bytes().splitlines()
        if b'"sparkPlanInfo"' in line
    )
    plans.extend(
        {event["executionId"]: event["sparkPlanInfo"] for event in events}.values()
    )


def walk_nodes(plans):
    for plan in plans:
        yield plan
        yield from walk_nodes(plan["children"])


def find_scans(plans, folder):
    """Return the file scan nodes whose path contains `folder`."""
    return [
        node
        for node in walk_nodes(plans)
        if folder in node["metadata"].get("Location", "")
    ]


def find_upstream_exchange(node):
    """Return the description of the first shuffle exchange below `node`, or an empty string if there is none."""
    return next(
        (
            descendant["simpleString"]
            for descendant in walk_nodes(node["children"])
            if descendant["nodeName"] == "Exchange"
        ),
        "",
    )


def force_execution(df):
    df.write.format("noop").mode("append").save()
