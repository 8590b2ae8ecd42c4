"""Command-line interface: `python -m officine <command>` or `spark-submit officine/__main__.py <command>`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from officine.jobs.publish import publish_reports, count_report_rows
from officine.jobs.refresh import RefreshFailed, refresh_all
from officine.plans.directory import PLANS
from officine.reports.records import product_detail
from officine.reports.search import PAGE_SIZE, search_products
from officine.schemas import ENCODING, ERROR
from officine.session import build_session
from officine.sources.feeds import list_folder_deliveries, override_paths
from officine.sources.releases import ReleaseStore
from officine.sources.store import (
    ConcurrentLoadError,
    Store,
    log_entries_to_df,
    open_catalogue,
)
from officine.sources.tables import JSON_OPTIONS
from officine.streaming.arrivals import write_receipts
from officine.streaming.refresh import refresh_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result to stdout as JSON lines, or write it to the `--output` directory.

    Returns exit code 1 on failure, or 3 if a load completed but skipped a feed.
    """
    options = _build_parser().parse_args(argv)
    if options.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:32} {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("officine").setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
        if result is not None:
            _output_result(result, options)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        RefreshFailed,
        ConcurrentLoadError,
    ) as error:
        print(f"officine: {error}", file=sys.stderr)
        return 1
    has_skipped_feed = (
        options.run in (_run_refresh, _run_stream_refresh)
        and not result.filter(col("status") == ERROR).isEmpty()
    )
    return 3 if has_skipped_feed else 0


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.options(**JSON_OPTIONS).format(options.format).save(options.output)
        return
    for (line,) in result.select(to_json(struct("*"), JSON_OPTIONS)).toLocalIterator():
        print(line)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return refresh_all(
        spark,
        options.feed_dir,
        options.store,
        paths=dict(options.path),
        only_if_empty=options.command == "start",
        fetched_at=options.fetched_at,
        encoding=options.encoding,
    )


def _run_announce(spark: SparkSession, options: argparse.Namespace) -> None:
    deliveries = list_folder_deliveries(
        options.feed_dir, options.fetched_at, options.encoding
    )
    write_receipts(
        spark, options.landing_dir, override_paths(deliveries, dict(options.path))
    )


def _run_stream_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return log_entries_to_df(
        spark, refresh_stream(Store.create(spark, options.store), options.landing_dir)
    )


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    releases = [
        folder
        for output in options.releases
        for folder in ReleaseStore(spark, output).superseded(options.keep)
    ]
    for folder in (
        Store(spark, options.store).superseded_versions(options.keep) + releases
    ):
        print(folder)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    publish_reports(open_catalogue(spark, options.data_dir), options.report_dir)
    return count_report_rows(spark, options.report_dir)


def _run_search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    filters = (options.q, options.statut, options.etat, options.titulaire)
    return search_products(
        open_catalogue(spark, options.data_dir), *filters, options.limit, options.offset
    )


def _run_detail(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    catalogue = open_catalogue(spark, options.data_dir)
    if catalogue.products.filter(col("cis") == options.cis).isEmpty():
        raise ValueError(f"unknown product: {options.cis}")
    return product_detail(catalogue, options.cis)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    plan = PLANS[options.plan]
    plan_params = dict(list(inspect.signature(plan).parameters.items())[2:])
    kwargs = {}
    for name, text in options.set:
        if name not in plan_params:
            raise ValueError(
                f"{options.plan} has no parameter {name}; it takes: {', '.join(plan_params) or 'none'}"
            )
        try:
            kwargs[name] = (
                text
                if plan_params[name].annotation.startswith("str")
                else json.loads(text)
            )
        except json.JSONDecodeError as error:
            raise ValueError(
                f"{name} takes {plan_params[name].annotation}, written as JSON; got {text}"
            ) from error
    return plan(spark, options.data_dir, **kwargs)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _parse_assignment, "action": "append", "default": []}

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the result to this new folder instead of printing it"
    )
    output_args.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="the format for --output",
    )

    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument("data_dir", help="a store, or a folder of <table>.parquet")

    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "store", help="the folder of the store, which is created if it is missing"
    )

    landing_args = argparse.ArgumentParser(add_help=False)
    landing_args.add_argument(
        "landing_dir", help="the folder in which downloads are announced"
    )

    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument(
        "feed_dir", help="the folder with the seven downloaded files"
    )
    feed_args.add_argument(
        "--path",
        metavar="FEED=PATH",
        help="read one feed from elsewhere",
        **key_value_kwargs,
    )
    feed_args.add_argument(
        "--fetched-at",
        type=datetime.fromisoformat,
        help="the UTC time of the download; default: now",
    )
    feed_args.add_argument(
        "--encoding", type=str.upper, choices=(ENCODING, "UTF-8"), default=ENCODING
    )

    parser = argparse.ArgumentParser(
        prog="officine", description="Load and analyse a medicines catalogue."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "start",
        _run_refresh,
        "create the store, and load it if it has no products",
        feed_args,
        store_args,
        output_args,
    )
    add_command(
        "refresh",
        _run_refresh,
        "load downloaded files into the store",
        feed_args,
        store_args,
        output_args,
    )
    add_command(
        "announce",
        _run_announce,
        "queue downloaded files for the next catch-up",
        feed_args,
        landing_args,
    )
    add_command(
        "catch-up",
        _run_stream_refresh,
        "load every file announced since the last run",
        landing_args,
        store_args,
        output_args,
    )
    add_command(
        "publish",
        _run_publish,
        "publish the standard reports as JSON",
        data_args,
        output_args,
    ).add_argument("report_dir")
    add_command(
        "detail",
        _run_detail,
        "show a product with all its child rows",
        data_args,
        output_args,
    ).add_argument("cis")

    superseded_parser = add_command(
        "superseded",
        _list_superseded,
        "list the replaced folders that are safe to delete",
    )
    superseded_parser.add_argument("store", help="the folder of the store")
    superseded_parser.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many replaced versions of each table to spare",
    )
    superseded_parser.add_argument(
        "--releases",
        action="append",
        default=[],
        metavar="FOLDER",
        help="the output of a stream or of publish as well",
    )

    search_parser = add_command(
        "search", _run_search, "find products", data_args, output_args
    )
    search_parser.add_argument("-q", help="text in the name")
    search_parser.add_argument("--statut", help="the exact authorisation status")
    search_parser.add_argument("--etat", help="the exact marketing state")
    search_parser.add_argument("--titulaire", help="text in the holder's name")
    search_parser.add_argument("--limit", type=int, default=PAGE_SIZE)
    search_parser.add_argument("--offset", type=int, default=0)

    run_parser = add_command("run", _run_plan, "run any plan", data_args, output_args)
    run_parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="a name from the `plans` command"
    )
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the plan, such as top=5",
        **key_value_kwargs,
    )

    add_command("plans", None, "list the plans")
    return parser
