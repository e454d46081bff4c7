"""Command-line interface to run the pipeline, load Gold, watch for exports or run a built-in query."""

import argparse
import importlib
import inspect
import itertools
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import LedgerError
from ledgerloom.functions.parsing import Notation
from ledgerloom.plans.publish import load_latest
from ledgerloom.plans.run import MODES, STAGES, LedgerPipeline
from ledgerloom.plans.silver import parse_run_date
from ledgerloom.session import build_session
from ledgerloom.sources.downloads import read_downloads
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.storage.scratch import scratch_scope
from ledgerloom.storage.warehouse import CreateMode, Warehouse, WriteMode
from ledgerloom.streaming.downloads import (
    STABLE_POLLS_REQUIRED,
    poll_downloads,
    read_unreadable_downloads,
)

log = logging.getLogger(__name__)

NAMESPACE = "fluxo_caixa"

QUERY_PACKAGES = (
    "sources",
    "plans",
    "model",
    "history",
    "quality",
    "reports",
    "audit",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"ledgerloom.{name}.queries") for name in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")

    run = subparsers.add_parser(
        "run", help="take downloads through the layers into the warehouse"
    )
    run.add_argument("--lake", required=True, help="folder for Bronze, Silver and Gold")
    run.add_argument(
        "--sources", help="CSV or Parquet table: source_id, instituicao, folder"
    )
    run.add_argument(
        "--downloads", help="folder with one subfolder of exports per source"
    )
    run.add_argument(
        "--exports", help="like --downloads, but read in place; use with --mode etl"
    )
    run.add_argument(
        "--unpack", action="store_true", help="also read .xlsx and .zip exports"
    )
    run.add_argument(
        "--date", type=parse_run_date, help="rebuild the layers as of this yyyy-MM-dd"
    )
    run.add_argument(
        "--date-format", action="append", default=[], help="such as MM/dd/yyyy"
    )
    run.add_argument("--decimal-mark", choices=[",", "."], default=",")
    _add_load_options(run)
    start_group = run.add_mutually_exclusive_group()
    start_group.add_argument("--mode", choices=MODES, default="full")
    start_group.add_argument(
        "--from-stage", choices=STAGES, help="resume a stopped run at this stage"
    )
    run.set_defaults(action=_run)

    load = subparsers.add_parser(
        "load", help="load the newest version of each table of a folder"
    )
    load.add_argument(
        "--gold", required=True, help="folder of [<time stamp>_]<table>.parquet"
    )
    load.add_argument("--location", help="where the namespace keeps its tables")
    _add_load_options(load)
    load.set_defaults(action=_load)

    watch = subparsers.add_parser(
        "watch", help="keep Silver current as exports arrive in a folder"
    )
    watch.add_argument("--downloads", required=True)
    watch.add_argument("--sources", required=True)
    watch.add_argument(
        "--silver", required=True, help="folder for the downloads and the table"
    )
    watch.add_argument(
        "--every", type=float, default=60, help="seconds between two polls"
    )
    watch.add_argument(
        "--once", action="store_true", help="take what has settled, and stop"
    )
    watch.set_defaults(action=_watch)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of input tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    query.add_argument(
        "--output", help="new Parquet folder for the result; default: show its top"
    )
    query.set_defaults(action=_query)
    return parser


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", default=NAMESPACE, help="catalog namespace to load"
    )
    parser.add_argument(
        "--write", type=WriteMode, choices=WriteMode, default="truncate"
    )
    parser.add_argument(
        "--create", type=CreateMode, choices=CreateMode, default="if_needed"
    )


def _read_sources(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS["institutions"])
    return (
        reader.csv(path, header=True) if path.endswith(".csv") else reader.parquet(path)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.namespace, f"{args.lake}/warehouse")
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    pipeline = LedgerPipeline(
        args.lake,
        warehouse,
        now,
        export_folder=args.exports,
        unpack=args.unpack,
        run_date=args.date and args.date.isoformat(),
        notation=Notation(tuple(args.date_format), args.decimal_mark),
        write=args.write,
        create=args.create,
    )
    start_stage = args.from_stage or MODES[args.mode]
    if args.sources:
        pipeline.sources = _read_sources(spark, args.sources)
        if args.downloads and start_stage == "bronze":
            pipeline.downloads = read_downloads(args.downloads, pipeline.sources)
    report = pipeline.resume_from(start_stage)
    print(json.dumps({"stages": report.statuses, "stored": report.summaries}, indent=2))
    report.raise_on_failure()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.namespace, args.location)
    results = load_latest(warehouse, args.gold, args.write, args.create)
    print(json.dumps([asdict(result) for result in results], indent=2))
    if failed_tables := [result.table for result in results if result.error]:
        raise LedgerError(f"Could not load {', '.join(failed_tables)}")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = _read_sources(spark, args.sources)
    for poll_count in itertools.count(1):
        poll_downloads(args.downloads, sources, args.silver)
        if unreadable_count := read_unreadable_downloads(spark, args.silver).count():
            log.warning(
                "%d downloads could not be read and will be tried again",
                unreadable_count,
            )
        if args.once and poll_count == STABLE_POLLS_REQUIRED:
            return
        time.sleep(args.every)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.action(spark, args)
    except LedgerError as error:
        log.error("%s", error)
        return 1
    return 0
