"""The command line: load a warehouse, ask where it stands, query it, or run a job over a folder of tables.

This is the only module that reads the clock or the environment. Secrets come from the latter, to keep them out of the
process list: ``CASKBOOK_API_TOKEN`` for the source, and ``CASKBOOK_ALERT_URL`` for a webhook that is told of failures.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from caskbook.alerts import post_alert
from caskbook.catalog import all_jobs
from caskbook.defaults import FEED
from caskbook.plans.history import load_history
from caskbook.plans.load import LoadError, LoadRequest, load_from_api, run_load
from caskbook.plans.reload import reload_facts
from caskbook.plans.repair import repair
from caskbook.plans.schedule import warehouse_status
from caskbook.plans.warehouse import Warehouse
from caskbook.session import build_session
from caskbook.sources.api import PagedApi
from caskbook.sources.export import read_export
from caskbook.sources.pages import read_extraction
from caskbook.sources.store import ConcurrentWriteError
from caskbook.sources.tables import read_records
from caskbook.streaming.loads import merge_records
from caskbook.streaming.runner import read_record_stream, start

log = logging.getLogger(__name__)

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "DATE"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if a load was refused. Other errors are raised after the alert."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("caskbook").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except Exception as error:
        if webhook_url := os.environ.get("CASKBOOK_ALERT_URL"):
            post_alert(webhook_url, f"caskbook {args.command_name} failed: {error}")
        if not isinstance(error, LoadError | ConcurrentWriteError):
            raise
        log.error("%s", error)
        return 1
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a window of raw records into a warehouse and print the run's summary."""
    warehouse = _get_writable_warehouse(spark, args)
    options = (field.name for field in fields(LoadRequest) if field.name in args)
    request = LoadRequest(**{name: getattr(args, name) for name in options})
    if args.url:
        api = PagedApi(
            args.url,
            os.environ.get("CASKBOOK_API_TOKEN"),
            args.page_size,
            args.connections,
        )
        summary = load_from_api(warehouse, api, request, args.landing)
    else:
        raw = (
            read_extraction(spark, args.pages)
            if args.pages
            else read_records(spark, args.records)
        )
        summary = run_load(warehouse, raw, request)
    print(json.dumps(asdict(summary), default=str))


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the whole fact table by a full CSV export, and set the mark to yesterday."""
    lines = read_export(spark, args.export, "\r\n" if args.crlf else "\n")
    print(
        json.dumps(
            {
                "records_loaded": reload_facts(
                    _get_writable_warehouse(spark, args), lines, args.run_at, args.feed
                )
            }
        )
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the corrections that are dated behind the mark, and show how they restate each day."""
    restated = repair(
        _get_writable_warehouse(spark, args),
        read_records(spark, args.records),
        args.run_at,
        args.feed,
    )
    _write_or_show(restated.orderBy("sale_date"), args)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge raw records into a warehouse as they land in a folder."""
    writer = merge_records(
        read_record_stream(spark, args.landing),
        _get_writable_warehouse(spark, args),
        args.checkpoint,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    start(spark, writer.trigger(**trigger)).awaitTermination()


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each feed's mark and the window of its next run, without changing anything."""
    _write_or_show(
        warehouse_status(Warehouse(spark, args.warehouse), args.today, args.feed), args
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show every run of the load, failed and skipped ones too, newest first."""
    _write_or_show(
        load_history(Warehouse(spark, args.warehouse)).orderBy(
            "version", "run_at", ascending=False
        ),
        args,
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files and folders that the current state of a warehouse does not need. Nothing is removed."""
    for path in Warehouse(spark, args.warehouse).unused_paths():
        print(path)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query v_invoice_facts, v_load_marks, v_daily_sales and v_top_categories."""
    Warehouse(spark, args.warehouse).replace_views()
    _write_or_show(spark.sql(args.query), args)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a check, report, model or trial load over a folder of tables."""
    _write_or_show(all_jobs()[args.name](spark, args.data_dir), args)


def _get_writable_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, sole_writer=args.sole_writer)
    if args.publish:
        warehouse.publish(args.publish)
    return warehouse


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.save(args.output, args.format, header=True)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    parser = argparse.ArgumentParser(
        "caskbook", description="Load and analyse wholesale invoice lines on Spark."
    )
    commands = parser.add_subparsers(dest="command_name", required=True)

    stored, written, timed, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument("warehouse", help="the warehouse's folder")
    written.add_argument(
        "--publish",
        metavar="NAMESPACE",
        help="from now on, keep the views in this catalog namespace",
    )
    written.add_argument(
        "--sole-writer",
        action="store_true",
        help="on an object store: no other run is writing",
    )
    timed.add_argument("--feed", default=FEED, help="whose mark to use")
    timed.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=now,
        metavar="TIME",
        help="default: now",
    )
    shown.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    shown.add_argument(
        "--format", default="parquet", help="its file format (default: parquet)"
    )
    shown.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to print if there is no output folder",
    )

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_load_options(add(_load, stored, written, timed))
    add(_repair, stored, written, timed, shown).add_argument(
        "records", help="all raw records, in Parquet"
    )

    reload = add(_reload, stored, written, timed)
    reload.add_argument(
        "export", help="CSV files with a header and the 24 fact columns"
    )
    reload.add_argument(
        "--crlf",
        action="store_true",
        help="rows end with a carriage return and a line feed",
    )

    watch = add(_watch, stored, written)
    watch.add_argument(
        "landing", help="the folder in which raw records land, in Parquet"
    )
    watch.add_argument(
        "checkpoint", help="the folder in which the stream notes its progress"
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as every '5 minutes' (default: once)",
    )

    status = add(_status, stored, shown)
    status.add_argument(
        "--feed", default=FEED, help="a feed to list even if it has never run"
    )
    status.add_argument(
        "--today",
        **_DATE_ARG_OPTIONS,
        default=now.date(),
        help="default: today, in UTC",
    )

    add(_history, stored, shown)
    add(_unused, stored)
    add(_sql, stored, shown).add_argument("query")

    job = add(_job, shown)
    job.add_argument(
        "name", choices=all_jobs(), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("data_dir", help="the folder of tables, or a warehouse")
    return parser


def _add_load_options(load: argparse.ArgumentParser) -> None:
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="the source's endpoint")
    source.add_argument("--records", metavar="PATH", help="raw records in Parquet")
    source.add_argument(
        "--pages", metavar="FOLDER", help="numbered JSON pages, one per file"
    )
    load.add_argument(
        "--landing",
        metavar="FOLDER",
        help="keep fetched pages here, so that a failed pull can resume",
    )
    load.add_argument(
        "--page-size",
        type=int,
        default=PagedApi.page_size,
        metavar="N",
        help="records per request",
    )
    load.add_argument(
        "--connections",
        type=int,
        default=PagedApi.connections,
        metavar="N",
        help="requests at a time",
    )
    load.add_argument(
        "--since",
        **_DATE_ARG_OPTIONS,
        help="first day to load (default: the day after the mark)",
    )
    load.add_argument(
        "--until", **_DATE_ARG_OPTIONS, help="last day to load (default: yesterday)"
    )
    load.add_argument(
        "--overlap-days",
        type=int,
        default=0,
        metavar="N",
        help="read N loaded days again",
    )
    load.add_argument(
        "--quarantine",
        action="store_true",
        help="set invalid records aside instead of failing",
    )
    load.add_argument(
        "--audit",
        action="store_true",
        help="fail on a day with a spike or too many null dollars",
    )
    load.add_argument(
        "--forward-only", action="store_true", help="never move the mark back"
    )
    load.add_argument(
        "--prefiltered",
        action="store_true",
        help="also load records dated outside the window",
    )
