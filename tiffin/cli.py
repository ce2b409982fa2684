"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tiffin import plans
from tiffin.plans.marts.refresh import control_totals, load_marts
from tiffin.plans.model import published
from tiffin.plans.model.jobs import ALL_JOBS
from tiffin.plans.model.loader import load_model
from tiffin.plans.staging import systems
from tiffin.plans.staging.readback import load_model_from_staging
from tiffin.plans.warehouse import catalog
from tiffin.plans.warehouse.extract import DeliveryApi, Sources, load_from_sources
from tiffin.plans.warehouse.load import backfill_documents, load_warehouse
from tiffin.session import build_session
from tiffin.sources.feeds import Feeds
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import ingest, modelling, monitors
from tiffin.streaming.inbox import Inbox
from tiffin.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    packages = [
        f"plans.{package.name}" for package in pkgutil.iter_modules(plans.__path__)
    ]
    queries = {}
    for package in (*packages, "streaming"):
        module = import_module(f"tiffin.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def available_streams() -> dict[str, StreamJob]:
    members = (
        obj for module in (ingest, modelling, monitors) for obj in vars(module).values()
    )
    return {job.name: job for job in members if isinstance(job, StreamJob)}


def _load(feeds: Feeds, warehouse: Warehouse, batch_size: int | None) -> DataFrame:
    """Incrementally load staging, the dimensional model and both payout reports."""
    load_warehouse(feeds, warehouse, batch_size)
    return control_totals(warehouse)


def _load_sources(
    warehouse: Warehouse,
    database: str | None,
    exports: str | None,
    api: str | None,
    pull_at: Sequence[datetime],
    credentials: Path | None,
    batch_size: int | None,
) -> DataFrame:
    """Extract new data from the source systems and load all warehouse layers."""
    if bool(api) != bool(pull_at):
        raise SystemExit("--api and --pull-at go together")
    secrets = json.loads(credentials.read_text()) if credentials else {}
    delivery_api = (
        DeliveryApi.at(api, pull_at, secrets.get("api", {})) if api else DeliveryApi()
    )
    sources = Sources(database, exports, delivery_api, secrets.get("database", {}))
    load_from_sources(sources, warehouse, batch_size)
    return control_totals(warehouse)


def _backfill(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Run a regular load and backfill late-arriving document versions behind the time cursors."""
    backfill_documents(feeds, warehouse)
    return control_totals(warehouse)


def _load_model(
    feeds: Feeds, warehouse: Warehouse, batch_size: int | None
) -> DataFrame:
    """Incrementally load the dimension and fact tables."""
    return published.summarize_backlog(
        load_model(feeds, warehouse, batch_size=batch_size), ALL_JOBS
    )


def _model_from_staging(warehouse: Warehouse, batch_size: int | None) -> DataFrame:
    """Incrementally load the dimension and fact tables using only the staging tables."""
    return published.summarize_backlog(
        load_model_from_staging(warehouse, batch_size), ALL_JOBS
    )


def _load_marts(warehouse: Warehouse, run_date: date | None) -> DataFrame:
    """Refresh both payout reports from the stored fact tables."""
    load_marts(warehouse, run_date)
    return control_totals(warehouse)


def _stream(warehouse: Warehouse, job: str, inbox: str, every: str | None) -> None:
    """Run a streaming job on the files in an inbox directory."""
    stream_source = Inbox(warehouse.spark, inbox)
    available_streams()[job].start(stream_source, warehouse, every).awaitTermination()


def _sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the warehouse tables."""
    catalog.register_views(
        Warehouse(warehouse.spark, warehouse.location.path, read_only=True)
    )
    return warehouse.spark.sql(statement)


def _compact(warehouse: Warehouse) -> None:
    """Compact the small files in every table."""
    for table_name, file_count in catalog.compact(warehouse).items():
        if file_count:
            print(f"{table_name}: merged {file_count} files")


def _query(spark: SparkSession, query: str, source: str) -> DataFrame:
    """Run a report, audit or one-off load on a directory of raw feeds."""
    return available_queries()[query](spark, source)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--source": {
            "required": True,
            "help": "folder with one <feed>.parquet per raw feed",
        },
        "--warehouse": {"required": True, "help": "folder of the tables and cursors"},
        "--inbox": {
            "required": True,
            "help": "folder in which drops of the feeds arrive",
        },
        "--database": {"help": "JDBC URL of the bonus system"},
        "--exports": {"help": "folder with the order system's exports, in <feed>/"},
        "--api": {"help": "address of the delivery service"},
        "--pull-at": {
            "type": datetime.fromisoformat,
            "nargs": "+",
            "help": "end of each pull",
        },
        "--credentials": {
            "type": Path,
            "help": "JSON file: 'database' properties, 'api' headers",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "see only input from before this time",
        },
        "--batch-size": {
            "type": int,
            "help": "rows per batch; by default the whole backlog",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "help": "refresh only this month of the ledger",
        },
        "--every": {
            "help": "keep looking for drops at this interval, as in '15 minutes'"
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
        "job": {"choices": sorted(available_streams())},
        "query": {
            "choices": sorted(available_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "statement": {},
    }
    load_args = ("--source", "--warehouse", "--as-of")
    source_args = ("--database", "--exports", "--api", "--pull-at", "--credentials")
    commands = {
        "load": (_load, *load_args, "--batch-size"),
        "load-sources": (_load_sources, "--warehouse", *source_args, "--batch-size"),
        "backfill": (_backfill, *load_args),
        "stage-bonus-system": (systems.stage_bonus_system, *load_args, "--batch-size"),
        "stage-order-system": (systems.stage_order_system, *load_args, "--batch-size"),
        "stage-delivery-system": (systems.stage_delivery_system, *load_args),
        "load-model": (_load_model, *load_args, "--batch-size"),
        "model-from-staging": (_model_from_staging, "--warehouse", "--batch-size"),
        "load-marts": (_load_marts, "--warehouse", "--run-date"),
        "stream": (_stream, "job", "--inbox", "--warehouse", "--every"),
        "compact": (_compact, "--warehouse"),
        "sql": (_sql, "statement", "--warehouse", "--output"),
        "query": (_query, "query", "--source", "--output"),
    }
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in commands.items():
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    handler = args.pop("run")
    output_path = args.pop("output", None)
    if "warehouse" in args:
        args["warehouse"] = Warehouse(spark, args["warehouse"])
    else:
        args["spark"] = spark
    if "as_of" in args:
        feeds = Feeds.from_folder(spark, args.pop("source"))
        as_of = args.pop("as_of")
        args["feeds"] = feeds.as_of(as_of) if as_of else feeds

    result_df = handler(**args)
    if output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(50, truncate=60)
