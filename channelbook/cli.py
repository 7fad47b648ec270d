"""Turn ad spend, web events and CRM deals into checked channel performance tables."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame

from channelbook.catalog import all_queries
from channelbook.dataset import Dataset
from channelbook.plans.erasure import run_erasure
from channelbook.plans.refresh import (
    RefreshOptions,
    run_backfill,
    run_full_refresh,
    run_staging,
    run_transform,
)
from channelbook.plans.report import run_report
from channelbook.plans.update import update_warehouse
from channelbook.quality.summary import QualityGateError
from channelbook.schemas import FEEDS, PAID_CHANNELS
from channelbook.session import build_session
from channelbook.sources.archives import read_archive
from channelbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Lets a scheduler tell bad data, which no retry can fix, from any other failure.
EXIT_BLOCKED = 3

_PARSERS = {
    int: int,
    float: float,
    bool: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelbook").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except QualityGateError as error:
        logger.error("%s", error)
        return EXIT_BLOCKED
    return 0


def _refresh(arguments: Arguments) -> None:
    """Load the raw files, check and clean them, and publish the marts."""
    run_full_refresh(
        _open_warehouse(arguments), arguments.raw_dir, _build_refresh_options(arguments)
    )


def _stage(arguments: Arguments) -> None:
    """Only load the raw files into the staging tables and measure their defects."""
    run_staging(_open_warehouse(arguments), arguments.raw_dir)


def _transform(arguments: Arguments) -> None:
    """Rebuild the cleaned tables and the marts from the staging tables."""
    run_transform(_open_warehouse(arguments), _build_refresh_options(arguments))


def _backfill(arguments: Arguments) -> None:
    """Like refresh, but set unreadable lines aside instead of stopping."""
    warehouse = _open_warehouse(arguments)
    lines = {
        feed.name: read_archive(
            warehouse.spark, feed, f"{arguments.raw_dir}/{feed.file_name}"
        )
        for feed in FEEDS
    }
    run_backfill(warehouse, lines, _build_refresh_options(arguments))


def _update(arguments: Arguments) -> None:
    """Apply a dataset's later spend, event and CRM deliveries to the cleaned tables and all marts."""
    warehouse = _open_warehouse(arguments)
    data = Dataset(warehouse.spark, arguments.data_dir)
    update_warehouse(warehouse, *data.updates())


def _erase(arguments: Arguments) -> None:
    """Erase users from all tables and their earlier versions, and republish the marts without them."""
    warehouse = _open_warehouse(arguments)
    run_erasure(warehouse, warehouse.spark.read.parquet(arguments.users))


def _report(arguments: Arguments) -> None:
    """Build the five report datasets from the published marts, and print them."""
    warehouse = _open_warehouse(arguments)
    for name in run_report(warehouse, arguments.paid):
        dataset = warehouse.read(name)
        print(name)
        dataset.orderBy(
            "position" if "position" in dataset.columns else dataset.columns[0]
        ).show(truncate=False)


def _sql(arguments: Arguments) -> None:
    """Run SQL over the tables of a warehouse."""
    _write_or_show(_open_warehouse(arguments).sql(arguments.statement), arguments)


def _query(arguments: Arguments) -> None:
    """Run a ready-made query on a dataset folder."""
    query = all_queries()[arguments.name]
    parameters = {}
    types = {
        name: hint
        for name, hint in get_type_hints(query).items()
        if name not in ("spark", "data_dir", "return")
    }
    for name, _, text in (setting.partition("=") for setting in arguments.set):
        if name not in types:
            raise SystemExit(
                f"{arguments.name} has no parameter {name!r}; it has: {', '.join(types) or 'none'}"
            )
        parameters[name] = _PARSERS.get(types[name], str)(text)
    _write_or_show(query(build_session(), arguments.data_dir, **parameters), arguments)


def _list(arguments: Arguments) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _open_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _build_refresh_options(arguments: Arguments) -> RefreshOptions:
    return RefreshOptions(
        retries=arguments.retries,
        stop_after=arguments.stop_after,
        by_day=arguments.by_day,
    )


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, raw, dataset, run, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the warehouse, on shared storage"
    )
    raw.add_argument(
        "--raw-dir",
        required=True,
        help=f"folder with {', '.join(feed.file_name for feed in FEEDS)}",
    )
    dataset.add_argument("--data-dir", required=True, help="folder of Parquet tables")
    run.add_argument(
        "--by-day",
        action="store_true",
        help="partition by day, which the update command needs",
    )
    run.add_argument(
        "--retries",
        type=int,
        default=RefreshOptions.retries,
        help="further attempts at a failed step",
    )
    run.add_argument(
        "--stop-after", metavar="STEP", help="end the run early, after this step"
    )
    output.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --output"
    )

    parser = argparse.ArgumentParser(prog="channelbook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Arguments], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_refresh, raw, warehouse, run)
    add(_stage, raw, warehouse)
    add(_transform, warehouse, run)
    add(_backfill, raw, warehouse, run)
    add(_update, dataset, warehouse)
    add(_erase, warehouse).add_argument(
        "--users", required=True, help="Parquet table with a user_id column"
    )
    add(_report, warehouse).add_argument(
        "--paid", nargs="+", default=PAID_CHANNELS, help="the paid channels"
    )
    add(_sql, warehouse, output).add_argument("statement")
    query = add(_query, dataset, output)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    add(_list)
    return parser
