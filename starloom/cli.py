"""Command-line interface. See `python -m starloom <command> --help`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import REPORT_REGISTRY, all_queries
from starloom.maintenance.exports import export_flat
from starloom.maintenance.publishing import create_star_tables, publish_star
from starloom.maintenance.repairs import migrate_star
from starloom.model import FEEDS, KNOWN_CODES
from starloom.plans.extract import extract, get_feed_folders
from starloom.plans.load import LoadOptions, import_star, load
from starloom.plans.pipeline import get_daily_labels, run_daily, run_etl
from starloom.plans.transform import transform
from starloom.quality.constraints import ConstraintError, validate_star
from starloom.runtime import get_spark_session
from starloom.sources.dataset import Dataset
from starloom.sources.jdbc import Database
from starloom.sources.warehouse import Warehouse
from starloom.star import Star
from starloom.streaming.files import load_files
from starloom.streaming.sink import DEFAULT_INTERVAL

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | str | None]

_ARGUMENTS = {
    "landing": {"help": "folder that holds the feed folders payments and chargebacks"},
    "warehouse": {"help": "folder of the warehouse"},
    "data": {"help": "data folder of Parquet tables"},
    "target": {"help": "folder to export into"},
    "url": {"help": "JDBC address of the database"},
    "statement": {"help": "a Spark SQL query over the warehouse's tables"},
    "report": {
        "choices": sorted(REPORT_REGISTRY),
        "metavar": "report",
        "help": "%(choices)s",
    },
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "--date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the run date, YYYY-MM-DD",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a whole file for one bad line",
    },
    "--verify": {
        "action": "store_true",
        "help": "check all constraints before committing",
    },
    "--key-new-codes": {
        "action": "store_true",
        "help": "give unregistered codes keys, not null",
    },
    "--archive": {"help": "move consumed files to this folder"},
    "--every": {
        "default": DEFAULT_INTERVAL,
        "help": "time between loads (default: %(default)s)",
    },
    "--drain": {"action": "store_true", "help": "stop as soon as no file is waiting"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of a preview"
    },
}
_LOAD_FLAGS = ("--verify", "--key-new-codes")


def _get_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(key_new_codes=args.key_new_codes, verify=args.verify)


def _read_star(spark: SparkSession, args: argparse.Namespace) -> Star:
    return Star(Warehouse(spark, args.warehouse).snapshot().read)


def _run(spark: SparkSession, args: argparse.Namespace) -> str:
    """extract, transform and load the new feed files"""
    loaded = run_etl(
        spark,
        args.landing,
        args.warehouse,
        _get_load_options(args),
        args.strict,
        archive_path=args.archive,
    )
    return "Loaded." if loaded else "Nothing to load."


def _daily(spark: SparkSession, args: argparse.Namespace) -> str:
    """do one day's run and keep a snapshot of both facts"""
    did_run = run_daily(
        spark, args.landing, args.warehouse, args.date, _get_load_options(args)
    )
    return f"Ran {args.date}." if did_run else f"{args.date} has already run."


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """keep loading feed files as they land"""
    warehouse = Warehouse(spark, args.warehouse)
    interval = None if args.drain else args.every
    load_files(
        args.landing, warehouse, _get_load_options(args), interval, args.archive
    ).awaitTermination()


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage the new feed files"""
    warehouse = Warehouse(spark, args.warehouse)
    extract(warehouse, get_feed_folders(args.landing), args.strict)


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """clean the staged rows and create the star tables"""
    transform(Warehouse(spark, args.warehouse))


def _load(spark: SparkSession, args: argparse.Namespace) -> str:
    """load the staged rows into the star"""
    loaded = load(Warehouse(spark, args.warehouse), _get_load_options(args))
    return "Loaded." if loaded else "Nothing to load."


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """start a warehouse from the star in a data folder"""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        import_star(tx, Dataset(spark, args.data).star())


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the archived feed files of a data folder into a landing folder"""
    Dataset(spark, args.data).archive().restore(args.landing)


def _check(spark: SparkSession, args: argparse.Namespace) -> str:
    """check the star's keys and flags, and fail if any is broken"""
    validate_star(_read_star(spark, args))
    return "All constraints hold."


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge the small files that frequent loads leave behind"""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        for table in tx.tables:
            tx.compact(table)


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> str:
    """list the folders that no table and no daily snapshot needs any more"""
    warehouse = Warehouse(spark, args.warehouse)
    return "\n".join(
        warehouse.unused_folders(keep=get_daily_labels(warehouse).values())
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> str:
    """export both facts, decoded, in folders by year and month"""
    target = Warehouse(spark, args.target)
    star = _read_star(spark, args)
    return "\n".join(export_flat(target, star, feed) for feed in FEEDS)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """add the star's new rows to the tables of a database"""
    database = Database(spark, args.url)
    create_star_tables(database)
    with Warehouse(spark, args.warehouse).transaction() as tx:
        publish_star(tx, _read_star(spark, args), database)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """repair multiplied payments, repeated dates and misnumbered codes"""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        migrate_star(tx, _read_star(spark, args), KNOWN_CODES)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run SQL on a warehouse"""
    Warehouse(spark, args.warehouse).snapshot().create_views()
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a report on a warehouse"""
    return REPORT_REGISTRY[args.report](_read_star(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a ready-made query on a data folder"""
    return all_queries()[args.query](spark, args.data)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "run": (_run, ["landing", "warehouse", "--archive", "--strict", *_LOAD_FLAGS]),
    "daily": (_daily, ["landing", "warehouse", "--date", *_LOAD_FLAGS]),
    "stream": (
        _stream,
        ["landing", "warehouse", "--every", "--drain", "--archive", *_LOAD_FLAGS],
    ),
    "extract": (_extract, ["landing", "warehouse", "--strict"]),
    "transform": (_transform, ["warehouse"]),
    "load": (_load, ["warehouse", *_LOAD_FLAGS]),
    "import": (_import, ["data", "warehouse"]),
    "restore": (_restore, ["data", "landing"]),
    "check": (_check, ["warehouse"]),
    "compact": (_compact, ["warehouse"]),
    "unused": (_list_unused, ["warehouse"]),
    "export": (_export, ["warehouse", "target"]),
    "publish": (_publish, ["warehouse", "url"]),
    "migrate": (_migrate, ["warehouse"]),
    "sql": (_sql, ["warehouse", "statement", "--output"]),
    "report": (_report, ["warehouse", "report", "--output"]),
    "query": (_query, ["data", "query", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = argparse.ArgumentParser(prog="starloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)

    try:
        result = args.command(
            SparkSession.getActiveSession() or get_spark_session(), args
        )
    except ConstraintError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    return 0
