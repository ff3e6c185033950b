"""Command-line interface to build and query a warehouse, maintain its tables, and run jobs."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmart.entry_points import get_entry_points
from flightmart.functions.registry import register_functions
from flightmart.plans.integrity import check_star_integrity
from flightmart.plans.warehouse import Warehouse
from flightmart.session import build_session
from flightmart.sources.csv_files import read_csv
from flightmart.streaming.layers import IncrementalFileLoader
from flightmart.tables import edits, upkeep
from flightmart.tables.versioned import VersionedTable

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a warehouse from a folder with flights.csv, airlines.csv and airports.csv."""
    return Warehouse(spark, args.warehouse).build(args.source, args.database).overview()


def _deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Idempotently load a named delivery of flight CSV files into all warehouse layers."""
    warehouse = Warehouse(spark, args.warehouse)
    return warehouse.add_delivery(args.source, args.name, args.database).overview()


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the integrity of a warehouse's fact and dimension tables."""
    return check_star_integrity(Warehouse(spark, args.warehouse).star())


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a warehouse's tables, versions (NAME_v0) and histories (NAME_history) by name."""
    Warehouse(spark, args.warehouse).publish(args.database, versions=True)
    spark.catalog.setCurrentDatabase(args.database)
    register_functions(spark)
    return spark.sql(args.query)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new flight CSV files from a directory to the tables at the target location."""
    loader = IncrementalFileLoader(spark, args.source, args.location)
    loader.job().start(loader.checkpoint, args.every).awaitTermination()
    return loader.ledger.read()


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the schema of a CSV file or directory with headers, and show its first rows."""
    df = read_csv(spark, args.source)
    df.printSchema()
    return df


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job listed by `jobs` on a directory of raw tables."""
    return get_entry_points()[args.job](spark, args.data_dir)


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current or an earlier version of a table."""
    return VersionedTable(spark, args.table).read(args.version)


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a table's commits, newest first."""
    return (
        VersionedTable(spark, args.table).history().orderBy("version", ascending=False)
    )


def _delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete rows matching a SQL condition."""
    edits.delete_where(VersionedTable(spark, args.table), args.condition)
    return _history(spark, args)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert Parquet data into a table: update matched rows and insert unmatched rows."""
    source_df = spark.read.parquet(args.source)
    edits.merge(VersionedTable(spark, args.table), source_df, args.on, args.update)
    return _history(spark, args)


def _clone(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clone a table to a new location, unless a table already exists there."""
    source_table = VersionedTable(spark, args.source)
    VersionedTable(spark, args.table).clone_from(source_table, args.version)
    return _history(spark, args)


def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore a table to an earlier version."""
    VersionedTable(spark, args.table).restore(args.version)
    return _history(spark, args)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's small files into larger ones, ordered by the given columns."""
    upkeep.compact(VersionedTable(spark, args.table), args.arrange_by)
    return _history(spark, args)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire all but the latest versions, and print the directories that are no longer needed."""
    expiry = upkeep.expire_versions(VersionedTable(spark, args.table), args.keep)
    for directory in expiry.left_to_remove:
        print(directory)


def _leftovers(spark: SparkSession, args: Namespace) -> None:
    """Print directories left by expired versions and aborted writes. Run with no active writers."""
    for directory in upkeep.leftover_folders(VersionedTable(spark, args.table)):
        print(directory)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flightmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the jobs that `run` takes.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command, *positionals: str) -> ArgumentParser:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        return subparser

    db_kwargs = {
        "default": "flightmart",
        "help": "where the tables are offered as views",
    }
    add_command("build", _build, "source", "warehouse").add_argument(
        "--database", **db_kwargs
    )
    add_command("deliver", _deliver, "source", "warehouse", "name").add_argument(
        "--database", **db_kwargs
    )
    add_command("check", _check, "warehouse")
    add_command("sql", _sql, "warehouse", "query").add_argument(
        "--database", **db_kwargs
    )
    ingest_parser = add_command("ingest", _ingest, "source", "location")
    ingest_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    add_command("inspect", _inspect, "source")
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=get_entry_points(), metavar="job")
    run_parser.add_argument("data_dir")
    add_command("show", _show, "table").add_argument("--version", type=int)
    add_command("history", _history, "table")
    add_command("delete", _delete, "table", "condition")
    merge_parser = add_command("merge", _merge, "table", "source")
    merge_parser.add_argument("--on", nargs="+", required=True)
    merge_parser.add_argument("--update", nargs="+", required=True)
    add_command("clone", _clone, "source", "table").add_argument("--version", type=int)
    add_command("restore", _restore, "table").add_argument("version", type=int)
    add_command("compact", _compact, "table").add_argument(
        "--arrange-by", nargs="+", required=True
    )
    add_command("expire", _expire, "table").add_argument(
        "--keep", type=int, required=True
    )
    add_command("leftovers", _leftovers, "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, job in get_entry_points().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)
