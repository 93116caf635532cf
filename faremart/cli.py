"""Command-line interface for interactive and scheduled runs. An aborted job exits with status 1."""

import argparse
import json
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from itertools import groupby
from pathlib import Path

from pyspark.sql import DataFrame

from faremart.errors import BadParameter, InvalidLookupError, MissingTable, RefreshError
from faremart.jobs import discover_jobs, accepts_warehouse
from faremart.operators.marts import MART_NAMES
from faremart.plans.backlog import refresh_batches
from faremart.plans.landing import seed
from faremart.plans.lookup_changes import replay
from faremart.plans.recovery import migrate_fact, restore_run
from faremart.plans.refresh import Refresh, table_inventory
from faremart.plans.transfer import push_tables
from faremart.session import build_session
from faremart.settings import Settings
from faremart.sources.catalog import declare, expose, run_sql
from faremart.sources.databases import Database
from faremart.sources.lookups import read_published_lookups
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse
from faremart.streaming.landing import watch_folder
from faremart.streaming.runner import Sinks


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    if not options.warehouse:
        raise BadParameter("this command needs --warehouse")
    return Warehouse(build_session(options.master), options.warehouse)


def _show_all(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)


def _seed(options: argparse.Namespace) -> None:
    """Atomically publish the airport and allowed-value lookup tables from CSV files."""
    entries, is_published = seed(
        _open_warehouse(options), options.airports, options.allowed_values
    )
    if not is_published:
        _show_all(entries.filter("NOT is_valid"))
        raise InvalidLookupError("a lookup is empty or has invalid entries")


def _refresh(options: argparse.Namespace) -> None:
    """Run a full refresh of the fact table and marts from a CSV file or a directory of CSV files."""
    settings = _build_settings(options)
    warehouse = _open_warehouse(options)
    refresh = Refresh(
        warehouse,
        options.run_id,
        read_published_lookups(warehouse),
        settings,
        options.resume,
    )
    print(json.dumps(asdict(refresh.from_csv(options.csv))))


def _replay(options: argparse.Namespace) -> None:
    """Revalidate the raw rows after the lookup tables have changed."""
    settings = _build_settings(options)
    warehouse = _open_warehouse(options)
    replay(warehouse, warehouse.read("raw"), settings).groupBy("outcome").count().show()


def _watch(options: argparse.Namespace) -> None:
    """Watch a directory and ingest each new CSV file exactly once."""
    watch_folder(
        Sinks(_open_warehouse(options), options.interval), options.folder
    ).awaitTermination()


def _promote(options: argparse.Namespace) -> None:
    """Run the data-quality gates on the batches ingested by watch, and publish the latest one that passes."""
    settings = _build_settings(options)
    warehouse = _open_warehouse(options)
    outcomes = refresh_batches(
        warehouse, warehouse.read("landed"), read_published_lookups(warehouse), settings
    )
    _show_all(outcomes.orderBy("batch_id", ascending=False))


def _migrate(options: argparse.Namespace) -> None:
    """Migrate a drifted fact table to its declared schema, backfilling missing columns."""
    settings = _build_settings(options)
    warehouse = _open_warehouse(options)
    migrate_fact(warehouse, read_published_lookups(warehouse), settings)


def _retire(options: argparse.Namespace) -> None:
    """Unpublish a table so that the next run recreates it. Its data files are kept."""
    with _open_warehouse(options).release() as release:
        if options.table not in release.tables:
            raise MissingTable(f"there is no table {options.table}")
        release.retire(options.table)


def _rollback(options: argparse.Namespace) -> None:
    """Restore the fact table, rejects and marts from a run archived in a data directory."""
    settings = _build_settings(options)
    warehouse = _open_warehouse(options)
    archive = [
        read_table(warehouse.spark, options.data_dir, name)
        for name in ("fare_history", "history_rejects")
    ]
    print(
        json.dumps(
            asdict(
                restore_run(
                    warehouse,
                    options.run_id,
                    *archive,
                    read_published_lookups(warehouse),
                    settings,
                )
            )
        )
    )


def _push(options: argparse.Namespace) -> None:
    """Export the published tables to a relational database, overwriting each table atomically."""
    warehouse = _open_warehouse(options)
    database = Database(
        warehouse.spark, **tomllib.loads(options.connection.read_text())
    )
    print(json.dumps(push_tables(warehouse, database, options.tables)))


def _declare(options: argparse.Namespace) -> None:
    """Create catalog tables for the six typed layers if they do not exist."""
    declare(build_session(options.master), options.namespace, options.location)


def _expose(options: argparse.Namespace) -> None:
    """Register the published tables as views in the Spark catalog."""
    expose(_open_warehouse(options), options.namespace)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the published tables."""
    warehouse = _open_warehouse(options)
    run_sql(warehouse.spark, options.statement, warehouse.snapshot()).show(
        options.rows, truncate=False
    )


def _status(options: argparse.Namespace) -> None:
    """List the published tables, the runs that produced them, and any unreferenced directories."""
    warehouse = _open_warehouse(options)
    if table_names := tuple(warehouse.snapshot()):
        table_inventory(warehouse, table_names).orderBy("table_name").show(
            len(table_names), truncate=False
        )
    for folder in warehouse.unused_folders():
        print(f"unused: {folder}")


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs and reports that can be run on a data directory."""
    for module, jobs in groupby(
        discover_jobs().values(), key=lambda job: job.__module__
    ):
        print(module)
        for job in jobs:
            print(f"  {job.__name__:28}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job by name, and print its result or write it as Parquet."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise BadParameter(f"there is no job named {options.job}")
    job_kwargs = (
        {"warehouse": _open_warehouse(options)}
        if options.warehouse and accepts_warehouse(job)
        else {}
    )
    result = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faremart", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--warehouse", help="the folder that holds the published tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, takes_settings: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for field in fields(Settings) if takes_settings else ():
            flag = f"--{field.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=field.default, help="default: %(default)s"
            )
        return subparser

    seed_parser = add_command("seed", _seed)
    seed_parser.add_argument("--airports", required=True)
    seed_parser.add_argument("--allowed-values", required=True)

    refresh_parser = add_command("refresh", _refresh, takes_settings=True)
    refresh_parser.add_argument("csv")
    refresh_parser.add_argument(
        "--run-id", required=True, help="becomes the batch_id of every row"
    )
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps that this run has finished",
    )

    add_command("replay", _replay, takes_settings=True)

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, land what is there and stop"
    )

    add_command("promote", _promote, takes_settings=True)

    add_command("migrate", _migrate, takes_settings=True)
    add_command("retire", _retire).add_argument("table")

    rollback_parser = add_command("rollback", _rollback, takes_settings=True)
    rollback_parser.add_argument("data_dir")
    rollback_parser.add_argument("--run-id", required=True)

    push_parser = add_command("push", _push)
    push_parser.add_argument(
        "connection",
        type=Path,
        help="a TOML file with the JDBC url and a table of properties",
    )
    push_parser.add_argument("--tables", nargs="+", default=["fact", *MART_NAMES])

    declare_parser = add_command("declare", _declare)
    declare_parser.add_argument("namespace")
    declare_parser.add_argument("location")

    add_command("expose", _expose).add_argument("namespace")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )

    add_command("status", _status)
    add_command("jobs", _jobs)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print if there is no --output",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faremart").setLevel(logging.INFO)
    try:
        options.action(options)
    except RefreshError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1
    return 0
