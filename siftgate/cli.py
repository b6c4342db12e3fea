"""The command line, for schedulers and for people."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from siftgate.entities import ENTITIES
from siftgate.errors import QualityError, StateError
from siftgate.plans.database_load import extract_table, load_state
from siftgate.plans.maintenance import apply_decisions, catch_up, expire_state
from siftgate.plans.quality_run import run_quality_job
from siftgate.plans.tables import exported_state
from siftgate.registry import discover_queries
from siftgate.runs import DEFAULT_RETAIN_MONTHS, MANUAL, SCHEDULED, Run
from siftgate.session import build_session
from siftgate.sources.database import Database
from siftgate.sources.files import Folder
from siftgate.sources.keyed_table import KeyedTable
from siftgate.sources.state import StateStore
from siftgate.sources.warehouse import Warehouse, parquet_path
from siftgate.streaming.jobs import STREAM_JOBS
from siftgate.streaming.replay import stream_table


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if the job refused to go on, which leaves the stored tables as they were."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siftgate").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except QualityError as error:
        print(f"siftgate: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage, check, route, summarise and expire. Repeat the same command to resume after a failure."""
    trigger_type = options.trigger_type or (
        MANUAL if options.start_date and options.end_date else SCHEDULED
    )
    run = Run(
        options.at,
        options.start_date,
        options.end_date,
        trigger_type,
        options.reprocess,
        options.retain_months,
    )
    entities = [ENTITIES[name] for name in options.entities]
    warehouse = _load_warehouse(spark, options)
    store = StateStore(spark, options.state)
    if options.as_of:
        warehouse = warehouse.as_of(options.as_of)
    run_quality_job(warehouse, store, entities, run, with_drafts=options.with_drafts)
    _purge_if_requested(store, options)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the months before last month that have no scheduled run."""
    store = StateStore(spark, options.state)
    entity = ENTITIES[options.entity]
    for run in catch_up(
        _load_warehouse(spark, options),
        store,
        entity,
        options.since,
        options.at,
        options.retain_months,
    ):
        print(run.trigger_id(entity.name), run.start_date, run.end_date)
    _purge_if_requested(store, options)


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply retention without checking anything."""
    expire_state(StateStore(spark, options.state), options.at, options.retain_months)


def _decide(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set the flags of quarantined rows. Those set to true are released by the next run or expiry."""
    apply_decisions(
        StateStore(spark, options.state),
        spark.read.parquet(options.decisions),
        options.at,
    )


def _import_state(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the warehouse's routed_records, rule_ledger and run_summary into a store that lacks those tables."""
    StateStore(
        spark, options.state, exported_state(_load_warehouse(spark, options))
    ).adopt_opening()


def _abandon(spark: SparkSession, options: argparse.Namespace) -> None:
    """Discard an unfinished run, so that others may start."""
    print(StateStore(spark, options.state).abandon() or "no run is unfinished")


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of old table versions, which may be deleted once no reader needs them."""
    owners = (
        _get_stream_tables(spark, options).values()
        if options.stream
        else [StateStore(spark, options.state)]
    )
    for owner in owners:
        for path in owner.superseded_folders():
            print(path)


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print or export a stored table, such as summary, ledger or bad_project."""
    if not options.stream:
        rows = StateStore(spark, options.state).read(options.table)
    elif table := _get_stream_tables(spark, options).get(options.table):
        rows = table.read()
    else:
        raise StateError(f"the job {options.stream} has no table {options.table}")
    _write_or_show(rows, options.output)


def _load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mirror the stored tables into relational databases."""
    staging = (
        _database_from_config(spark, options.staging_database)
        if options.staging_database
        else None
    )
    load_state(
        StateStore(spark, options.state).snapshot(),
        _database_from_config(spark, options.quality_database),
        staging,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that land in <landing>/<table>.parquet/."""
    job = STREAM_JOBS[options.job](
        spark, options.state, _load_warehouse(spark, options)
    )
    streams = [
        stream_table(spark, parquet_path(options.landing, name), name)
        for name in job.sources
    ]
    job.start(*streams, every=options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print or export a named report, model or trial run."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def _purge_if_requested(store: StateStore, options: argparse.Namespace) -> None:
    if options.purge:
        print(f"freed {store.purge()} bytes")


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.source_database:
        return Warehouse(
            spark,
            partial(
                extract_table, _database_from_config(spark, options.source_database)
            ),
        )
    if options.namespace:
        return Warehouse.from_catalog(spark, options.namespace)
    return Warehouse.from_parquet(spark, options.data_dir)


def _get_stream_tables(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, KeyedTable]:
    root = Folder(spark, options.state)
    return {
        name: KeyedTable(root / name, key)
        for name, key in STREAM_JOBS[options.stream].tables.items()
    }


def _database_from_config(spark: SparkSession, settings: Path) -> Database:
    return Database(spark, **json.loads(settings.read_text()))


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    sources, state, clock, retention, purge, output, owner = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    database_help = (
        'JSON file with a JDBC "url" and, optionally, "properties" and "connections"'
    )
    source = sources.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data-dir", help="folder with the source tables as <name>.parquet"
    )
    source.add_argument(
        "--namespace", help="database of the session's catalog with the source tables"
    )
    source.add_argument("--source-database", type=Path, help=database_help)
    state.add_argument(
        "--state", required=True, help="shared folder in which the job keeps its tables"
    )
    clock.add_argument(
        "--at",
        required=True,
        type=datetime.fromisoformat,
        help="local run time, which names the run",
    )
    retention.add_argument(
        "--retain-months",
        type=int,
        default=DEFAULT_RETAIN_MONTHS,
        help="how long good rows stay",
    )
    purge.add_argument(
        "--purge",
        action="store_true",
        help="at the end, delete this command's own superseded tables",
    )
    output.add_argument(
        "--output",
        help="new folder for all rows as Parquet; otherwise the first are printed",
    )
    owner.add_argument(
        "--stream",
        choices=STREAM_JOBS,
        help="the streaming job, if the state folder is that of one",
    )

    parser = argparse.ArgumentParser(
        prog="siftgate", description="Incremental data-quality checks on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add(_run, sources, state, clock, retention, purge)
    run.add_argument("entities", nargs="+", choices=ENTITIES)
    run.add_argument(
        "--start-date",
        help="first day to check; without both dates, last month is checked",
    )
    run.add_argument("--end-date", help="last day to check")
    run.add_argument(
        "--trigger-type",
        choices=(SCHEDULED, MANUAL),
        help="default: manual if dates are given",
    )
    run.add_argument(
        "--reprocess", action="store_true", help="check every quarantined key again"
    )
    run.add_argument(
        "--with-drafts",
        action="store_true",
        help="also run the approved rules of draft_catalog",
    )
    run.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="read the histories as they stood at this local time",
    )

    backlog = add(_catch_up, sources, state, clock, retention, purge)
    backlog.add_argument("entity", choices=ENTITIES)
    backlog.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="a day of the schedule's first month",
    )

    add(_expire, state, clock, retention)
    add(_decide, state, clock).add_argument(
        "decisions", help="Parquet table of table_name, uid and flag"
    )
    add(_import_state, sources, state)
    add(_abandon, state)
    add(_superseded, state, owner)
    add(_show, state, owner, output).add_argument("table")

    load = add(_load_database, state)
    load.add_argument(
        "--quality-database", required=True, type=Path, help=database_help
    )
    load.add_argument(
        "--staging-database", type=Path, help="likewise; default: the quality database"
    )

    stream = add(_stream, sources, state)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which new versions arrive"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: drain and stop",
    )

    query = add(_query, output)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--data-dir",
        required=True,
        help="folder with the source tables as <name>.parquet",
    )
    return parser
