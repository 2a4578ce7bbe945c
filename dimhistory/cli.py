"""Command-line interface: ``python -m dimhistory COMMAND``."""

import importlib
import logging
import os
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from dimhistory import users
from dimhistory.intake.synthetic import num_updates_for
from dimhistory.jobs import backfill, database_ingest, ingest, loader, maintenance
from dimhistory.session import build_session
from dimhistory.sources.change_log import ChangeLog
from dimhistory.sources.csv_files import export_csv
from dimhistory.sources.database import Database
from dimhistory.sources.database_tables import DatabaseDimension, DatabaseLog
from dimhistory.sources.dimension import Dimension
from dimhistory.sources.store import Store
from dimhistory.spec import DimensionSpec
from dimhistory.streaming.deliveries import read_landing_stream
from dimhistory.streaming.ingest import start_ingest
from dimhistory.streaming.loader import POLL_SECONDS, follow, start_loader
from dimhistory.versioning.schedule import collect_poll_schedule

PASSWORD_VARIABLE = "DIMHISTORY_DB_PASSWORD"

_COLUMN_ROLES = ("key", "tracked", "carried", "tie_break", "required")

# Shared option definitions; each command lists the ones it accepts.
_OPTIONS = {
    "log": {"help": "the folder of a stored change log"},
    "dimension": {"help": "the folder of a stored dimension"},
    "store": {"help": "the folder of a stored log or dimension"},
    "source": {"help": "the files to read"},
    "target": {"help": "a new folder to write"},
    "polls": {"help": "a Parquet schedule with one poll_id and polled_at per cycle"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp; by default, now",
    },
    "moment": {
        "type": datetime.fromisoformat,
        "help": "a time such as 2026-05-11T00:00",
    },
    "every": {"type": int, "help": "run every so many seconds until stopped"},
    "users": {"type": int, "default": 1000, "help": "how many users to invent"},
    "cycles": {
        "type": int,
        "help": "how many batches of users, each followed by its updates",
    },
    "seed": {"type": int, "default": 42},
    "url": {"help": "the JDBC address of the database"},
    "user": {
        "help": f"the database user, whose password is read from {PASSWORD_VARIABLE}"
    },
    "log_table": {"default": "user_log"},
    "dimension_table": {"default": "user_dim"},
    "name": {"help": "a query of dimhistory.plans, such as reports.users_as_of"},
    "sequence": {"help": "the sequence column, for a log other than that of users"},
    **{
        role: {"nargs": "+", "default": [], "metavar": "COLUMN"}
        for role in _COLUMN_ROLES
    },
}


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _open_log(spark: SparkSession, given: Namespace) -> ChangeLog:
    return ingest.user_log(spark, given.log)


def _open_existing_log(spark: SparkSession, given: Namespace) -> ChangeLog:
    """Open the log or exit if it is missing, so a mistyped path is not read as an empty log."""
    log = _open_log(spark, given)
    if not log.exists():
        raise SystemExit(f"there is no log in {given.log}")
    return log


def _open_database_log(spark: SparkSession, given: Namespace) -> DatabaseLog:
    database = Database(spark, given.url, given.user, os.environ.get(PASSWORD_VARIABLE))
    spec = users.USERS
    return DatabaseLog(
        database, given.log_table, spec, users.BASE_LOG_SCHEMA, uuids=spec.key
    )


def _open_dimension(spark: SparkSession, given: Namespace) -> Dimension:
    return Dimension(spark, given.dimension, users.USERS)


@contextmanager
def _shutdown_event() -> Iterator[threading.Event]:
    """Yield an event that SIGINT and SIGTERM set instead of interrupting a running cycle."""
    shutdown = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    prev_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown.set()) for signum in signals
    }
    try:
        yield shutdown
    finally:
        for signum, handler in prev_handlers.items():
            signal.signal(signum, handler)


def _await_termination_or_shutdown(query: StreamingQuery) -> None:
    with _shutdown_event() as shutdown:
        while not shutdown.is_set() and not query.awaitTermination(1):
            pass


def _run_stream(query: StreamingQuery) -> None:
    _await_termination_or_shutdown(query)
    query.stop()


def adopt_log(spark: SparkSession, given: Namespace) -> None:
    """Initialize a stored log from an existing Parquet log, without copying it."""
    _open_log(spark, given).adopt(given.source)


def adopt_dimension(spark: SparkSession, given: Namespace) -> None:
    """Initialize a stored dimension from an existing Parquet dimension, without copying it."""
    _open_dimension(spark, given).adopt(given.source, users.DIMENSION_SCHEMA)


def ingest_records(spark: SparkSession, given: Namespace) -> None:
    """Append batches of person records to a log, then run a load cycle if --dimension is set."""
    records = _read(spark, given.source, users.INBOX_SCHEMA)
    log = _open_log(spark, given)
    if given.dimension:
        ingest.ingest_and_load(records, log, _open_dimension(spark, given), given.clock)
    else:
        ingest.ingest_batches(records, log, given.clock)


def ingest_json(spark: SparkSession, given: Namespace) -> None:
    """Append person records from JSON Lines files to a log."""
    line_no = monotonically_increasing_id().alias("line_no")
    lines = spark.read.text(given.source).select(line_no, col("value").alias("body"))
    ingest.ingest_lines(lines, _open_log(spark, given), given.clock)


def ingest_stream(spark: SparkSession, given: Namespace) -> None:
    """Stream batches of person records from a landing folder into a log, exactly once."""
    records = read_landing_stream(spark, given.source, users.INBOX_SCHEMA)
    _run_stream(start_ingest(records, _open_log(spark, given), every=given.every))


def ingest_database(spark: SparkSession, given: Namespace) -> None:
    """Append batches of person records to a database log, writing rejects to --store."""
    records = _read(spark, given.source, users.INBOX_SCHEMA)
    report_store = Store(spark, given.store)
    database_ingest.ingest_batches(
        records, _open_database_log(spark, given), report_store, given.clock
    )


def apply_edits(spark: SparkSession, given: Namespace) -> None:
    """Apply edit requests by appending the resulting row images to a log."""
    edits = _read(spark, given.source, users.EDITS_SCHEMA)
    ingest.apply_edits(edits, _open_existing_log(spark, given))


def generate(spark: SparkSession, given: Namespace) -> None:
    """Append synthetic users, and a tenth as many updates, to --log or to the database at --url."""
    if bool(given.log) == bool(given.url):
        raise SystemExit("give either --log or --url")
    log = _open_log(spark, given) if given.log else _open_database_log(spark, given)
    ingest.add_invented_users(log, given.users, given.seed, given.clock)
    # Vary the seed per call; otherwise the same rows would be updated every time.
    seed = given.seed + log.last_id
    ingest.add_invented_updates(log, num_updates_for(given.users), seed, given.clock)


def traffic(spark: SparkSession, given: Namespace) -> None:
    """Append multiple cycles of synthetic users and chained updates in one job."""
    start_time = given.clock or datetime.now()
    ingest.add_traffic(
        _open_log(spark, given), given.users, given.cycles, given.seed, start_time
    )


def load(spark: SparkSession, given: Namespace) -> None:
    """Run one load cycle over a stored log."""
    loader.load_pending(_open_existing_log(spark, given), _open_dimension(spark, given))


def load_files(spark: SparkSession, given: Namespace) -> None:
    """Run one load cycle, or a poll schedule, over a Parquet log of users or any other entity."""
    if given.sequence:
        roles = {role: tuple(getattr(given, role)) for role in _COLUMN_ROLES}
        spec = DimensionSpec(sequence=given.sequence, **roles)
        log = spark.read.parquet(given.source)
    else:
        spec = users.USERS
        log = _read(spark, given.source, users.LOG_SCHEMA)
    dimension = Dimension(spark, given.dimension, spec)
    if not given.polls:
        loader.run_cycle(log, dimension)
        return
    schedule = collect_poll_schedule(_read(spark, given.polls, users.POLLS_SCHEMA))
    with _shutdown_event() as shutdown:
        loader.run_polls(log, dimension, schedule, should_stop=shutdown.is_set)


def load_stream(spark: SparkSession, given: Namespace) -> None:
    """Run a load cycle for the log files that arrive in a landing folder."""
    log = read_landing_stream(spark, given.source, users.LOG_SCHEMA)
    _run_stream(start_loader(log, _open_dimension(spark, given), given.every))


def load_live(spark: SparkSession, given: Namespace) -> None:
    """Run periodic load cycles until stopped, while another job appends to a stored log."""
    log = _open_log(spark, given)
    with follow(
        log, _open_dimension(spark, given), given.every or POLL_SECONDS
    ) as query:
        _await_termination_or_shutdown(query)


def load_database(spark: SparkSession, given: Namespace) -> None:
    """Run a load cycle on the log and dimension tables of a database."""
    log = _open_database_log(spark, given)
    target = DatabaseDimension(
        log.database, given.dimension_table, log.spec, users.DIMENSION_SCHEMA, log.uuids
    )
    with _shutdown_event() as shutdown:
        loader.load_database(log, target)
        while given.every and not shutdown.wait(given.every):
            loader.load_database(log, target)


def catch_up(spark: SparkSession, given: Namespace) -> None:
    """Merge every pending change from a stored log, not just the latest per user."""
    dimension = _open_dimension(spark, given)
    backfill.catch_up(
        _open_existing_log(spark, given).read_above(dimension.state().mark), dimension
    )


def rebuild(spark: SparkSession, given: Namespace) -> None:
    """Rebuild a dimension from the full history of a stored log."""
    backfill.rebuild(
        _open_existing_log(spark, given).read(), _open_dimension(spark, given)
    )


def compact_log(spark: SparkSession, given: Namespace) -> None:
    """Archive the log rows that the dimension no longer needs, and compact the log's segments."""
    maintenance.compact_log(
        _open_existing_log(spark, given), _open_dimension(spark, given).state().mark
    )


def roll_back(spark: SparkSession, given: Namespace) -> None:
    """Roll back the loads after a given timestamp."""
    maintenance.roll_back(_open_dimension(spark, given), given.moment)


def repair(spark: SparkSession, given: Namespace) -> None:
    """Repair a manually edited dimension."""
    maintenance.repair(_open_dimension(spark, given))


def archive(spark: SparkSession, given: Namespace) -> None:
    """Move versions closed before a given timestamp into a monthly archive."""
    maintenance.archive_versions(_open_dimension(spark, given), given.moment)


def erase(spark: SparkSession, given: Namespace) -> None:
    """Apply erasure requests to a log and a dimension."""
    requests = _read(spark, given.source, users.ERASURES_SCHEMA)
    log = _open_existing_log(spark, given)
    maintenance.erase(requests, log, _open_dimension(spark, given), users.ERASED_VALUES)


def export(spark: SparkSession, given: Namespace) -> None:
    """Write a dimension as CSV files."""
    export_csv(_open_dimension(spark, given).read(), given.target)


def unlisted(spark: SparkSession, given: Namespace) -> None:
    """Print the folders in a store that its latest commit no longer references."""
    for folder in Store(spark, given.store).unlisted_folders():
        print(folder)


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query over a folder of tables; preview the result or write it in full."""
    module_name, _, function_name = given.name.rpartition(".")
    plan = getattr(
        importlib.import_module(f"dimhistory.plans.{module_name}"), function_name
    )
    result = plan(spark, given.source)
    if given.target:
        result.write.parquet(given.target)
    else:
        result.show()


# Maps each command to its (required, optional) option names.
_COMMANDS: dict[
    Callable[[SparkSession, Namespace], None], tuple[list[str], list[str]]
] = {
    adopt_log: (["source", "log"], []),
    adopt_dimension: (["source", "dimension"], []),
    ingest_records: (["source", "log"], ["dimension", "clock"]),
    ingest_json: (["source", "log"], ["clock"]),
    ingest_stream: (["source", "log"], ["every"]),
    ingest_database: (["source", "url", "store"], ["user", "log_table", "clock"]),
    apply_edits: (["source", "log"], []),
    generate: ([], ["log", "url", "user", "log_table", "users", "seed", "clock"]),
    traffic: (["log", "cycles"], ["users", "seed", "clock"]),
    load: (["log", "dimension"], []),
    load_files: (["source", "dimension"], ["polls", "sequence", *_COLUMN_ROLES]),
    load_stream: (["source", "dimension"], ["every"]),
    load_live: (["log", "dimension"], ["every"]),
    load_database: (["url"], ["user", "log_table", "dimension_table", "every"]),
    catch_up: (["log", "dimension"], []),
    rebuild: (["log", "dimension"], []),
    compact_log: (["log", "dimension"], []),
    roll_back: (["dimension", "moment"], []),
    repair: (["dimension"], []),
    archive: (["dimension", "moment"], []),
    erase: (["source", "log", "dimension"], []),
    export: (["dimension", "target"], []),
    unlisted: (["store"], []),
    query: (["name", "source"], ["target"]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "dimhistory", description="Keep history dimensions from change logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default, the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dimhistory").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
