"""Command-line interface. Each subcommand is generated from a function's name, docstring and parameters."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs import bronze, monitoring, refresh, serving, silver, training
from meterline.jobs import reports as report_jobs
from meterline.ml.boosting import Boosting
from meterline.operators import reports, routes
from meterline.plans.catalog import get_named_queries
from meterline.schemas import (
    BRONZE_SCHEMA,
    PREDICTION_SCHEMA,
    REQUEST_SCHEMA,
    SILVER_SCHEMA,
)
from meterline.session import build_session
from meterline.sources import files
from meterline.sources.database import (
    SILVER_TABLE,
    Database,
    FolderDatabase,
    database_from_environment,
)
from meterline.sources.parquet import read_parquet, write_parquet
from meterline.sources.trip_files import read_trip_files
from meterline.streaming import reports as report_streams
from meterline.streaming import requests as request_streams
from meterline.streaming import trips as trip_streams
from meterline.streaming.feed import Feed

Command = Callable[..., DataFrame | None]

MAX_DISPLAY_ROWS = 50

_COMMANDS: dict[str, Command] = {}
_OPTION_HELP = {
    "archive": "trip files of the older layout",
    "checkpoint": "folder in which the stream records its progress",
    "connections": "most database connections at a time; by default DATABASE_CONNECTIONS, or 8",
    "current": "trip files of the current layout",
    "cutoff": "wall-clock time, such as 2025-04-24; trips from then on judge the models",
    "data": "folder that holds the input tables",
    "database": "jdbc: URL or folder; by default the one that the environment names",
    "delivery": "name of this delivery; using a name again replaces its rows",
    "earlier_log": "Parquet copy of an earlier log, whose entries a new log begins with",
    "every": 'keep running, with a batch this often, such as "1 minute"',
    "file_count": "number of files to write",
    "folds": "number of cross-validation folds",
    "history": "silver dataset that the current model learned from",
    "log": "folder of the prediction log",
    "max_depth": "depth of each tree",
    "max_files": "most files in one batch",
    "model": "folder of the saved model",
    "model_version": "version recorded with each estimate",
    "output": "folder to write, replacing the earlier output",
    "password": "database password; DATABASE_PASSWORD keeps it out of the process list",
    "recent": "silver dataset of the trips loaded since",
    "rejects": "folder for the rejected rows",
    "source": "Parquet file or folder to read",
    "store": "folder that is kept up to date from run to run",
    "table": "name of the database table",
    "trees": "number of boosted trees",
    "user": "database user; by default DATABASE_USER",
}
_REPORTS = {
    "hourly": reports.duration_by_hour,
    "payment": reports.trips_by_payment,
    "cube": reports.duration_cube,
    "daily": reports.daily_trend,
    "routes": routes.route_durations,
}
_STREAMS = {
    "bronze": trip_streams.ingest_bronze,
    "silver": trip_streams.clean_to_silver,
    "distinct": trip_streams.deduplicate,
    "reports": report_streams.keep_reports,
    "zones": report_streams.keep_zone_windows,
    "requests": request_streams.monitor_arrivals,
}


def _command(function: Command) -> Command:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _create_database(
    address: str | None,
    user: str | None,
    connections: int | None,
    password: str | None = None,
) -> Database:
    options = {
        "ADDRESS": address,
        "USER": user,
        "PASSWORD": password,
        "CONNECTIONS": connections,
    }
    overrides = {
        f"DATABASE_{name}": str(value)
        for name, value in options.items()
        if value is not None
    }
    database = database_from_environment({**os.environ, **overrides})
    if database is None:
        raise SystemExit(
            "name a database with --database, DATABASE_ADDRESS, or DATABASE_HOST and DATABASE_NAME"
        )
    return database


def _read_bronze(spark: SparkSession, source: str) -> DataFrame:
    return read_trip_files(spark, [source]).to(BRONZE_SCHEMA)


def _write_if_requested(result: DataFrame, output: str | None) -> DataFrame:
    return write_parquet(result, output) if output else result


@_command
def ingest(spark: SparkSession, source: str, output: str) -> None:
    """Overwrite bronze with raw trips, adding the ingestion timestamp and source file."""
    bronze.ingest(spark, source, output)


@_command
def apply_loads(spark: SparkSession, source: str, store: str) -> None:
    """Apply bronze loads to a table that keeps the latest load of each source file."""
    bronze.apply_loads(_read_bronze(spark, source), store)


@_command
def unify(spark: SparkSession, archive: str, current: str, output: str) -> None:
    """Conform archived and current trips to the current schema and write their union."""
    bronze.unify_schemas(spark, {"archive": archive, "current": current}, output)


@_command
def compact(spark: SparkSession, source: str, output: str, file_count: int) -> None:
    """Compact a Parquet dataset into the given number of evenly sized files."""
    bronze.compact(spark, source, output, file_count)


@_command
def clean(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    table: str = SILVER_TABLE,
    user: str | None = None,
    connections: int | None = None,
) -> None:
    """Overwrite the silver database table with cleaned bronze trips."""
    silver.refresh_table(
        spark, source, _create_database(database, user, connections), table
    )


@_command
def quarantine(spark: SparkSession, source: str, output: str, rejects: str) -> None:
    """Split bronze into a silver dataset and quarantined rows with rejection reasons."""
    silver.refresh_with_quarantine(spark, source, output, rejects)


@_command
def merge(spark: SparkSession, source: str, store: str) -> None:
    """Upsert raw or bronze trips into a silver table, keeping the latest version of each trip."""
    silver.merge_trips(_read_bronze(spark, source), store)


@_command
def backfill(spark: SparkSession, source: str, store: str, delivery: str) -> None:
    """Add a named delivery of new and late-arriving trips to a silver table partitioned by pickup date."""
    silver.add_delivery(_read_bronze(spark, source), store, delivery)


@_command
def export(
    spark: SparkSession,
    source: str,
    output: str,
    database: str | None = None,
    table: str = SILVER_TABLE,
    user: str | None = None,
    connections: int | None = None,
) -> None:
    """Refresh bronze and silver from raw trips, and publish silver as a database table."""
    refresh.export_silver(
        spark, source, output, _create_database(database, user, connections), table
    )


@_command
def refresh_all(
    spark: SparkSession, source: str, output: str, trees: int = Boosting.trees
) -> DataFrame:
    """Run the daily refresh of bronze, silver and the saved model from raw trips."""
    return refresh.refresh_all(spark, source, output, Boosting(trees=trees))


@_command
def explore(
    spark: SparkSession, source: str, output: str, trees: int = Boosting.trees
) -> DataFrame:
    """Ingest raw trips, select numeric features by correlation, then train and save a model."""
    return refresh.explore_and_train(
        spark, source, output, settings=Boosting(trees=trees)
    )


@_command
def train(
    spark: SparkSession,
    model: str,
    database: str | None = None,
    table: str = SILVER_TABLE,
    user: str | None = None,
    password: str | None = None,
    connections: int | None = None,
    trees: int = Boosting.trees,
    max_depth: int = Boosting.max_depth,
) -> DataFrame:
    """Train the duration model on the silver database table and save it."""
    db = _create_database(database, user, connections, password)
    return training.train_from_table(
        spark, db, model, table, settings=Boosting(trees=trees, max_depth=max_depth)
    )


@_command
def train_pretrip(
    spark: SparkSession, source: str, model: str, trees: int = Boosting.trees
) -> None:
    """Train the pre-trip model, which uses no amount columns, on a silver dataset and save it."""
    training.train_pretrip(
        read_parquet(spark, source, SILVER_SCHEMA), model, Boosting(trees=trees)
    )


@_command
def tune(spark: SparkSession, source: str, model: str, folds: int = 3) -> DataFrame:
    """Cross-validate depth and number of trees on a silver dataset, and save the best model."""
    return training.tune(read_parquet(spark, source, SILVER_SCHEMA), model, folds=folds)


@_command
def promote(
    spark: SparkSession,
    history: str,
    recent: str,
    cutoff: datetime,
    model: str,
    trees: int = Boosting.trees,
) -> DataFrame:
    """Retrain with recent silver data, and promote the new model only if it performs better from the cutoff onward."""
    history_df, recent_df = (
        read_parquet(spark, path, SILVER_SCHEMA) for path in (history, recent)
    )
    return training.retrain_and_promote(
        history_df, recent_df, cutoff, model, settings=Boosting(trees=trees)
    )


@_command
def score(
    spark: SparkSession,
    source: str,
    model: str,
    log: str,
    rejects: str,
    earlier_log: str | None = None,
    model_version: float = serving.MODEL_VERSION,
    database: str | None = None,
    table: str | None = None,
    user: str | None = None,
    connections: int | None = None,
) -> None:
    """Validate and score requests and log the predictions. With --database or --table, also write them to a database."""
    if earlier_log:
        files.require_disjoint_paths(spark, earlier_log, log)
        serving.PredictionLog(spark, log).start_from(
            read_parquet(spark, earlier_log, PREDICTION_SCHEMA)
        )
    requests = read_parquet(spark, source, REQUEST_SCHEMA)
    if database or table:
        db = _create_database(database, user, connections)
        serving.score_into_table(
            requests, model, log, rejects, db, table or serving.LOG_TABLE, model_version
        )
    else:
        serving.score_requests(requests, model, log, rejects, model_version)


@_command
def monitor(spark: SparkSession, source: str, model: str, store: str) -> DataFrame:
    """Record the saved model's accuracy for each bronze load date."""
    return monitoring.monitor_accuracy(
        _read_bronze(spark, source), model, store
    ).orderBy("load_date")


@_command
def report(
    spark: SparkSession,
    name: Literal[*_REPORTS],
    database: str | None = None,
    table: str = SILVER_TABLE,
    user: str | None = None,
    connections: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute a report from the silver database table."""
    db = _create_database(database, user, connections)
    if output and isinstance(db, FolderDatabase):
        files.require_disjoint_paths(spark, files.join(db.path, table), output)
    return _write_if_requested(
        _REPORTS[name](db.read(spark, table, silver.SPLIT_COLUMN)), output
    )


@_command
def update_totals(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Incrementally update the totals per hour and payment type from bronze loads."""
    return report_jobs.update_totals(_read_bronze(spark, source), store)


@_command
def zone_percentiles(
    spark: SparkSession,
    store: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute duration percentiles per zone from daily summaries, first rebuilt from silver if --source is given."""
    if source:
        files.require_disjoint_paths(spark, source, store)
        report_jobs.store_duration_summaries(
            read_parquet(spark, source, SILVER_SCHEMA), store
        )
    return _write_if_requested(
        routes.roll_up_summaries(read_parquet(spark, store)), output
    )


@_command
def stream(
    spark: SparkSession,
    name: Literal[*_STREAMS],
    source: str,
    store: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Update a table from a file stream until caught up, or indefinitely with --every "1 minute"."""
    _STREAMS[name](
        spark, Feed(source, checkpoint, every, max_files), store
    ).awaitTermination()


@_command
def stream_score(
    spark: SparkSession,
    source: str,
    model: str,
    log: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
    model_version: float = serving.MODEL_VERSION,
) -> None:
    """Validate, score and log requests as their files arrive."""
    stream_config = Feed(source, checkpoint, every, max_files)
    request_streams.start_scoring_stream(
        spark, stream_config, model, log, rejects, model_version
    ).awaitTermination()


@_command
def query(
    spark: SparkSession,
    name: Literal[*get_named_queries()],
    data: str,
    output: str | None = None,
) -> DataFrame:
    """Run a named query on a data directory."""
    if output:
        files.require_disjoint_paths(spark, data, output)
    return _write_if_requested(get_named_queries()[name](spark, data), output)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if get_origin(parameter.annotation) is Literal:
        choices = get_args(parameter.annotation)
        parser.add_argument(
            parameter.name,
            choices=choices,
            metavar=parameter.name,
            help=", ".join(choices),
        )
        return
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    required = parameter.default is parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=datetime.fromisoformat if arg_type is datetime else arg_type,
        required=required,
        default=None if required else parameter.default,
        help=_OPTION_HELP[parameter.name]
        + ("" if required or parameter.default is None else " (%(default)s)"),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="meterline", description="Taxi trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result, if any."""
    args = vars(build_parser().parse_args(argv))
    result = _COMMANDS[args.pop("command")](
        SparkSession.getActiveSession() or build_session(), **args
    )
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
