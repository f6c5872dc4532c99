"""Shared query inputs and their SQL equivalents."""

import hashlib
import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs import training
from meterline.ml.features import DURATION_FEATURES
from meterline.operators.cleaning import EXPLORATION_RULES, clean_trips
from meterline.operators.requests import validate_requests
from meterline.schemas import DOUBLE, TRIP_SCHEMA, TRIP_KEY
from meterline.sources import files, tables
from meterline.sources.database import (
    Database,
    database_from_environment,
    scratch_database,
)
from meterline.sources.models import find_serving_folder
from meterline.sources.scratch import get_application_folder

_training_lock = threading.Lock()


def get_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw trips."""
    return clean_trips(tables.trips(spark, data_dir))


def get_silver_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the daily loads."""
    return clean_trips(tables.read_loads(spark, data_dir))


def get_exploration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw trips, keeping those with the unknown rate code."""
    return clean_trips(tables.trips(spark, data_dir), EXPLORATION_RULES)


def get_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and the nine typed features of each valid request."""
    validated = validate_requests(tables.read_requests(spark, data_dir))
    return validated.filter("is_valid").select("request_id", *DURATION_FEATURES.inputs)


def get_database(spark: SparkSession) -> Database:
    """Return the database configured in the environment, falling back to a new scratch database."""
    return database_from_environment() or scratch_database(spark)


def get_model_path(spark: SparkSession, data_dir: str) -> str:
    """Return this application's duration model path for ``data_dir``. It changes whenever the trip files change."""
    fingerprint = files.fingerprint(spark, tables.path(data_dir, tables.TRIPS))
    return files.join(
        get_application_folder(spark),
        f"model-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}",
    )


def ensure_saved_model(spark: SparkSession, data_dir: str) -> str:
    """Return the path from :func:`get_model_path`, first training a model if none is saved there."""
    path = get_model_path(spark, data_dir)
    with _training_lock:
        if find_serving_folder(spark, path) is None:
            training.train(get_silver_trips(spark, data_dir), path)
    return path


TRIP_COLUMNS_SQL = ", ".join(TRIP_SCHEMA.names)
TRIP_KEY_SQL = ", ".join(TRIP_KEY)
FEATURE_COLUMNS_SQL = """
    trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, airport_fee,
    ratecodeid, pickuphour, dayof_week"""

MISSING_SQL = {
    field.name: (
        "({0} IS NULL OR isnan({0}))" if field.dataType == DOUBLE else "{0} IS NULL"
    ).format(field.name)
    for field in TRIP_SCHEMA
}
COMPLETE_SQL = f"NOT ({' OR '.join(MISSING_SQL.values())})"
DURATION_MINUTES_SQL = """round(
    date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) / 60,
    2)"""
CALENDAR_SQL = """
    hour(tpep_pickup_datetime)::INT AS pickuphour,
    (dayofweek(tpep_pickup_datetime) + 1)::INT AS dayof_week,
    month(tpep_pickup_datetime)::INT AS month"""
PLAUSIBLE_SQL = f"""{COMPLETE_SQL}
    AND passenger_count > 0
    AND trip_distance > 0 AND trip_distance < 200
    AND trip_duration > 0 AND trip_duration <= 120
    AND fare_amount > 0 AND fare_amount <= 500"""
SILVER_COLUMNS_SQL = f"{TRIP_COLUMNS_SQL}, trip_duration, pickuphour, dayof_week, month"

# Shared CTEs: the raw trips and daily loads with derived columns, plus the silver version of each.
WITH_LAYERS_SQL = f"""
WITH timed_trips AS (SELECT *, {DURATION_MINUTES_SQL} AS trip_duration, {CALENDAR_SQL} FROM taxi_trips),
timed_loads AS (SELECT *, {DURATION_MINUTES_SQL} AS trip_duration, {CALENDAR_SQL} FROM trip_loads),
raw AS (SELECT *, ({PLAUSIBLE_SQL} AND ratecodeid <> 99) AS in_silver FROM timed_trips),
loads AS (SELECT *, ({PLAUSIBLE_SQL} AND ratecodeid <> 99) AS in_silver FROM timed_loads),
explored AS (SELECT {SILVER_COLUMNS_SQL} FROM timed_trips WHERE {PLAUSIBLE_SQL}),
silver AS (SELECT {SILVER_COLUMNS_SQL} FROM raw WHERE in_silver),
loaded_silver AS (SELECT {SILVER_COLUMNS_SQL} FROM loads WHERE in_silver)"""


def union_sql(template: str, names: Iterable[str]) -> str:
    """Substitute each of ``names`` for ``{0}`` in ``template`` and combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(template.format(name) for name in names)
