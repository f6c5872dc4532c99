"""Readers for the input tables in a data folder. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas
from meterline.sources import files
from meterline.sources.parquet import read_parquet

TRIPS = "taxi_trips"
LOADS = "trip_loads"
ARCHIVE = "trip_archive"
REQUESTS = "eta_requests"
PREDICTIONS = "eta_predictions"
SERVED = "served_estimates"
REQUEST_TRIPS = "request_trips"


def path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the data folder."""
    return files.join(data_dir, f"{table}.parquet")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip records."""
    return read_parquet(spark, path(data_dir, TRIPS), schemas.TRIP_SCHEMA)


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze records from the daily loads, including lineage columns."""
    return read_parquet(spark, path(data_dir, LOADS), schemas.BRONZE_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated requests for trip duration estimates."""
    return read_parquet(spark, path(data_dir, REQUESTS), schemas.REQUEST_SCHEMA)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing prediction log."""
    return read_parquet(spark, path(data_dir, PREDICTIONS), schemas.PREDICTION_SCHEMA)


def read_served_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the estimates returned by the service, each with its request ID."""
    return read_parquet(spark, path(data_dir, SERVED), schemas.SERVED_PREDICTION_SCHEMA)


def read_request_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dispatch reports of the trips that followed the requests."""
    return read_parquet(
        spark, path(data_dir, REQUEST_TRIPS), schemas.REQUEST_TRIP_SCHEMA
    )
