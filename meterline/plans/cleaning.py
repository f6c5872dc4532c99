"""Queries for the individual cleaning steps and the full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import cleaning
from meterline.plans import inputs
from meterline.plans.inputs import (
    CALENDAR_SQL,
    COMPLETE_SQL,
    DURATION_MINUTES_SQL,
    TRIP_COLUMNS_SQL,
)
from meterline.sources import tables

WITHOUT_LINEAGE_SQL = f"SELECT {TRIP_COLUMNS_SQL} FROM trip_loads"


def drop_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the two lineage columns from the daily loads."""
    return cleaning.drop_lineage(tables.read_loads(spark, data_dir))


COMPLETE_TRIPS_SQL = f"SELECT * FROM taxi_trips WHERE {COMPLETE_SQL}"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw trips that contain a null or NaN."""
    return cleaning.drop_incomplete(tables.trips(spark, data_dir))


OCCUPIED_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE passenger_count > 0"


def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with at least one passenger."""
    return cleaning.apply_rules(
        tables.trips(spark, data_dir), cleaning.passenger_rule()
    )


PLAUSIBLE_DISTANCES_SQL = """
SELECT * FROM taxi_trips WHERE isfinite(trip_distance) AND trip_distance > 0 AND trip_distance < 200"""


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a distance above 0 and below 200 miles."""
    return cleaning.apply_rules(tables.trips(spark, data_dir), cleaning.distance_rule())


PLAUSIBLE_FARES_SQL = "SELECT * FROM taxi_trips WHERE isfinite(fare_amount) AND fare_amount > 0 AND fare_amount <= 500"


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a fare above 0 and at most 500."""
    return cleaning.apply_rules(tables.trips(spark, data_dir), cleaning.fare_rule())


KNOWN_RATE_CODES_SQL = "SELECT * FROM taxi_trips WHERE ratecodeid <> 99"


def filter_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a known rate code."""
    return cleaning.apply_rules(
        tables.trips(spark, data_dir), cleaning.rate_code_rule()
    )


TIMED_TRIPS_SQL = f"SELECT *, {DURATION_MINUTES_SQL} AS trip_duration FROM taxi_trips"


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the duration in minutes to the raw trips."""
    return cleaning.with_duration(tables.trips(spark, data_dir))


PLAUSIBLE_DURATIONS_SQL = f"SELECT * FROM ({TIMED_TRIPS_SQL}) WHERE trip_duration > 0 AND trip_duration <= 120"


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the duration to the raw trips and keep those above 0 and at most 120 minutes."""
    return cleaning.apply_rules(
        trip_duration(spark, data_dir), cleaning.duration_rule()
    )


DATED_TRIPS_SQL = f"SELECT *, {CALENDAR_SQL} FROM taxi_trips"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup hour, day of week and month to the raw trips."""
    return cleaning.with_calendar(tables.trips(spark, data_dir))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the raw trips without writing the result."""
    return inputs.get_silver_trips(spark, data_dir)
