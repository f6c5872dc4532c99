"""Lineage tracking for bronze rows. A load is the set of rows sharing a source file and ingestion timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    desc,
    lag,
    lit,
    replace,
    row_number,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
)

from meterline.functions.numeric import percent
from meterline.functions.temporal import utc_date, wall_clock_date
from meterline.operators.cleaning import with_validation_flags
from meterline.operators.ordering import windowed_total
from meterline.schemas import PICKUP, TRIP_SCHEMA, TRIP_KEY

LOAD_KEY = ("source_file", "ingestion_timestamp")


def source_file() -> Column:
    """Return each row's source file path in a batch or streaming file scan."""
    uri = col("_metadata.file_path")
    # The path is percent-encoded. Escape literal plus signs so url_decode does not turn them into spaces.
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def with_lineage(
    df: DataFrame, loaded_at: datetime | Column | None = None
) -> DataFrame:
    """Add ``ingestion_timestamp`` (the current time by default) and ``source_file`` to a file scan."""
    ingestion_ts = current_timestamp() if loaded_at is None else lit(loaded_at)
    return df.withColumns(
        {"ingestion_timestamp": ingestion_ts, "source_file": source_file()}
    )


def get_latest_loads(bronze: DataFrame) -> DataFrame:
    """Return the latest ingestion timestamp for each source file."""
    return bronze.groupBy("source_file").agg(
        F.max("ingestion_timestamp").alias("ingestion_timestamp")
    )


def split_backlog(bronze: DataFrame, num_runs: int) -> list[DataFrame]:
    """Split a backlog into ``num_runs`` equal ingestion time intervals, oldest first, keeping each load intact.

    Backfilling one interval at a time limits the work lost if the job is interrupted.
    """
    if num_runs < 1:
        raise ValueError(f"at least one run is needed, not {num_runs}")
    ingestion_ts = col("ingestion_timestamp")
    min_ts, max_ts = (
        bronze.agg(
            unix_micros(F.min(ingestion_ts)), unix_micros(F.max(ingestion_ts))
        ).first()
        if num_runs > 1
        else (0, 0)
    )
    if min_ts == max_ts:
        return [bronze]
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * run // num_runs))
        for run in range(num_runs + 1)
    ]
    return [
        bronze.filter((ingestion_ts >= start) & (ingestion_ts < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def get_latest_trip_versions(trips: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate trips, keeping the most recently ingested version. Null ingestion timestamps sort as oldest.

    Ties are broken by the non-key trip columns, then by ``tie_breakers``, all descending. Spark keeps only the top
    row per trip in each input partition, so heavily duplicated trips are reduced before the shuffle.
    """
    non_key_columns = [name for name in TRIP_SCHEMA.names if name not in TRIP_KEY]
    sort_keys = ["ingestion_timestamp", *non_key_columns, *tie_breakers]
    version_window = Window.partitionBy(*TRIP_KEY).orderBy(*map(desc, sort_keys))
    return (
        trips.withColumn("_version", row_number().over(version_window))
        .filter("_version = 1")
        .drop("_version")
    )


def _days_late() -> Column:
    return datediff(utc_date("ingestion_timestamp"), wall_clock_date(PICKUP))


def audit_loads(bronze: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Summarise each load: bronze, silver and late row counts, pickup range and row change from the file's prior load."""
    loads_df = (
        with_validation_flags(bronze)
        .groupBy(*LOAD_KEY)
        .agg(
            count("*").alias("bronze_rows"),
            count_if("in_silver").alias("silver_rows"),
            count_if(_days_late() > late_after_days).alias("late_rows"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    file_window = Window.partitionBy("source_file").orderBy("ingestion_timestamp")
    return loads_df.select(
        *LOAD_KEY,
        row_number().over(file_window).alias("load_number"),
        *loads_df.columns[len(LOAD_KEY) :],
        (col("bronze_rows") - lag("bronze_rows").over(file_window)).alias("row_change"),
    )


def compute_arrival_delays(bronze: DataFrame) -> DataFrame:
    """Count rows by vendor and days from pickup to ingestion, with each vendor's cumulative arrival percentage."""
    grouped = bronze.filter(col(PICKUP).isNotNull()).groupBy(
        "vendorid", _days_late().alias("days_late")
    )
    counts_df = grouped.agg(count("*").alias("row_count"))
    arrived_pct = percent(col("running_total"), col("group_total")).alias("arrived_pct")
    return windowed_total(
        counts_df, col("row_count"), ["days_late"], ["vendorid"]
    ).select(*counts_df.columns, arrived_pct)
