"""Queries that load, store and maintain the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from meterline.jobs import bronze, refresh, silver, training
from meterline.operators import lineage, reports
from meterline.plans import inputs
from meterline.plans.inputs import (
    FEATURE_COLUMNS_SQL,
    TRIP_KEY_SQL,
    SILVER_COLUMNS_SQL,
    TRIP_COLUMNS_SQL,
    WITH_LAYERS_SQL,
)
from meterline.schemas import DURATION, INT, PREDICTION_SCHEMA, TRIP_SCHEMA
from meterline.sources import tables
from meterline.sources.database import SILVER_TABLE
from meterline.sources.parquet import read_parquet, write_parquet
from meterline.sources.scratch import new_scratch_path

# Number of batches the incremental queries use to process the backlog of daily loads.
CATCH_UP_RUNS = 2

RAW_TRIPS_SQL = "SELECT * FROM taxi_trips"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips using the schema stored in their Parquet files."""
    return read_parquet(spark, tables.path(data_dir, tables.TRIPS))


SILVER_SQL = f"{WITH_LAYERS_SQL} SELECT * FROM silver"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver to Parquet, partitioned by month, and return the stored rows."""
    return write_parquet(
        inputs.get_silver_trips(spark, data_dir),
        new_scratch_path(spark, "silver"),
        partition_by=["month"],
    )


def parquet_compact(
    spark: SparkSession, data_dir: str, file_count: int = 8
) -> DataFrame:
    """Compact the loads into evenly sized files and return each row with its new file name."""
    compacted = bronze.compact(
        spark,
        tables.path(data_dir, tables.LOADS),
        new_scratch_path(spark, "compacted"),
        file_count,
    )
    return compacted.select("*", "_metadata.file_name")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw trips into bronze and return them with their ingestion timestamp and source file."""
    return bronze.ingest(
        spark, tables.path(data_dir, tables.TRIPS), new_scratch_path(spark, "bronze")
    )


_INT_COLUMNS = [field.name for field in TRIP_SCHEMA if field.dataType == INT]
_IS_VALID_INT_SQL = (
    "(isfinite({0}) AND {0} = trunc({0}) AND {0} BETWEEN -2147483648 AND 2147483647)"
)
UNIFIED_TRIPS_SQL = f"""
SELECT * REPLACE ({", ".join(f"CASE WHEN {_IS_VALID_INT_SQL.format(c)} THEN try_cast({c} AS INT) END AS {c}" for c in _INT_COLUMNS)}),
       0::DOUBLE AS cbd_congestion_fee,
       'trip_archive' AS origin,
       {" + ".join(f"({_IS_VALID_INT_SQL.format(c)} IS FALSE)::INT" for c in _INT_COLUMNS)} AS lost_values
FROM trip_archive
UNION ALL
SELECT *, 'taxi_trips', 0 FROM taxi_trips"""


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived and current trips to one dataset with the current schema and return it."""
    source_paths = {
        table: tables.path(data_dir, table) for table in (tables.ARCHIVE, tables.TRIPS)
    }
    return bronze.unify_schemas(spark, source_paths, new_scratch_path(spark, "trips"))


LATEST_LOADS_SQL = """
SELECT * FROM trip_loads QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY source_file)"""


def bronze_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loads to bronze in incremental batches and return the latest load of each source file."""
    path = new_scratch_path(spark, "bronze")
    for batch in lineage.split_backlog(
        tables.read_loads(spark, data_dir), CATCH_UP_RUNS
    ):
        bronze.apply_loads(batch, path)
    return bronze.current_bronze_table(spark, path).read().drop("file_key")


LOAD_AUDIT_SQL = f"""{WITH_LAYERS_SQL}
SELECT source_file, ingestion_timestamp,
       (row_number() OVER history)::INT AS load_number,
       count(*) AS bronze_rows,
       count(*) FILTER (in_silver) AS silver_rows,
       count(*) FILTER (timezone('UTC', ingestion_timestamp)::DATE - tpep_pickup_datetime::DATE > 2) AS late_rows,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       count(*) - lag(count(*)) OVER history AS row_change
FROM loads
GROUP BY source_file, ingestion_timestamp
WINDOW history AS (PARTITION BY source_file ORDER BY ingestion_timestamp)"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze, silver and late-arriving row counts and reload history for each file load."""
    return lineage.audit_loads(tables.read_loads(spark, data_dir))


ARRIVAL_DELAYS_SQL = """
SELECT *, 100 * sum(row_count) OVER (PARTITION BY vendorid ORDER BY days_late)
              / sum(row_count) OVER (PARTITION BY vendorid) AS arrived_pct
FROM (SELECT vendorid, (timezone('UTC', ingestion_timestamp)::DATE - tpep_pickup_datetime::DATE)::INT AS days_late,
             count(*) AS row_count
      FROM trip_loads WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)"""


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's ingestion delays in days, to show when daily metrics can be considered final."""
    return lineage.compute_arrival_delays(tables.read_loads(spark, data_dir))


LOADED_SILVER_SQL = f"{WITH_LAYERS_SQL} SELECT * FROM loaded_silver"


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver database table with the cleaned loads and return it."""
    return silver.refresh_table(
        spark, tables.path(data_dir, tables.LOADS), inputs.get_database(spark)
    )


def silver_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise bronze and silver from the raw trips, export silver to the database and return the table."""
    raw_path = tables.path(data_dir, tables.TRIPS)
    return refresh.export_silver(
        spark, raw_path, new_scratch_path(spark, "layers"), inputs.get_database(spark)
    )


FEATURE_TABLE_SQL = (
    f"{WITH_LAYERS_SQL} SELECT {FEATURE_COLUMNS_SQL}, trip_duration FROM silver"
)


def feature_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver to the database and read back the features and label."""
    database = inputs.get_database(spark)
    database.replace(inputs.get_silver_trips(spark, data_dir), SILVER_TABLE)
    return training.load_features(spark, database)


def jdbc_sink(
    spark: SparkSession, data_dir: str, table: str = "meterline_duration_cube"
) -> DataFrame:
    """Publish the duration cube to a database table for dashboard queries and read it back."""
    database = inputs.get_database(spark)
    database.replace(
        reports.duration_cube(inputs.get_silver_trips(spark, data_dir)), table
    )
    return database.read(spark, table)


PREDICTIONS_SQL = "SELECT * FROM eta_predictions"


def jdbc_scan(
    spark: SparkSession, data_dir: str, table: str = "meterline_log_copy"
) -> DataFrame:
    """Copy the prediction log to a database table and read it back in parallel, partitioned by id range."""
    database = inputs.get_database(spark)
    database.replace(tables.read_predictions(spark, data_dir), table)
    return database.read(spark, table, split_by="id", schema=PREDICTION_SCHEMA)


LATEST_TRIP_VERSIONS_SQL = f"""{WITH_LAYERS_SQL},
versions AS (
    SELECT *, NULL::TIMESTAMPTZ AS ingestion_timestamp FROM silver
    UNION ALL
    SELECT {SILVER_COLUMNS_SQL}, ingestion_timestamp FROM loads WHERE in_silver)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY {TRIP_KEY_SQL} ORDER BY ingestion_timestamp DESC NULLS LAST, row({TRIP_COLUMNS_SQL}) DESC) = 1"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw trips and then the loads into silver, and return the latest version of each trip."""
    path = new_scratch_path(spark, "silver")
    silver.merge_trips(tables.trips(spark, data_dir), path)
    silver.merge_trips(tables.read_loads(spark, data_dir), path)
    return silver.merged_silver_table(spark, path).read().drop("pickup_date")


BACKFILLED_DATES_SQL = f"""{WITH_LAYERS_SQL}
SELECT tpep_pickup_datetime::DATE AS pickup_date,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after,
       avg(trip_duration) AS avg_trip_duration
FROM (SELECT *, false AS added FROM silver UNION ALL SELECT *, true FROM loaded_silver)
GROUP BY ALL"""


def silver_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per pickup date before and after backfilling new and late-arriving trips from the loads."""
    path = new_scratch_path(spark, "silver")
    silver.add_delivery(tables.trips(spark, data_dir), path, tables.TRIPS)
    silver.add_delivery(tables.read_loads(spark, data_dir), path, tables.LOADS)
    is_backfilled = col("delivery") == tables.LOADS
    silver_trips = silver.dated_silver_table(spark, path).read()
    return silver_trips.groupBy("pickup_date").agg(
        count_if(~is_backfilled).alias("rows_before"),
        count_if(is_backfilled).alias("rows_added"),
        count("*").alias("rows_after"),
        avg(DURATION).alias("avg_trip_duration"),
    )
