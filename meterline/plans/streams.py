"""Streaming queries that process all available files of a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterline.jobs.serving import PredictionLog, rejected_requests_table
from meterline.plans import inputs
from meterline.plans.inputs import TRIP_COLUMNS_SQL, WITH_LAYERS_SQL
from meterline.plans.serving import VALIDATED_REQUESTS_SQL
from meterline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from meterline.sources import tables
from meterline.sources.incremental import ParquetTable
from meterline.sources.parquet import read_parquet
from meterline.sources.scratch import new_scratch_path
from meterline.streaming import reports, requests, trips
from meterline.streaming.feed import Feed


def _create_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return Feed(tables.path(data_dir, table), new_scratch_path(spark, "checkpoint"))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw trip file exactly once and return the bronze table."""
    path = new_scratch_path(spark, "bronze")
    trips.ingest_bronze(
        spark, _create_feed(spark, data_dir, tables.TRIPS), path
    ).awaitTermination()
    return ParquetTable(spark, path, BRONZE_SCHEMA).read()


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of loads, append it to silver and return the table."""
    path = new_scratch_path(spark, "silver")
    trips.clean_to_silver(
        spark, _create_feed(spark, data_dir, tables.LOADS), path
    ).awaitTermination()
    return read_parquet(spark, path, SILVER_SCHEMA)


DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM trip_loads"


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip records in the stream of loads, where files and rows can be redelivered."""
    path = new_scratch_path(spark, "trips")
    trips.deduplicate(
        spark, _create_feed(spark, data_dir, tables.LOADS), path
    ).awaitTermination()
    return trips.get_distinct_trips_table(spark, path).read().drop("pickup_date")


RUNNING_REPORTS_SQL = f"""{WITH_LAYERS_SQL}
SELECT 'hour' AS report, pickuphour AS group_value, count(*) AS total_trips, avg(trip_duration) AS avg_duration
FROM loaded_silver GROUP BY pickuphour
UNION ALL
SELECT 'payment', payment_type, count(*), avg(trip_duration) FROM loaded_silver GROUP BY payment_type"""


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly and payment reports from the stream of loads and return them."""
    path = new_scratch_path(spark, "reports")
    reports.keep_reports(
        spark, _create_feed(spark, data_dir, tables.LOADS), path
    ).awaitTermination()
    return reports.get_report_table(spark, path).read()


ZONE_WINDOWS_SQL = f"""{WITH_LAYERS_SQL}
SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS trips,
       avg(trip_duration) AS avg_duration, 60 * sum(trip_distance) / sum(trip_duration) AS speed_mph
FROM loaded_silver GROUP BY ALL"""


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean duration and speed per pickup zone and hourly tumbling window, including late data."""
    path = new_scratch_path(spark, "zones")
    reports.keep_zone_windows(
        spark, _create_feed(spark, data_dir, tables.LOADS), path
    ).awaitTermination()
    return reports.get_zone_traffic_table(spark, path).read().drop("window_date")


def stream_eta_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the saved model and return the logged predictions and rejected requests."""
    log_path = new_scratch_path(spark, "log")
    rejects_path = new_scratch_path(spark, "rejects")
    stream_config = _create_feed(spark, data_dir, tables.REQUESTS)
    model_path = inputs.ensure_saved_model(spark, data_dir)
    requests.start_scoring_stream(
        spark, stream_config, model_path, log_path, rejects_path
    ).awaitTermination()

    scored = PredictionLog(spark, log_path).read().withColumn("status", lit("scored"))
    rejected = (
        rejected_requests_table(spark, rejects_path)
        .read()
        .withColumn("status", lit("rejected"))
    )
    estimated_duration = col("predicted_trip_duration").alias("estimated_duration")
    outcomes = scored.unionByName(rejected, allowMissingColumns=True)
    return outcomes.select(
        "request_id", "received_at", "status", estimated_duration, "model_version"
    )


REQUEST_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, received_at, 'UTC') - to_minutes(15 * steps_back) AS window_start,
       count(*) AS requests,
       count(*) FILTER (NOT is_valid) AS invalid_requests,
       100 * invalid_requests / requests AS invalid_pct
FROM (SELECT *, unnest(range(4)) AS steps_back FROM ({VALIDATED_REQUESTS_SQL}))
GROUP BY 1"""


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request volume and the percentage of invalid requests over a one-hour sliding window."""
    path = new_scratch_path(spark, "monitor")
    requests.monitor_arrivals(
        spark, _create_feed(spark, data_dir, tables.REQUESTS), path
    ).awaitTermination()
    return requests.get_window_counts_table(spark, path).read().drop("window_date")
