"""Reports on trip durations."""

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs.reports import store_duration_summaries, update_totals
from meterline.operators import lineage, ordering, reports, routes
from meterline.plans import inputs
from meterline.plans.inputs import WITH_LAYERS_SQL
from meterline.plans.storage import CATCH_UP_RUNS
from meterline.sources import tables
from meterline.sources.scratch import new_scratch_path

HOURLY_DURATION_SQL = f"""{WITH_LAYERS_SQL}
SELECT pickuphour, avg(trip_duration) AS avg_trip_duration FROM silver GROUP BY ALL ORDER BY ALL"""


def avg_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip duration by pickup hour."""
    return reports.duration_by_hour(inputs.get_silver_trips(spark, data_dir))


PAYMENT_TOTALS_SQL = f"""{WITH_LAYERS_SQL}
SELECT payment_type, count(*) AS total_trips, avg(trip_duration) AS avg_duration FROM silver GROUP BY ALL"""


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean duration by payment type."""
    return reports.trips_by_payment(inputs.get_silver_trips(spark, data_dir))


SORTED_PAYMENT_TOTALS_SQL = f"{PAYMENT_TOTALS_SQL} ORDER BY payment_type"


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment report sorted by payment type."""
    return ordering.sort_by(payment_analysis(spark, data_dir), "payment_type")


CURRENT_TOTALS_SQL = f"""{WITH_LAYERS_SQL}
SELECT pickuphour, payment_type, count(*) AS total_trips, avg(trip_duration) AS avg_duration
FROM (FROM loads QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY source_file))
WHERE in_silver GROUP BY ALL"""


def report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the loads in incremental batches and return the stored totals by hour and payment type."""
    path = new_scratch_path(spark, "totals")
    for batch in lineage.split_backlog(
        tables.read_loads(spark, data_dir), CATCH_UP_RUNS
    ):
        totals = update_totals(batch, path)
    return totals


DURATION_CUBE_SQL = f"""{WITH_LAYERS_SQL}
SELECT pickuphour, dayof_week, payment_type, count(*) AS total_trips, avg(trip_duration) AS avg_duration
FROM silver GROUP BY CUBE (pickuphour, dayof_week, payment_type) HAVING total_trips > 0"""


def duration_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean duration by hour, weekday and payment type, including all subtotals."""
    return reports.duration_cube(inputs.get_silver_trips(spark, data_dir))


DAILY_TREND_SQL = f"""{WITH_LAYERS_SQL},
days AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(trip_duration) AS minutes
    FROM silver GROUP BY ALL)
SELECT pickup_date, trips, minutes / trips AS avg_duration,
       (sum(trips) OVER last_week)::BIGINT AS trips_7d,
       sum(minutes) OVER last_week / sum(trips) OVER last_week AS avg_duration_7d,
       (SELECT minutes / trips FROM days earlier WHERE earlier.pickup_date = days.pickup_date - 7) AS week_ago_duration
FROM days
WINDOW last_week AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day trip counts and mean durations, plus the daily mean from a week earlier."""
    return reports.daily_trend(inputs.get_silver_trips(spark, data_dir))


ROUTE_DURATIONS_SQL = f"""{WITH_LAYERS_SQL}
SELECT pulocationid, dolocationid, count(*) AS trips,
       avg(trip_distance) AS avg_distance, avg(trip_duration) AS avg_duration,
       list(trip_duration ORDER BY trip_duration)[(count(*) + 1) // 2] AS median_duration,
       list(trip_duration ORDER BY trip_duration)[(9 * count(*) + 9) // 10] AS p90_duration
FROM silver GROUP BY pulocationid, dolocationid"""


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 trip duration for each pair of pickup and dropoff zones."""
    return routes.route_durations(inputs.get_silver_trips(spark, data_dir))


ZONE_PERCENTILES_SQL = f"""{WITH_LAYERS_SQL}
SELECT pulocationid, month_start, count(*) AS trips,
       list(trip_duration ORDER BY trip_duration)[(50 * count(*) + 99) // 100] AS p50,
       list(trip_duration ORDER BY trip_duration)[(90 * count(*) + 99) // 100] AS p90,
       list(trip_duration ORDER BY trip_duration)[(99 * count(*) + 99) // 100] AS p99
FROM (SELECT *, date_trunc('month', tpep_pickup_datetime)::DATE AS month_start FROM silver)
GROUP BY pulocationid, ROLLUP (month_start)"""


def quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily summaries into monthly and all-time duration percentiles per pickup zone."""
    summaries = store_duration_summaries(
        inputs.get_silver_trips(spark, data_dir), new_scratch_path(spark, "summaries")
    )
    return routes.roll_up_summaries(summaries)
