"""Data quality queries: rows removed by cleaning and issues that the cleaning rules do not detect."""

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs import silver
from meterline.operators import clock_changes, layout, quality, routes, trimming
from meterline.plans import inputs
from meterline.plans.inputs import (
    COMPLETE_SQL,
    TRIP_KEY_SQL,
    TRIP_COLUMNS_SQL,
    WITH_LAYERS_SQL,
)
from meterline.schemas import CHARGE_COLUMNS, TRIP_KEY
from meterline.sources import tables
from meterline.sources.parquet import read_parquet
from meterline.sources.scratch import new_scratch_path

_RULE_VIOLATIONS_SQL = {
    "complete": f"NOT {COMPLETE_SQL}",
    "passengers": "passenger_count <= 0",
    "distance": "NOT isnan(trip_distance) AND (trip_distance <= 0 OR trip_distance >= 200)",
    "duration": "trip_duration <= 0 OR trip_duration > 120",
    "fare": "NOT isnan(fare_amount) AND (fare_amount <= 0 OR fare_amount > 500)",
    "rate_code": "ratecodeid = 99",
}

CLEANING_FUNNEL_SQL = f"""{WITH_LAYERS_SQL},
charged AS (
    SELECT CASE {" ".join(f"WHEN {condition} THEN {step}" for step, condition in enumerate(_RULE_VIOLATIONS_SQL.values(), 1))} ELSE 7 END
               AS first_failure
    FROM raw),
steps AS (SELECT unnest(range(1, 7))::INT AS step_no, unnest({list(_RULE_VIOLATIONS_SQL)}) AS rule_name)
SELECT step_no, rule_name,
       count(first_failure) AS rows_in,
       count(*) FILTER (first_failure = step_no) AS rows_dropped,
       rows_in - rows_dropped AS rows_out,
       100 * rows_out / (SELECT nullif(count(*), 0) FROM taxi_trips) AS pct_left
FROM steps LEFT JOIN charged ON first_failure >= step_no
GROUP BY step_no, rule_name"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips removed by each cleaning rule, in the order the rules are applied."""
    return quality.build_cleaning_funnel(tables.trips(spark, data_dir))


REJECTED_LOADS_SQL = f"""{WITH_LAYERS_SQL}
SELECT {TRIP_COLUMNS_SQL}, ingestion_timestamp, source_file,
       string_split(
           concat_ws(',', {", ".join(f"CASE WHEN {condition} THEN '{name}' END" for name, condition in _RULE_VIOLATIONS_SQL.items())}),
           ',') AS failed_rules
FROM loads WHERE NOT in_silver"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the loaded rows rejected by cleaning and return them with all of their failed rules."""
    output_paths = [new_scratch_path(spark, name) for name in ("silver", "quarantine")]
    return silver.refresh_with_quarantine(
        spark, tables.path(data_dir, tables.LOADS), *output_paths
    )


VENDOR_QUALITY_SQL = f"""{WITH_LAYERS_SQL}
SELECT vendorid, tpep_pickup_datetime::DATE AS pickup_date,
       count(*) AS raw_rows,
       count(*) FILTER (in_silver) AS silver_rows,
       {", ".join(f"count(*) FILTER ({condition}) AS failed_{name}" for name, condition in _RULE_VIOLATIONS_SQL.items())},
       100 * (raw_rows - silver_rows) / raw_rows AS reject_pct
FROM raw GROUP BY 1, 2"""


def vendor_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each cleaning rule by vendor and pickup date."""
    return quality.summarise_vendor_quality(tables.trips(spark, data_dir))


NULL_DROP_BIAS_SQL = f"""{WITH_LAYERS_SQL}
SELECT pickuphour,
       count(*) FILTER (in_silver) AS silver_rows,
       count(*) FILTER (NOT in_silver) AS lost_rows,
       avg(trip_duration) FILTER (in_silver) AS silver_avg,
       avg(trip_duration) FILTER (NOT in_silver) AS lost_avg,
       avg(trip_duration) AS combined_avg
FROM raw
WHERE trip_distance > 0 AND trip_distance < 200 AND fare_amount > 0 AND fare_amount <= 500
  AND trip_duration > 0 AND trip_duration <= 120
  AND (passenger_count > 0) IS NOT FALSE AND ratecodeid IS DISTINCT FROM 99
GROUP BY pickuphour"""


def null_drop_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias that dropping incomplete rows introduces into the hourly duration report."""
    return quality.compute_null_drop_bias(tables.trips(spark, data_dir))


DUPLICATE_TRIPS_SQL = f"""{WITH_LAYERS_SQL}
SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies, in_silver FROM raw GROUP BY ALL HAVING copies > 1"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw records. Cleaning does not deduplicate them."""
    return quality.find_duplicate_trips(tables.trips(spark, data_dir))


FARE_REVERSALS_SQL = f"""{WITH_LAYERS_SQL},
reversals AS (
    SELECT {TRIP_KEY_SQL}, -fare_amount AS reversed_fare, count(*) AS reversal_rows
    FROM raw WHERE fare_amount < 0 AND {TRIP_KEY_SQL.replace(",", " IS NOT NULL AND")} IS NOT NULL
    GROUP BY ALL),
originals AS (SELECT {TRIP_KEY_SQL}, fare_amount AS reversed_fare, in_silver FROM raw)
SELECT {TRIP_KEY_SQL}, reversed_fare, reversal_rows,
       count(in_silver) AS original_rows,
       least(reversal_rows, count(*) FILTER (in_silver)) AS cancelled_silver_rows
FROM reversals LEFT JOIN originals USING ({TRIP_KEY_SQL}, reversed_fare)
GROUP BY {TRIP_KEY_SQL}, reversed_fare, reversal_rows"""


def fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative-fare reversals to their original trips, which remain in silver."""
    return quality.find_fare_reversals(tables.trips(spark, data_dir))


SETTLED_TRIPS_SQL = f"""{WITH_LAYERS_SQL}
SELECT DISTINCT * FROM silver
WHERE NOT EXISTS (
    SELECT 1 FROM raw
    WHERE raw.fare_amount = -silver.fare_amount AND {" AND ".join(f"raw.{c} = silver.{c}" for c in TRIP_KEY)})"""


def silver_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated silver trips without fully reversed fares, for trip counts and revenue reporting."""
    return quality.get_settled_trips(tables.trips(spark, data_dir))


def clock_change_trips(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return archived and current trips affected by a DST transition, with their actual duration in minutes."""
    archive = layout.conform_trips(
        read_parquet(spark, tables.path(data_dir, tables.ARCHIVE))
    ).drop("lost_values")
    return clock_changes.find_dst_affected_trips(
        archive.union(tables.trips(spark, data_dir)), zone
    )


TOTAL_DISCREPANCIES_SQL = f"""{WITH_LAYERS_SQL}
SELECT vendorid, payment_type, count(*) AS trips,
       count(*) FILTER (gap > 0.005) AS over_rows,
       count(*) FILTER (gap < -0.005) AS under_rows,
       coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS abs_gap_total
FROM (SELECT *, total_amount - ({" + ".join(CHARGE_COLUMNS)}) AS gap FROM silver)
WHERE isfinite(gap)
GROUP BY ALL"""


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``total_amount``, a model feature that cleaning does not validate, with the sum of the charges."""
    return quality.reconcile_totals(inputs.get_silver_trips(spark, data_dir))


HISTOGRAMS_SQL = f"""{WITH_LAYERS_SQL},
scaled AS (
    SELECT 'trip_distance' AS column_name, trip_distance AS widths, 200 AS top_bin, in_silver FROM raw
    UNION ALL SELECT 'trip_duration', trip_duration, 120, in_silver FROM raw
    UNION ALL SELECT 'fare_amount', fare_amount / 5, 100, in_silver FROM raw)
SELECT column_name, greatest(-1, least(top_bin, floor(widths)))::INT AS bin_no,
       count(*) AS raw_rows, count(*) FILTER (in_silver) AS silver_rows
FROM scaled WHERE NOT isnan(widths) GROUP BY ALL"""


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of distance, duration and fare before and after cleaning."""
    return quality.compute_histograms(tables.trips(spark, data_dir))


def iterative_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed bounds per pickup hour to detect outliers that the fixed cleaning rules miss."""
    return trimming.trim_speeds(inputs.get_silver_trips(spark, data_dir))


ROUTE_OUTLIERS_SQL = f"""{WITH_LAYERS_SQL}
SELECT {TRIP_KEY_SQL}, trip_duration,
       count(*) OVER route AS route_trips, quantile_disc(trip_duration, 0.5) OVER route AS route_median
FROM silver
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trips >= 5 AND (trip_duration > 2 * route_median OR trip_duration < route_median / 2)"""


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver trips with durations far from their route's median, which may be unreliable training labels."""
    return routes.find_route_outliers(inputs.get_silver_trips(spark, data_dir))
