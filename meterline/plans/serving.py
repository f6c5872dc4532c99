"""Queries on trip duration prediction requests and the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterline.jobs.serving import PredictionLog, score_into_table, score_requests
from meterline.ml.explain import explain
from meterline.ml.features import DURATION_FEATURES
from meterline.operators import outcomes
from meterline.operators.drift import compute_feature_coverage
from meterline.operators.reports import summarise_predictions
from meterline.operators.requests import (
    CATEGORICAL_FIELDS,
    FIELDS,
    count_field_errors,
    validate_requests,
)
from meterline.plans import inputs
from meterline.plans.inputs import (
    CALENDAR_SQL,
    FEATURE_COLUMNS_SQL,
    DURATION_MINUTES_SQL,
    PLAUSIBLE_SQL,
    WITH_LAYERS_SQL,
    union_sql,
)
from meterline.sources import tables
from meterline.sources.models import load_model
from meterline.sources.scratch import new_scratch_path


def _score_and_log_requests(
    spark: SparkSession, data_dir: str, log_path: str
) -> DataFrame:
    model_path = inputs.ensure_saved_model(spark, data_dir)
    return score_requests(
        tables.read_requests(spark, data_dir),
        model_path,
        log_path,
        new_scratch_path(spark, "rejects"),
    )


_PARSE_NUMBER_SQL = r"""CASE WHEN regexp_full_match(document ->> '{0}', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           AND isfinite(try_cast(document ->> '{0}' AS DOUBLE)) THEN (document ->> '{0}')::DOUBLE END AS {1}"""
_PARSE_CODE_SQL = "CASE WHEN {0} = trunc({0}) THEN try_cast({0} AS INT) END AS {0}"
VALIDATED_REQUESTS_SQL = f"""
WITH documents AS (
    SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM eta_requests)),
numbers AS (
    SELECT request_id, received_at, {", ".join(_PARSE_NUMBER_SQL.format(name, name.lower()) for name in FIELDS)}
    FROM documents),
typed AS (SELECT * REPLACE ({", ".join(_PARSE_CODE_SQL.format(name.lower()) for name in CATEGORICAL_FIELDS)}) FROM numbers),
named AS (
    SELECT *, [{", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in FIELDS)}] AS names FROM typed)
SELECT * EXCLUDE (names), [name FOR name IN names IF name IS NOT NULL] AS bad_fields, list_count(names) = 0 AS is_valid
FROM named"""
PARSED_REQUESTS_SQL = f"SELECT * EXCLUDE (received_at) FROM ({VALIDATED_REQUESTS_SQL})"


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into nine typed fields and list the fields that are missing or invalid."""
    return validate_requests(tables.read_requests(spark, data_dir)).drop("received_at")


FIELD_ERRORS_SQL = f"""
SELECT timezone('UTC', received_at)::DATE AS request_date, field, count(*) AS requests,
       count(*) FILTER (list_contains(bad_fields, field)) AS bad_requests,
       count(*) FILTER (bad_fields = [field]) AS sole_cause_requests
FROM (SELECT *, unnest({list(FIELDS)}) AS field FROM ({VALIDATED_REQUESTS_SQL}))
GROUP BY 1, 2"""


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request validation errors by date and field, to help prioritise client-side fixes."""
    return count_field_errors(validate_requests(tables.read_requests(spark, data_dir)))


_OUT_OF_RANGE_SQL = """
SELECT '{0}' AS feature, count(*) AS valid_requests,
       count(*) FILTER (({0} BETWEEN (SELECT min({0}) FROM silver) AND (SELECT max({0}) FROM silver)) IS NOT TRUE)
           AS outside_requests
FROM valid"""
_UNSEEN_CATEGORIES_SQL = "SELECT '{0}', count(*), count(*) FILTER ({0} NOT IN (SELECT {0} FROM silver)) FROM valid"
REQUEST_COVERAGE_SQL = f"""{WITH_LAYERS_SQL},
valid AS (SELECT * FROM ({VALIDATED_REQUESTS_SQL}) WHERE is_valid)
SELECT *, 100 * outside_requests / nullif(valid_requests, 0) AS outside_pct
FROM ({union_sql(_OUT_OF_RANGE_SQL, DURATION_FEATURES.numeric)}
      UNION ALL
      {union_sql(_UNSEEN_CATEGORIES_SQL, DURATION_FEATURES.categorical)})"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests with features outside silver's ranges or categories, which validation does not check."""
    valid_requests = inputs.get_valid_requests(spark, data_dir)
    silver_trips = inputs.get_silver_trips(spark, data_dir)
    return compute_feature_coverage(
        valid_requests,
        silver_trips,
        DURATION_FEATURES.numeric,
        DURATION_FEATURES.categorical,
    )


def eta_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests with the saved model and return them with their logged predictions."""
    prediction_log = _score_and_log_requests(
        spark, data_dir, new_scratch_path(spark, "log")
    )
    estimated_duration = col("predicted_trip_duration").alias("estimated_duration")
    return prediction_log.select(
        "request_id", *DURATION_FEATURES.inputs, estimated_duration, "model_version"
    )


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append predictions for valid requests to a stored copy of the prediction log and return the result."""
    path = new_scratch_path(spark, "log")
    PredictionLog(spark, path).start_from(tables.read_predictions(spark, data_dir))
    prediction_log = _score_and_log_requests(spark, data_dir, path)
    return prediction_log.select(
        "id", "request_id", "predicted_trip_duration", "model_version", "created_at"
    )


def prediction_log_publish(
    spark: SparkSession, data_dir: str, table: str = "meterline_log"
) -> DataFrame:
    """Seed a database table from the prediction log, append predictions for valid requests and return the table.

    New ids continue from the prediction log's maximum id, so a rerun generates the same ids and is idempotent.
    """
    database = inputs.get_database(spark)
    existing_predictions = tables.read_predictions(spark, data_dir)
    database.append_missing(existing_predictions, table, "id")
    paths = (
        inputs.ensure_saved_model(spark, data_dir),
        new_scratch_path(spark, "log"),
        new_scratch_path(spark, "rejects"),
    )
    max_id = existing_predictions.agg(F.max("id")).first()[0] or 0
    return score_into_table(
        tables.read_requests(spark, data_dir), *paths, database, table, after=max_id
    )


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each valid request's prediction into a base value and nine feature contributions, in minutes."""
    model = load_model(spark, inputs.ensure_saved_model(spark, data_dir))
    return explain(model, inputs.get_valid_requests(spark, data_dir)).withColumnRenamed(
        "prediction", "estimated_duration"
    )


PREDICTION_SUMMARY_SQL = """
SELECT timezone('UTC', created_at)::DATE AS log_date, model_version, count(*) AS predictions,
       avg(minutes) AS avg_prediction,
       list(minutes ORDER BY minutes)[(count(minutes) + 1) // 2] AS median_prediction,
       list(minutes ORDER BY minutes)[(95 * count(minutes) + 99) // 100] AS p95_prediction,
       count(*) FILTER ((minutes > 0 AND minutes <= 120) IS NOT TRUE) AS implausible
FROM (SELECT *, CASE WHEN isfinite(predicted_trip_duration) THEN predicted_trip_duration END AS minutes
      FROM eta_predictions)
GROUP BY 1, 2"""


def prediction_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the volume, distribution and implausible values of logged predictions by date and model version."""
    return summarise_predictions(tables.read_predictions(spark, data_dir))


_LATEST_CLEAN_REPORTS_SQL = f"""
SELECT * FROM (SELECT *, {DURATION_MINUTES_SQL} AS trip_duration, {CALENDAR_SQL} FROM request_trips)
WHERE {PLAUSIBLE_SQL} AND ratecodeid <> 99
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY row(reported_at, trip_duration, {FEATURE_COLUMNS_SQL}) DESC) = 1"""
SERVING_ACCURACY_SQL = f"""
SELECT timezone('UTC', created_at)::DATE AS log_date, model_version, count(*) AS estimates, count(actual) AS matched,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss ^ 2) / var_pop(actual) END AS r2
FROM (SELECT *, CASE WHEN isfinite(predicted_trip_duration) THEN trip_duration END AS actual,
             predicted_trip_duration - actual AS miss
      FROM served_estimates LEFT JOIN ({_LATEST_CLEAN_REPORTS_SQL}) USING (request_id))
GROUP BY 1, 2"""


def served_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate served predictions against actual trip durations, by date and model version."""
    return outcomes.compute_serving_accuracy(
        tables.read_served_estimates(spark, data_dir),
        tables.read_request_trips(spark, data_dir),
    )


_NUMERIC_SKEW_SQL = """
SELECT '{0}' AS feature, count(*) AS pairs, count(*) FILTER (gap <> 0) AS differing,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_gap
FROM (SELECT abs(asked.{0} - recorded.{0}) AS gap FROM asked JOIN recorded USING (request_id))"""
_CATEGORICAL_SKEW_SQL = """
SELECT '{0}', count(*), count(*) FILTER (asked.{0} <> recorded.{0}), NULL, NULL
FROM asked JOIN recorded USING (request_id)"""
FEATURE_SKEW_SQL = f"""
WITH asked AS (SELECT * FROM ({VALIDATED_REQUESTS_SQL}) WHERE is_valid), recorded AS ({_LATEST_CLEAN_REPORTS_SQL})
{union_sql(_NUMERIC_SKEW_SQL, DURATION_FEATURES.numeric)}
UNION ALL
{union_sql(_CATEGORICAL_SKEW_SQL, DURATION_FEATURES.categorical)}"""


def request_trip_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between request-time feature values and those recorded for the completed trip."""
    return outcomes.compute_feature_skew(
        inputs.get_valid_requests(spark, data_dir),
        tables.read_request_trips(spark, data_dir),
    )
