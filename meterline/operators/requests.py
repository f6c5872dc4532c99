"""Validation of duration prediction requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    size,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from meterline.functions.json_text import (
    parse_decimal,
    parse_json_with_end_marker,
    extract_single_object,
)
from meterline.functions.numeric import finite, percent, whole_int
from meterline.functions.temporal import MICROS_PER_MINUTE, utc_date

# Required request body fields. Callers must match these names exactly.
NUMERIC_FIELDS = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "Airport_fee",
)
CATEGORICAL_FIELDS = ("RatecodeID", "pickuphour", "dayof_week")
FIELDS = (*NUMERIC_FIELDS, *CATEGORICAL_FIELDS)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with a lowercase column for each of the nine fields, null where missing or invalid.

    A field may be a finite number or a numeric string; categorical codes must also be 32-bit integers. There are
    no range checks. A body that is not exactly one standard JSON object yields nine nulls and never raises. The same
    applies beyond Spark's parser limits: about 1,000 nesting levels, 1,000 digits per number, 50,000 characters per key.
    """
    body = col("body")
    extracted = requests.withColumn(
        "framed", parse_json_with_end_marker(body, FIELDS)
    ).select(
        "request_id",
        "received_at",
        extract_single_object(col("framed"), body).alias("given"),
    )
    parsed = extracted.withColumns(
        {name.lower(): parse_decimal(col(f"given.{name}")) for name in FIELDS}
    )
    validators = {
        name.lower(): whole_int if name in CATEGORICAL_FIELDS else finite
        for name in FIELDS
    }
    return parsed.withColumns(
        {name: validate(col(name)) for name, validate in validators.items()}
    ).drop("given")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its timestamp, typed fields, ``bad_fields`` list and ``is_valid`` flag.

    Requests are deduplicated after parsing to avoid shuffling the potentially large bodies.
    """
    parsed = parse_requests(requests).dropDuplicates(["request_id"])
    bad_fields = array(
        *(when(isnull(name.lower()), name).otherwise("") for name in FIELDS)
    )
    return parsed.withColumn("bad_fields", array_remove(bad_fields, "")).withColumn(
        "is_valid", size("bad_fields") == 0
    )


def count_field_errors(validated: DataFrame) -> DataFrame:
    """Count requests per UTC day and field: in total, where the field is invalid, and where it is the only invalid one."""
    pattern_counts = validated.groupBy(
        utc_date("received_at").alias("request_date"), "bad_fields"
    ).count()
    error_count = when(
        array_contains("bad_fields", col("field")), col("count")
    ).otherwise(0)
    return (
        pattern_counts.withColumn("field", explode(lit(list(FIELDS))))
        .groupBy("request_date", "field")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(error_count).alias("bad_requests"),
            F.sum(when(size("bad_fields") == 1, error_count).otherwise(0)).alias(
                "sole_cause_requests"
            ),
        )
    )


def quarter_hour_start() -> Column:
    """Return ``received_at`` truncated to the quarter hour."""
    micros = unix_micros("received_at")
    return timestamp_micros(micros - pmod(micros, lit(15 * MICROS_PER_MINUTE))).alias(
        "quarter_start"
    )


def count_by_quarter_hour(validated: DataFrame) -> DataFrame:
    """Count total and invalid requests per quarter hour."""
    count_exprs = [
        count("*").alias("requests"),
        count_if(~col("is_valid")).alias("invalid_requests"),
    ]
    return validated.groupBy(quarter_hour_start()).agg(*count_exprs)


def aggregate_sliding_hour_windows(counts: DataFrame) -> DataFrame:
    """Sum :func:`count_by_quarter_hour` over one-hour windows sliding every 15 minutes and add ``invalid_pct``."""
    windows = counts.groupBy(
        window("quarter_start", "1 hour", "15 minutes").start.alias("window_start")
    ).agg(
        F.sum("requests").alias("requests"),
        F.sum("invalid_requests").alias("invalid_requests"),
    )
    return windows.withColumn(
        "invalid_pct", percent(col("invalid_requests"), col("requests"))
    )
