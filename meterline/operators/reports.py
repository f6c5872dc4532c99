"""Reports on silver trips and on the prediction log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from meterline.functions.numeric import finite, to_hundredths
from meterline.functions.temporal import utc_date, wall_clock_date
from meterline.operators.ordering import sort_by
from meterline.operators.quantiles import quantiles_by_bands
from meterline.schemas import DURATION, PICKUP

WEEK_DAYS = 7


def duration_totals() -> list[Column]:
    """Return ``trips`` and ``duration_hundredths`` aggregates. Both are integers, so rollups are exact in any order."""
    return [
        count("*").alias("trips"),
        F.sum(to_hundredths(col(DURATION))).alias("duration_hundredths"),
    ]


def mean_duration_from_totals(condition: Column | None = None) -> Column:
    """Compute the mean duration from :func:`duration_totals` rows, optionally filtered by ``condition``."""
    predicate = lit(True) if condition is None else condition
    return (
        F.sum(when(predicate, col("duration_hundredths")))
        / F.sum(when(predicate, col("trips")))
        / 100
    )


def duration_by_hour(silver: DataFrame) -> DataFrame:
    """Return the mean duration per pickup hour, sorted by hour."""
    return sort_by(
        silver.groupBy("pickuphour").agg(avg(DURATION).alias("avg_trip_duration")),
        "pickuphour",
    )


def trips_by_payment(silver: DataFrame) -> DataFrame:
    """Return the trip count and mean duration per payment type."""
    return silver.groupBy("payment_type").agg(
        count("*").alias("total_trips"), avg(DURATION).alias("avg_duration")
    )


def duration_cube(
    silver: DataFrame,
    dimensions: Sequence[str] = ("pickuphour", "dayof_week", "payment_type"),
) -> DataFrame:
    """Return the trip count and mean duration for every subset of ``dimensions``; null represents all values.

    Trips are pre-aggregated at the finest grain, so the cube expands totals rather than individual trips.
    """
    totals_df = silver.groupBy(*dimensions).agg(*duration_totals())
    return totals_df.cube(*dimensions).agg(
        F.sum("trips").alias("total_trips"),
        mean_duration_from_totals().alias("avg_duration"),
    )


def daily_trend(silver: DataFrame) -> DataFrame:
    """Return daily and rolling 7-day trip counts and mean durations per pickup date, plus the mean a week earlier.

    Each day's totals are exploded to the eight dates that use them, which avoids a single-partition window.
    """
    daily_totals_df = silver.groupBy(wall_clock_date(PICKUP).alias("day")).agg(
        *duration_totals()
    )
    lag_days = col("age")
    return (
        daily_totals_df.withColumn("age", explode(sequence(lit(0), lit(WEEK_DAYS))))
        .groupBy(date_add("day", lag_days).alias("pickup_date"))
        .agg(
            F.sum(when(lag_days == 0, col("trips"))).alias("trips"),
            mean_duration_from_totals(lag_days == 0).alias("avg_duration"),
            F.sum(when(lag_days < WEEK_DAYS, col("trips"))).alias("trips_7d"),
            mean_duration_from_totals(lag_days < WEEK_DAYS).alias("avg_duration_7d"),
            mean_duration_from_totals(lag_days == WEEK_DAYS).alias("week_ago_duration"),
        )
        .filter("trips is not null")
    )


def summarise_predictions(log: DataFrame, max_minutes: float = 120) -> DataFrame:
    """Summarise predictions per UTC date and model version.

    Reports the count, mean, median, 95th percentile and number of predictions outside the training label range.
    """
    minutes = col("predicted_trip_duration")
    group_keys = ["log_date", "model_version"]
    predictions_df = log.select(
        utc_date("created_at").alias("log_date"),
        "model_version",
        finite(minutes).alias("minutes"),
    )
    is_plausible = (col("minutes") > 0) & (col("minutes") <= max_minutes)
    totals = {
        "predictions": lit(1),
        "measured": col("minutes").isNotNull().cast("int"),
        "all_minutes": col("minutes"),
        "implausible": when(is_plausible, 0).otherwise(1),
    }
    summary_df = quantiles_by_bands(
        predictions_df,
        group_keys,
        "minutes",
        {"median_prediction": 0.5, "p95_prediction": 0.95},
        totals,
    )
    avg_prediction = try_divide("all_minutes", "measured").alias("avg_prediction")
    return summary_df.select(
        *group_keys,
        "predictions",
        avg_prediction,
        "median_prediction",
        "p95_prediction",
        "implausible"
    )
