"""Forecast hourly trips and speed per zone as the zone's level times a citywide hour-of-week seasonal factor.

Per-zone data is too sparse to estimate hour-of-week seasonality, so it is pooled across all zones.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    make_dt_interval,
    pmod,
    sequence,
)

from meterline.schemas import DURATION, PICKUP, TIMESTAMP_NTZ
from meterline.sources.scratch import materialize

WEEK_HOURS = 168

# Speed estimates are smoothed toward the citywide speed, with a prior weight of this many driving minutes.
_PRIOR_MINUTES = 30
_FALLBACK_MILES_PER_MINUTE = 0.2


def _hourly_totals(silver: DataFrame, start: Column) -> DataFrame:
    """Aggregate trips, miles and minutes by zone and ``hour`` offset from ``start``, up to one week after it."""
    hour = (
        floor((col(PICKUP) - start).cast("decimal(19, 6)") / 3600)
        .cast("long")
        .alias("hour")
    )
    aggregates = [
        count("*").alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum(DURATION).alias("minutes"),
    ]
    return (
        silver.groupBy("pulocationid", hour)
        .agg(*aggregates)
        .filter(col("hour") < WEEK_HOURS)
    )


def forecast_traffic(
    silver: DataFrame, cutoff: datetime, half_life_weeks: float = 8
) -> DataFrame:
    """Return hourly actuals and forecasts for the week starting at ``cutoff``, for each zone with an earlier pickup.

    Forecasts use only pickups before the wall-clock ``cutoff``. Weeks are weighted by trip count and decay with a
    half-life of ``half_life_weeks``, so outlier timestamps and data gaps do not bias a zone's level downward.
    """
    start = lit(cutoff.isoformat()).cast(TIMESTAMP_NTZ)
    totals = materialize(_hourly_totals(silver, start))
    week = floor(col("hour") / WEEK_HOURS)
    history = totals.filter("hour < 0").withColumns(
        {"week": week, "hour": pmod("hour", lit(WEEK_HOURS))}
    )

    weeks = history.groupBy("week").agg(F.sum("trips").alias("trips"))
    age = weeks.select(F.max("week")).scalar() - col("week")
    weeks = weeks.select(
        "week", (col("trips") * F.pow(0.5, age / half_life_weeks)).alias("weight")
    )
    weeks = weeks.withColumn(
        "weight", col("weight") / weeks.select(F.sum("weight")).scalar()
    )
    baseline = materialize(
        history.join(weeks, "week")
        .groupBy("pulocationid", "hour")
        .agg(
            expr("sum(trips * weight) as trips"),
            F.sum("miles").alias("miles"),
            F.sum("minutes").alias("minutes"),
        )
    )

    city_speed = (
        baseline.agg(F.sum("miles") / F.sum("minutes")).first()[0]
        or _FALLBACK_MILES_PER_MINUTE
    )
    zone_speed = (F.sum("miles") + _PRIOR_MINUTES * city_speed) / (
        F.sum("minutes") + _PRIOR_MINUTES
    )
    zones = baseline.groupBy("pulocationid").agg(
        F.sum("trips").alias("level"), zone_speed.alias("speed")
    )
    # Normalize each hour's speed by zone speed, because the mix of zones changes over the day.
    speed_factor = (F.sum(col("miles") / col("speed")) + _PRIOR_MINUTES) / (
        F.sum("minutes") + _PRIOR_MINUTES
    )
    share = F.sum("trips") / baseline.select(F.sum("trips")).scalar()
    seasonality = (
        baseline.join(zones, "pulocationid")
        .groupBy("hour")
        .agg(share.alias("share"), speed_factor.alias("briskness"))
    )

    zone_hours = zones.withColumn(
        "hour", explode(sequence(lit(0), lit(WEEK_HOURS - 1)))
    )
    return (
        zone_hours.join(broadcast(seasonality), "hour", "left")
        .join(totals.filter("hour >= 0"), ["pulocationid", "hour"], "left")
        .select(
            "pulocationid",
            (start + make_dt_interval(hours="hour")).alias("hour_start"),
            coalesce("trips", lit(0)).alias("trips"),
            expr("60 * miles / minutes").alias("speed_mph"),
            expr("level * coalesce(share, 0)").alias("forecast_trips"),
            expr("60 * speed * coalesce(briskness, 1)").alias("forecast_speed"),
        )
    )
