"""Trip duration statistics by route and by pickup zone.

Silver durations are whole seconds up to two hours, so a route or zone has at most 7,200 distinct values regardless
of trip volume. Pre-aggregating to value counts keeps every percentile exact and every group small.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    trunc,
)

from meterline.functions.temporal import wall_clock_date
from meterline.operators.joins import lookup_join
from meterline.operators.quantiles import quantiles_from_counts, count_values
from meterline.schemas import DURATION, PICKUP, ROUTE_KEY, TRIP_KEY

ROLLUP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def route_durations(silver: DataFrame) -> DataFrame:
    """Compute trip count, mean distance, and mean, median and p90 duration per pickup and dropoff zone pair."""
    counts = count_values(
        silver, ROUTE_KEY, DURATION, F.sum("trip_distance").alias("miles")
    )
    trip_count = F.sum("frequency")
    return quantiles_from_counts(
        counts,
        ROUTE_KEY,
        DURATION,
        {"median_duration": 0.5, "p90_duration": 0.9},
        trip_count.alias("trips"),
        (F.sum("miles") / trip_count).alias("avg_distance"),
        (F.sum(col(DURATION) * col("frequency")) / trip_count).alias("avg_duration"),
        few_values=True,
    )


def find_route_outliers(
    silver: DataFrame, factor: float = 2, min_trips: int = 5
) -> DataFrame:
    """Return trips with a duration above ``median * factor`` or below ``median / factor`` for their route.

    Routes with fewer than ``min_trips`` trips are skipped because their median is unreliable.
    """
    route_stats = (
        route_durations(silver)
        .filter(col("trips") >= min_trips)
        .select(
            *ROUTE_KEY,
            col("trips").alias("route_trips"),
            col("median_duration").alias("route_median")
        )
    )
    duration = col(DURATION)
    median = col("route_median")
    outliers = lookup_join(silver, route_stats, ROUTE_KEY).filter(
        (duration > median * factor) | (duration < median / factor)
    )
    return outliers.select(*TRIP_KEY, DURATION, "route_trips", "route_median")


def summarise_daily_durations(silver: DataFrame) -> DataFrame:
    """Build a trip count and a ``histogram`` of duration frequencies for each pickup zone and date."""
    group_cols = ["pulocationid", "pickup_date"]
    counts = count_values(
        silver.withColumn("pickup_date", wall_clock_date(PICKUP)), group_cols, DURATION
    )
    histogram = sort_array(collect_list(struct(DURATION, "frequency")))
    return counts.groupBy(*group_cols).agg(
        F.sum("frequency").alias("trips"), histogram.alias("histogram")
    )


def roll_up_summaries(
    summaries: DataFrame, quantiles: Mapping[str, float] = ROLLUP_QUANTILES
) -> DataFrame:
    """Roll up daily summaries into exact percentiles per zone, both monthly and all-time (null ``month_start``)."""
    periods = array(trunc("pickup_date", "month"), lit(None))
    exploded = summaries.withColumn("month_start", explode(periods))
    group_cols = ["pulocationid", "month_start"]
    counts = (
        exploded.select(*group_cols, inline("histogram"))
        .groupBy(*group_cols, DURATION)
        .agg(F.sum("frequency").alias("frequency"))
    )
    return quantiles_from_counts(
        counts,
        group_cols,
        DURATION,
        quantiles,
        F.sum("frequency").alias("trips"),
        few_values=True,
    )
