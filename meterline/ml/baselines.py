"""Baseline duration predictors to benchmark the model against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from meterline.ml.metrics import compare_predictions
from meterline.operators.joins import broadcast_if_small
from meterline.schemas import DURATION, ROUTE_KEY
from meterline.sources.scratch import materialize


def evaluate_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit three baselines on ``train`` and evaluate them on ``test``. Both inputs are silver tables.

    The baselines are mean duration by pickup hour, mean duration by route, and distance times the overall pace.
    Unseen hours and routes fall back to the overall mean.
    """
    grouped = train.groupingSets(
        [["pickuphour"], list(ROUTE_KEY)], "pickuphour", *ROUTE_KEY
    )
    totals = materialize(
        grouped.agg(
            count("*").alias("trips"),
            F.sum(DURATION).alias("minutes"),
            F.sum("trip_distance").alias("miles"),
        )
    )
    hourly_totals = totals.filter("pickuphour is not null")
    route_totals = totals.filter("pickuphour is null")
    overall = hourly_totals.selectExpr(
        "sum(minutes) / sum(trips)", "sum(minutes) / sum(miles)"
    ).first()
    mean, pace = (lit(value).cast("double") for value in overall)

    # The hourly lookup has at most 24 rows and is safe to broadcast, but the number of routes is unbounded.
    by_hour = broadcast(
        hourly_totals.selectExpr("pickuphour", "minutes / trips as hourly_mean")
    )
    by_route = broadcast_if_small(
        route_totals.selectExpr(*ROUTE_KEY, "minutes / trips as route_mean")
    )
    joined = test.join(by_hour, "pickuphour", "left").join(
        by_route, list(ROUTE_KEY), "left"
    )
    predictions = {
        "hourly_mean": coalesce("hourly_mean", mean),
        "route_mean": coalesce("route_mean", mean),
        "constant_pace": col("trip_distance") * pace,
    }
    return compare_predictions(joined, predictions)
