"""Regression metrics for duration predictions. Each report is computed in a single pass over the scored rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from meterline.operators.association import aggregate_by_category
from meterline.operators.reshape import slot_name
from meterline.schemas import DURATION

SEGMENTS = ("pulocationid", "ratecodeid", "pickuphour", "dayof_week")


def error_aggregates(
    label: str = DURATION, prediction: Column | str = "prediction"
) -> list[Column]:
    """Build ``rmse``, ``mae`` and ``r2`` aggregates. All are null for empty input, as is ``r2`` for a constant label."""
    actual = col(label)
    error = (col(prediction) if isinstance(prediction, str) else prediction) - actual
    mse = avg(error * error)
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
    return [sqrt(mse).alias("rmse"), avg(F.abs(error)).alias("mae"), r2.alias("r2")]


def regression_metrics(
    scored: DataFrame, label: str = DURATION, prediction: str = "prediction"
) -> DataFrame:
    """Return a single row with the ``trips`` count, ``rmse``, ``mae`` and ``r2``."""
    return scored.agg(count("*").alias("trips"), *error_aggregates(label, prediction))


def compare_predictions(
    scored: DataFrame, predictions: Mapping[str, Column | str], label: str = DURATION
) -> DataFrame:
    """Return one row per ``predictor`` with ``trips``, ``rmse``, ``mae`` and ``r2``, even if ``scored`` is empty."""
    results = [
        struct(
            lit(name).alias("predictor"),
            count("*").alias("trips"),
            *error_aggregates(label, prediction),
        )
        for name, prediction in predictions.items()
    ]
    return scored.agg(array(*results).alias("results")).select(inline("results"))


def errors_by_segment(
    scored: DataFrame, dimensions: Sequence[str] = SEGMENTS, label: str = DURATION
) -> DataFrame:
    """Compute the mean actual and predicted values, ``mae`` and ``rmse`` for each category of each dimension."""
    segments = aggregate_by_category(
        scored,
        dimensions,
        count("*").alias("trips"),
        avg(label).alias("avg_actual"),
        avg("prediction").alias("avg_predicted"),
        *error_aggregates(label),
    )
    key_columns = [
        slot_name(dimensions).alias("dimension"),
        col("category").cast("int"),
    ]
    return segments.select(
        *key_columns, "trips", "avg_actual", "avg_predicted", "mae", "rmse"
    )
