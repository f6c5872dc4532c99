"""Accuracy monitoring for the saved model on newly loaded trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from meterline.functions.temporal import utc_date
from meterline.ml.metrics import error_aggregates
from meterline.ml.scoring import predict
from meterline.operators.cleaning import clean_trips
from meterline.schemas import BOOLEAN, DATE, DOUBLE, DURATION, LONG, build_schema
from meterline.sources.incremental import ParquetTable
from meterline.sources.models import load_metrics, load_model

_HISTORY_SCHEMA = build_schema(
    load_date=DATE,
    trips=LONG,
    baseline_mae=DOUBLE,
    bias=DOUBLE,
    mae=DOUBLE,
    rmse=DOUBLE,
    holdout_mae=DOUBLE,
    degraded=BOOLEAN,
)


def monitor_accuracy(
    loads: DataFrame, model_path: str, history_path: str, tolerance: float = 1.2
) -> DataFrame:
    """Record the saved model's error metrics for complete days of bronze ``loads``, and return the full history.

    A day is ``degraded`` if its MAE exceeds ``tolerance`` times the holdout MAE from training. The history has one row
    per UTC load date; a rerun overwrites only the dates it covers.
    """
    spark = loads.sparkSession
    model_metrics = load_metrics(spark, model_path).first()
    predictions = predict(
        load_model(spark, model_path), clean_trips(loads, carry=["ingestion_timestamp"])
    )
    actual = col(DURATION)
    daily_metrics = predictions.groupBy(
        utc_date("ingestion_timestamp").alias("load_date")
    ).agg(
        count("*").alias("trips"),
        avg(F.abs(actual - model_metrics.mean_label)).alias("baseline_mae"),
        avg(col("prediction") - actual).alias("bias"),
        *error_aggregates(),
        lit(model_metrics.mae).cast("double").alias("holdout_mae"),
    )
    history = ParquetTable(spark, history_path, _HISTORY_SCHEMA, ["load_date"])
    history.replace_partitions(
        daily_metrics.withColumn(
            "degraded", col("mae") > tolerance * col("holdout_mae")
        )
    )
    return history.read()
