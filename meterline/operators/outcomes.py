"""Compare prediction requests and their predictions with actual trip outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    posexplode,
    row_number,
    struct,
    when,
)

from meterline.functions.numeric import is_finite
from meterline.functions.temporal import utc_date
from meterline.ml.features import DURATION_FEATURES, FeatureSpec
from meterline.ml.metrics import error_aggregates
from meterline.operators.cleaning import clean_trips
from meterline.operators.joins import lookup_join
from meterline.operators.quantiles import quantiles_from_counts, count_values
from meterline.operators.reshape import with_slot_names
from meterline.schemas import DURATION


def get_latest_clean_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the duration and ``columns`` of the latest clean report for each ``request_id``.

    Ties are broken by duration, then by ``columns``, all descending. Each input partition emits only its top report
    per request, so requests with many reports do not cause skew.
    """
    sort_keys = ["reported_at", DURATION, *columns]
    rank = row_number().over(
        Window.partitionBy("request_id").orderBy(*map(desc, sort_keys))
    )
    return (
        clean_trips(reports)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .select("request_id", DURATION, *columns)
    )


def compute_serving_accuracy(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute prediction counts and error metrics per UTC date and model version.

    Only finite predictions with a matching trip count towards ``matched`` and the error metrics.
    """
    prediction = col("predicted_trip_duration")
    joined_df = lookup_join(
        predictions, get_latest_clean_reports(reports), ["request_id"], "left"
    )
    labelled_df = joined_df.withColumn(
        "actual", when(is_finite(prediction), col(DURATION))
    )
    rmse, mae, r2 = error_aggregates("actual", prediction)
    return labelled_df.groupBy(
        utc_date("created_at").alias("log_date"), "model_version"
    ).agg(
        count("*").alias("estimates"),
        count("actual").alias("matched"),
        avg(prediction - col("actual")).alias("bias"),
        mae,
        rmse,
        r2,
    )


def compute_feature_skew(
    requests: DataFrame, reports: DataFrame, spec: FeatureSpec = DURATION_FEATURES
) -> DataFrame:
    """Measure training-serving skew per feature: request-trip pairs, mismatches and absolute difference quantiles.

    The model is trained on recorded values but predicts from request values, so differences add to its serving error.
    """
    recorded_df = get_latest_clean_reports(reports, *spec.inputs).select(
        "request_id", struct(*spec.inputs).alias("recorded")
    )
    numeric_diffs = [F.abs(col(name) - col("recorded")[name]) for name in spec.numeric]
    categorical_diffs = [
        (col(name) != col("recorded")[name]).cast("double") for name in spec.categorical
    ]
    diffs_df = requests.join(recorded_df, "request_id").select(
        posexplode(array(*numeric_diffs, *categorical_diffs)).alias("slot", "gap")
    )

    quantiles = {"median_gap": 0.5, "p90_gap": 0.9}
    count_aggs = [
        F.sum("frequency").alias("pairs"),
        expr("sum(if(gap != 0, frequency, 0))").alias("differing"),
    ]
    summary_df = quantiles_from_counts(
        count_values(diffs_df, ["slot"], "gap"), ["slot"], "gap", quantiles, *count_aggs
    )
    summary_df = summary_df.withColumns(
        {name: when(col("slot") < len(numeric_diffs), col(name)) for name in quantiles}
    )
    return with_slot_names(
        summary_df, spec.inputs, "feature", zero=["pairs", "differing"]
    )
