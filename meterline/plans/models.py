"""Queries that train, evaluate and maintain the duration model."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterline.jobs import monitoring, refresh, training
from meterline.ml import (
    baselines,
    explain,
    forecast,
    importance,
    intervals,
    metrics,
    selection,
)
from meterline.ml.boosting import DEFAULT_BOOSTING, Boosting, fit_boosted
from meterline.ml.features import select_features
from meterline.ml.scoring import predict
from meterline.ml.splitting import Split, materialize_split
from meterline.plans import inputs
from meterline.plans.inputs import WITH_LAYERS_SQL, union_sql
from meterline.session import map_concurrently
from meterline.sources import tables
from meterline.sources.database import SILVER_TABLE, FolderDatabase
from meterline.sources.models import load_model, save_model
from meterline.sources.scratch import new_scratch_path


def _build_split(spark: SparkSession, data_dir: str) -> Split:
    return materialize_split(select_features(inputs.get_silver_trips(spark, data_dir)))


def _fit_model(
    spark: SparkSession, data_dir: str, settings: Boosting
) -> tuple[PipelineModel, Split]:
    split = _build_split(spark, data_dir)
    return fit_boosted(split.train, settings=settings), split


def duration_model_train(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Train the duration model on a stored silver table, save it and return its holdout metrics.

    The scoring queries use this model only if it was trained with the default settings.
    """
    path = (
        inputs.get_model_path(spark, data_dir)
        if settings == DEFAULT_BOOSTING
        else new_scratch_path(spark, "model")
    )
    warehouse = FolderDatabase(new_scratch_path(spark, "warehouse"))
    warehouse.replace(inputs.get_silver_trips(spark, data_dir), SILVER_TABLE)
    return training.train_from_table(spark, warehouse, path, settings=settings)


def medallion_refresh(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Run a full refresh from raw trips to saved model and return layer sizes and holdout metrics."""
    return refresh.refresh_all(
        spark,
        tables.path(data_dir, tables.TRIPS),
        new_scratch_path(spark, "layers"),
        settings,
    )


def explore_and_train(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Select six numeric features by correlation, train and save a model on them, and return features and metrics."""
    raw_path = tables.path(data_dir, tables.TRIPS)
    return refresh.explore_and_train(
        spark, raw_path, new_scratch_path(spark, "layers"), settings=settings
    )


def gbt_regression(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit the boosted trees (50 by default) and return each tree's size, root split and contribution in minutes."""
    model, _ = _fit_model(spark, data_dir, settings)
    return explain.describe_trees(spark, model)


def holdout_predict(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit a model on the training set and return every silver trip with its split assignment and prediction."""
    model, split = _fit_model(spark, data_dir, settings)
    return predict(model, split.rows)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned daily loads with the saved model."""
    model = load_model(spark, inputs.ensure_saved_model(spark, data_dir))
    return predict(
        model, inputs.get_silver_loads(spark, data_dir), "estimated_duration"
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Score the cleaned daily loads with a fitted model before and after saving and reloading it."""
    model, _ = _fit_model(spark, data_dir, settings)
    path = new_scratch_path(spark, "model")
    save_model(spark, model, path)
    scored = predict(
        model,
        select_features(inputs.get_silver_loads(spark, data_dir)),
        "prediction_before",
    )
    return predict(load_model(spark, path), scored, "prediction_after")


_ACCURACY_SQL = """
SELECT '{0}' AS predictor, count(*) AS trips, sqrt(avg(({0} - actual) ^ 2)) AS rmse, avg(abs({0} - actual)) AS mae,
       1 - avg(({0} - actual) ^ 2) / nullif(var_pop(actual), 0) AS r2
FROM estimated"""
BASELINE_ACCURACY_SQL = f"""{WITH_LAYERS_SQL},
hours AS (SELECT pickuphour, avg(trip_duration) AS hour_minutes FROM silver GROUP BY ALL),
routes AS (SELECT pulocationid, dolocationid, avg(trip_duration) AS route_minutes FROM silver GROUP BY ALL),
estimated AS (
    SELECT trip_duration AS actual,
           coalesce(hour_minutes, (SELECT avg(trip_duration) FROM silver)) AS hourly_mean,
           coalesce(route_minutes, (SELECT avg(trip_duration) FROM silver)) AS route_mean,
           trip_distance * (SELECT sum(trip_duration) / sum(trip_distance) FROM silver) AS constant_pace
    FROM loaded_silver LEFT JOIN hours USING (pickuphour) LEFT JOIN routes USING (pulocationid, dolocationid))
{union_sql(_ACCURACY_SQL, ("hourly_mean", "route_mean", "constant_pace"))}"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three baseline duration predictors on the daily loads as a benchmark for the model."""
    return baselines.evaluate_baselines(
        inputs.get_silver_trips(spark, data_dir),
        inputs.get_silver_loads(spark, data_dir),
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Compute training and holdout error after each boosting iteration to help choose the number of trees."""
    return selection.compute_learning_curve(*_fit_model(spark, data_dir, settings))


def model_tuning(
    spark: SparkSession, data_dir: str, tree_counts: Sequence[int] = (20, 50)
) -> DataFrame:
    """Cross-validate the parameter grid (four configs by default); refit the best, evaluate it on the holdout and save it."""
    return training.tune(
        inputs.get_silver_trips(spark, data_dir),
        new_scratch_path(spark, "model"),
        tree_counts=tree_counts,
    )


def model_comparison(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Compare the boosted model with a constant baseline, a linear model and a random forest on the same holdout."""
    return selection.compare_models(_build_split(spark, data_dir), settings=settings)


def pretrip_model(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Predict each silver trip's duration using only features available at pickup."""
    return training.train_pretrip(
        inputs.get_silver_trips(spark, data_dir),
        new_scratch_path(spark, "model"),
        settings,
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Compute the permutation importance of the duration model's nine features."""
    model, split = _fit_model(spark, data_dir, settings)
    return importance.permutation_importance(model, split.test)


def temporal_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
    months: Sequence[date] = (date(2025, 2, 1), date(2025, 3, 1)),
) -> DataFrame:
    """Backtest the model on each of ``months``, training only on earlier trips to match production use."""
    return selection.backtest(
        inputs.get_silver_trips(spark, data_dir), months, settings=settings
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the saved model's error on the daily loads by pickup zone, rate code, hour and day of week."""
    model = load_model(spark, inputs.ensure_saved_model(spark, data_dir))
    return metrics.errors_by_segment(
        predict(model, inputs.get_silver_loads(spark, data_dir))
    )


def eta_intervals(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Return each silver trip with its estimated duration and a 90% prediction interval."""
    return intervals.estimate_with_intervals(
        select_features(inputs.get_silver_trips(spark, data_dir)), settings=settings
    )


def accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error on each day's loads and flag days with degraded accuracy."""
    model_path = inputs.ensure_saved_model(spark, data_dir)
    return monitoring.monitor_accuracy(
        tables.read_loads(spark, data_dir),
        model_path,
        new_scratch_path(spark, "accuracy"),
    )


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
    cutoff: datetime = datetime(2025, 4, 24),
) -> DataFrame:
    """Train models with and without the daily loads, evaluate both on the latest trips and promote the better one."""
    history = inputs.get_silver_trips(spark, data_dir)
    recent = inputs.get_silver_loads(spark, data_dir)
    return training.retrain_and_promote(
        history, recent, cutoff, new_scratch_path(spark, "serving"), settings=settings
    )


def model_release(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Release two models sequentially to one path, scoring valid requests with each before and after Spark reloads it.

    The first is trained on the historical trips, and the second on those plus the daily loads.
    """
    history = select_features(inputs.get_silver_trips(spark, data_dir))
    combined = history.union(select_features(inputs.get_silver_loads(spark, data_dir)))
    models = map_concurrently(
        spark,
        lambda df: fit_boosted(materialize_split(df).train, settings=settings),
        [history, combined],
    )
    path = new_scratch_path(spark, "model")
    requests = inputs.get_valid_requests(spark, data_dir)

    def release_and_score(release_no: int, model: PipelineModel) -> DataFrame:
        save_model(spark, model, path)
        scored = predict(
            PipelineModel.load(path),
            predict(model, requests, "fitted_estimate"),
            "served_estimate",
        )
        return scored.select(
            lit(release_no).alias("release_no"),
            "request_id",
            "fitted_estimate",
            "served_estimate",
        )

    return release_and_score(1, models[0]).union(release_and_score(2, models[1]))


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Return actual and forecast hourly trip counts and speeds per pickup zone for the week starting at ``cutoff``."""
    return forecast.forecast_traffic(inputs.get_silver_trips(spark, data_dir), cutoff)
