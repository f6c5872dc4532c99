"""Jobs that train, tune and promote the duration model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import ArrayType

from meterline.jobs.silver import SPLIT_COLUMN
from meterline.ml.boosting import DEFAULT_BOOSTING, Boosting, fit_boosted
from meterline.ml.features import DURATION_FEATURES, FeatureSpec, select_features
from meterline.ml.metrics import compare_predictions, error_aggregates
from meterline.ml.pretrip import PRETRIP_FEATURES, fit_pretrip_model
from meterline.ml.scoring import predict
from meterline.ml.selection import cross_validate
from meterline.ml.splitting import (
    HOLDOUT_WEIGHTS,
    TEST,
    TRAIN,
    Split,
    materialize_split,
)
from meterline.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    PICKUP,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from meterline.session import map_concurrently, create_small_dataframe
from meterline.sources.database import SILVER_TABLE, Database
from meterline.sources.models import save_model
from meterline.sources.scratch import materialize

_ACCURACY_SCHEMA = build_schema(
    train_rows=LONG, test_rows=LONG, rmse=DOUBLE, mae=DOUBLE, r2=DOUBLE
)

# Saved with every model. mean_label is the constant baseline that monitoring compares the model against.
_METRICS_SCHEMA = build_schema(
    build_schema(silver_rows=LONG), _ACCURACY_SCHEMA, mean_label=DOUBLE
)
_TRIALS_SCHEMA = build_schema(
    max_depth=INT,
    trees=INT,
    fold_rmse=ArrayType(DOUBLE),
    cv_rmse=DOUBLE,
    selected=BOOLEAN,
    test_rmse=DOUBLE,
)
_CANDIDATES_SCHEMA = build_schema(
    build_schema(candidate=STRING), _ACCURACY_SCHEMA, serving=BOOLEAN
)


def load_features(
    spark: SparkSession,
    database: Database,
    table: str = SILVER_TABLE,
    spec: FeatureSpec = DURATION_FEATURES,
    split_by: str | None = SPLIT_COLUMN,
) -> DataFrame:
    """Read only the feature and label columns from a silver table, in parallel."""
    return select_features(database.read(spark, table, split_by), spec)


def _evaluate_and_save(
    model: PipelineModel, split: Split, label: str, model_path: str
) -> DataFrame:
    spark = split.rows.sparkSession
    predictions = predict(model, split.test).select(
        label, "prediction", col(label).alias("actual")
    )
    combined = predictions.unionByName(
        split.train.select(label), allowMissingColumns=True
    )
    total_count = count("*")
    test_count = count("prediction")
    metrics_row = combined.agg(
        total_count,
        total_count - test_count,
        test_count,
        *error_aggregates("actual"),
        avg(label),
    ).first()
    metrics = create_small_dataframe(spark, [tuple(metrics_row)], _METRICS_SCHEMA)
    save_model(spark, model, model_path, metrics)
    return metrics.drop("mean_label")


def train(
    silver: DataFrame,
    model_path: str,
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit the duration model on a random 80% of silver and save it. Return row counts and holdout metrics."""
    split = materialize_split(select_features(silver, spec), seed=settings.seed)
    return _evaluate_and_save(
        fit_boosted(split.train, spec, settings), split, spec.label, model_path
    )


def train_from_table(
    spark: SparkSession,
    database: Database,
    model_path: str,
    table: str = SILVER_TABLE,
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run :func:`train` on the silver table of a database."""
    return train(
        load_features(spark, database, table, spec), model_path, spec, settings
    )


def train_pretrip(
    silver: DataFrame, model_path: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit and save the pre-trip model, which uses no amounts. Return each trip's inputs, split and prediction."""
    split = materialize_split(
        select_features(silver, PRETRIP_FEATURES), seed=settings.seed
    )
    model = fit_pretrip_model(split.train, settings)
    _evaluate_and_save(model, split, PRETRIP_FEATURES.label, model_path)
    return predict(model, split.rows)


def tune(
    silver: DataFrame,
    model_path: str,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (20, 50),
    folds: int = 3,
    spec: FeatureSpec = DURATION_FEATURES,
) -> DataFrame:
    """Tune tree depth and count by cross-validation, then refit on the full training set and save the model.

    The holdout only evaluates the refitted model. Return one row per trial; ties go to the smaller model.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    fold_weights = {
        f"fold_{fold}": HOLDOUT_WEIGHTS[TRAIN] / folds for fold in range(folds)
    }
    split = materialize_split(
        select_features(silver, spec), {**fold_weights, TEST: HOLDOUT_WEIGHTS[TEST]}
    )
    trials = cross_validate(split, list(fold_weights), depths, tree_counts, spec)
    best_trial = min(trials, key=lambda trial: trial.cv_rmse)
    best_model = fit_boosted(split.train, spec, best_trial.settings)
    test_rmse = (
        _evaluate_and_save(best_model, split, spec.label, model_path).first().rmse
    )
    rows = [
        (trial.settings.max_depth, trial.settings.trees, trial.fold_rmse, trial.cv_rmse)
        + ((True, test_rmse) if trial is best_trial else (False, None))
        for trial in trials
    ]
    return create_small_dataframe(silver.sparkSession, rows, _TRIALS_SCHEMA)


def retrain_and_promote(
    history: DataFrame,
    recent: DataFrame,
    cutoff: datetime,
    serving_path: str,
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compare models trained with and without ``recent`` silver trips, and promote the better one to serving.

    ``current`` trains on ``history`` and ``retrained`` on both tables, using only pickups before the wall-clock
    ``cutoff``. Both are evaluated on the remaining recent trips; ``retrained`` must have a strictly lower RMSE.
    """
    spark = history.sparkSession
    before_cutoff = col(PICKUP) < lit(cutoff.isoformat()).cast(TIMESTAMP_NTZ)
    history_train, recent_train = (
        materialize(select_features(trips.filter(before_cutoff), spec))
        for trips in (history, recent)
    )
    train_sets = {
        "current": history_train,
        "retrained": history_train.union(recent_train),
    }
    models = dict(
        zip(
            train_sets,
            map_concurrently(
                spark, lambda df: fit_boosted(df, spec, settings), train_sets.values()
            ),
        )
    )

    scored = select_features(recent.filter(~before_cutoff), spec)
    for name, model in models.items():
        scored = predict(model, scored, name)
    results = compare_predictions(scored, {name: name for name in models}, spec.label)
    test_metrics = {name: values for name, *values in results.collect()}
    train_counts = {name: df.count() for name, df in train_sets.items()}

    (test_count, current_rmse, *_), (_, retrained_rmse, *_) = (
        test_metrics["current"],
        test_metrics["retrained"],
    )
    best_name = (
        "retrained" if test_count and retrained_rmse < current_rmse else "current"
    )
    mean_label = train_sets[best_name].agg(avg(spec.label)).first()[0]
    metrics = create_small_dataframe(
        spark,
        [
            (
                train_counts[best_name] + test_count,
                train_counts[best_name],
                *test_metrics[best_name],
                mean_label,
            )
        ],
        _METRICS_SCHEMA,
    )
    save_model(spark, models[best_name], serving_path, metrics)
    return create_small_dataframe(
        spark,
        [
            (name, train_counts[name], *test_metrics[name], name == best_name)
            for name in models
        ],
        _CANDIDATES_SCHEMA,
    )
