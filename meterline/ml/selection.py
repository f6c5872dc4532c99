"""Model selection and hyperparameter tuning. Independent fits run concurrently."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    trunc,
)

from meterline.functions.numeric import finite
from meterline.functions.temporal import wall_clock_date
from meterline.ml.boosting import DEFAULT_BOOSTING, Boosting, fit_boosted, staged_rmse
from meterline.ml.features import DURATION_FEATURES, FeatureSpec, fit_encoder
from meterline.ml.metrics import compare_predictions, error_aggregates
from meterline.ml.scoring import predict
from meterline.ml.splitting import Split
from meterline.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, PICKUP, build_schema
from meterline.session import map_concurrently, create_small_dataframe
from meterline.sources.scratch import materialize

_LEARNING_CURVE_SCHEMA = build_schema(
    trees=INT, train_rmse=DOUBLE, test_rmse=DOUBLE, is_best=BOOLEAN
)
_BACKTEST_SCHEMA = build_schema(
    test_month=DATE,
    train_rows=LONG,
    test_rows=LONG,
    baseline_mae=DOUBLE,
    rmse=DOUBLE,
    mae=DOUBLE,
    r2=DOUBLE,
)

# A random forest caches about 500 bytes per row (bins and per-tree sample counts) and rescans them at every level.
_FOREST_ROWS_PER_TASK = 250_000


def compute_learning_curve(
    model: PipelineModel, split: Split, spec: FeatureSpec = DURATION_FEATURES
) -> DataFrame:
    """Compute train and test RMSE for each tree count. ``is_best`` marks the first minimum of the test RMSE."""
    spark = split.rows.sparkSession
    train_rmse, test_rmse = map_concurrently(
        spark, lambda df: staged_rmse(model, df, spec), [split.train, split.test]
    )
    best_index = test_rmse.index(min(test_rmse))
    return create_small_dataframe(
        spark,
        [
            (i + 1, train_rmse[i], test_rmse[i], i == best_index)
            for i in range(len(test_rmse))
        ],
        _LEARNING_CURVE_SCHEMA,
    )


@dataclass(frozen=True)
class Trial:
    """Cross-validation results for one hyperparameter configuration."""

    settings: Boosting
    fold_rmse: list[float]

    @property
    def cv_rmse(self) -> float:
        """The mean RMSE across folds."""
        return fmean(self.fold_rmse)


def cross_validate(
    split: Split,
    folds: Sequence[str],
    depths: Sequence[int],
    tree_counts: Sequence[int],
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> list[Trial]:
    """Cross-validate every combination of depth and tree count over the training splits named in ``folds``.

    The first n trees of a boosted model are the n-tree model, so one fit per depth and fold covers every tree count.
    """

    def evaluate_fold(task: tuple[int, str]) -> list[float]:
        depth, fold = task
        train = split.train.filter(col("split") != fold)
        model = fit_boosted(
            train, spec, replace(settings, max_depth=depth, trees=max(tree_counts))
        )
        return staged_rmse(model, split.part(fold), spec)

    tasks = list(product(depths, folds))
    curves = dict(
        zip(tasks, map_concurrently(split.rows.sparkSession, evaluate_fold, tasks))
    )
    return [
        Trial(
            replace(settings, max_depth=depth, trees=num_trees),
            [curves[depth, fold][num_trees - 1] for fold in folds],
        )
        for depth, num_trees in product(sorted(depths), sorted(tree_counts))
    ]


def _fit_infinity_imputer(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """Return a transformer that adds ``<column>_finite``, imputing infinities with the mean of finite training values."""
    means = train.agg(*(avg(finite(col(name))) for name in columns)).first()
    impute_exprs = (
        f"if(abs({name}) < double('inf'), {name}, {mean or 0.0!r}D) AS {name}_finite"
        for name, mean in zip(columns, means)
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
    )


def _limit_partition_size(df: DataFrame, max_rows: int) -> DataFrame:
    """Cap partitions at roughly ``max_rows``, with deterministic row order. Shuffle only if one exceeds the cap."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    if max(partition_sizes, default=0) <= max_rows:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        sum(partition_sizes) / max_rows / parallelism
    )
    indexed = df.withColumn("_row", monotonically_increasing_id())
    return (
        indexed.repartition(num_partitions, "_row")
        .sortWithinPartitions("_row")
        .drop("_row")
    )


def compare_models(
    split: Split,
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compare holdout metrics for a training-mean baseline, linear regression, a random forest and boosted trees."""
    # Cleaning does not remove infinite tips. The boosted model bins them, but Spark ML rejects the raw values.
    imputer = _fit_infinity_imputer(split.train, spec.numeric)
    finite_spec = replace(spec, numeric=[f"{name}_finite" for name in spec.numeric])
    encoder = PipelineModel(
        [imputer, *fit_encoder(imputer.transform(split.train), finite_spec).stages]
    )

    def fit_encoded(
        estimator: LinearRegression | RandomForestRegressor, train: DataFrame
    ) -> PipelineModel:
        return PipelineModel([*encoder.stages, estimator.fit(encoder.transform(train))])

    # Each one-hot group is collinear with the intercept; a tiny L2 penalty keeps the normal equations solvable.
    linear = LinearRegression(labelCol=spec.label, solver="normal", regParam=1e-8)
    forest = RandomForestRegressor(
        labelCol=spec.label,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
    )
    trainers = {
        "linear": lambda: fit_encoded(linear, split.train),
        "forest": lambda: fit_encoded(
            forest, _limit_partition_size(split.train, _FOREST_ROWS_PER_TASK)
        ),
        "boosted": lambda: fit_boosted(split.train, spec, settings),
    }
    scored = split.test
    for name, model in zip(
        trainers,
        map_concurrently(scored.sparkSession, lambda fit: fit(), trainers.values()),
    ):
        scored = predict(model, scored, name)

    predictions = {
        "mean": lit(split.train.agg(avg(spec.label)).first()[0]),
        **{name: name for name in trainers},
    }
    return compare_predictions(scored, predictions, spec.label).select(
        col("predictor").alias("model_name"),
        lit(split.rows.count()).cast("long").alias("silver_rows"),
        col("trips").alias("test_rows"),
        "rmse",
        "mae",
        "r2",
    )


def backtest(
    silver: DataFrame,
    months: Sequence[date],
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run an expanding-window backtest by pickup month, comparing the model with a training-mean baseline.

    Each month's model is trained on all earlier trips. Months with no trips, or no earlier trips, are skipped.
    """
    spark = silver.sparkSession
    pickup_month = col("pickup_month")
    trips = materialize(
        silver.select(
            *spec.inputs,
            spec.label,
            trunc(wall_clock_date(PICKUP), "month").alias("pickup_month"),
        )
    )

    def evaluate_month(month: date) -> DataFrame | None:
        train = trips.filter(pickup_month < month)
        test = trips.filter(pickup_month == month)
        train_rows, train_mean = train.agg(count("*"), avg(spec.label)).first()
        if train_rows == 0 or test.isEmpty():
            return None
        return predict(fit_boosted(train, spec, settings), test).agg(
            lit(month).alias("test_month"),
            lit(train_rows).cast("long").alias("train_rows"),
            count("*").alias("test_rows"),
            avg(F.abs(col(spec.label) - train_mean)).alias("baseline_mae"),
            *error_aggregates(spec.label),
        )

    results = map_concurrently(
        spark, evaluate_month, sorted({month.replace(day=1) for month in months})
    )
    monthly_metrics = (result for result in results if result is not None)
    return reduce(
        DataFrame.unionByName,
        monthly_metrics,
        create_small_dataframe(spark, [], _BACKTEST_SCHEMA),
    )
