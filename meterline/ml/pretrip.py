"""A duration model that uses only features known at pickup. Fares and tips would leak the target."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, TargetEncoder
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, regr_slope

from meterline.ml.boosting import DEFAULT_BOOSTING, Boosting, fit_boosted
from meterline.ml.features import (
    DURATION_FEATURES,
    FeatureSpec,
    indexers,
    learn_vocabularies,
)
from meterline.schemas import DURATION, ROUTE_KEY

PRETRIP_FEATURES = FeatureSpec(
    numeric=("trip_distance",), categorical=(*ROUTE_KEY, *DURATION_FEATURES.categorical)
)

_LOG_MINUTES = "log_minutes"
_SLOWNESS_COLUMNS = [f"{zone}_slowness" for zone in ROUTE_KEY]


def _fit_zone_target_encoding(
    log_train: DataFrame, prior_trips: float
) -> PipelineModel:
    """Fit stages that target-encode each zone with its mean log duration, adjusted for distance.

    Shallow trees could use only a few of the roughly 500 one-hot zone features. Encodings are smoothed toward the
    global mean with a prior weight of ``prior_trips`` trips, and unseen zones get the global mean.
    """
    log_miles = log("trip_distance")
    slope = log_train.agg(regr_slope(_LOG_MINUTES, log_miles)).first()[0] or 0.0
    encoder = TargetEncoder(
        inputCols=[f"{zone}_idx" for zone in ROUTE_KEY],
        outputCols=_SLOWNESS_COLUMNS,
        labelCol="slowness",
        targetType="continuous",
        smoothing=prior_trips,
        handleInvalid="keep",
    )
    stages = [*indexers(learn_vocabularies(log_train, ROUTE_KEY)), encoder]
    return Pipeline(stages=stages).fit(
        log_train.withColumn("slowness", col(_LOG_MINUTES) - slope * log_miles)
    )


def fit_pretrip_model(
    train: DataFrame, settings: Boosting = DEFAULT_BOOSTING, prior_trips: float = 20
) -> PipelineModel:
    """Fit boosted trees on distance, rate code, hour, weekday and the target-encoded pickup and dropoff zones.

    Traffic has a multiplicative rather than additive effect on duration, so the trees are trained on log duration.
    """
    log_train = train.withColumn(_LOG_MINUTES, log(DURATION))
    zone_encoder = _fit_zone_target_encoding(log_train, prior_trips)
    spec = FeatureSpec(
        numeric=(*PRETRIP_FEATURES.numeric, *_SLOWNESS_COLUMNS), label=_LOG_MINUTES
    )
    boosted_model = fit_boosted(zone_encoder.transform(log_train), spec, settings)
    inverse_transform = SQLTransformer(
        statement="SELECT * EXCEPT (prediction), exp(prediction) AS prediction FROM __THIS__"
    )
    return PipelineModel(
        [*zone_encoder.stages, *boosted_model.stages, inverse_transform]
    )
