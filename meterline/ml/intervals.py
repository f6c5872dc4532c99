"""Prediction intervals for trip duration, using split conformal prediction."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from meterline.ml.boosting import DEFAULT_BOOSTING, Boosting, fit_boosted
from meterline.ml.features import DURATION_FEATURES, FeatureSpec
from meterline.ml.scoring import predict
from meterline.ml.splitting import TEST, TRAIN, materialize_split
from meterline.schemas import DURATION

# Longer trips have larger absolute errors, so residuals are normalized by the prediction.
_ERROR_SCALE_EXPR = "greatest(prediction, 1.0D)"

# Floating-point tolerance, so that a trip exactly on a bound stays inside the interval.
_EPSILON = 1e-9

# One fifth of the usual 80% training split is held out for calibration.
_CALIBRATION = "calibration"
_SPLIT_WEIGHTS = {TRAIN: 0.64, _CALIBRATION: 0.16, TEST: 0.2}


def _central_interval(
    residuals: DataFrame, coverage: float, steps: int = 100
) -> tuple[float, float]:
    """Return bounds that contain a ``coverage`` fraction of the residuals, with equal tails where ties allow.

    Duplicate trips have tied residuals. If a bound falls within a tie, the opposite tail grows to compensate.
    """
    tail_probs = [(1 - coverage) * step / steps for step in range(steps + 1)]
    quantiles = residuals.approxQuantile(
        "miss", [*tail_probs, *(1 - prob for prob in tail_probs)], tail_probs[1] / 2
    )
    if not quantiles:
        raise ValueError("there are no rows to calibrate on")
    lower_quantiles = quantiles[: steps + 1]
    upper_quantiles = quantiles[steps + 1 :]
    lower_tail_steps = lower_quantiles.index(lower_quantiles[steps // 2])
    upper_tail_steps = upper_quantiles.index(upper_quantiles[steps - lower_tail_steps])
    return lower_quantiles[steps - upper_tail_steps], upper_quantiles[upper_tail_steps]


def calibrate(
    model: PipelineModel,
    calibration: DataFrame,
    coverage: float = 0.9,
    label: str = DURATION,
) -> SQLTransformer:
    """Return a transformer that adds ``lower_bound`` and ``upper_bound`` around ``prediction``.

    The transformer can be saved with the model. ``calibration`` must be held out from the model's training data.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage lies strictly between 0 and 1, unlike {coverage}")
    residuals = predict(model, calibration).selectExpr(
        f"({label} - prediction) / {_ERROR_SCALE_EXPR} as miss"
    )
    low, high = _central_interval(residuals, coverage)
    lower_offset = min(low - _EPSILON, 0.0)
    upper_offset = max(high + _EPSILON, 0.0)
    return SQLTransformer(statement=f"""
        SELECT *, prediction + {lower_offset!r}D * {_ERROR_SCALE_EXPR} AS lower_bound, prediction + {upper_offset!r}D * {_ERROR_SCALE_EXPR} AS upper_bound
        FROM __THIS__""")


def estimate_with_intervals(
    features: DataFrame,
    coverage: float = 0.9,
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Split the data, fit and calibrate on training rows only, and add predictions and intervals to every row."""
    split = materialize_split(features, _SPLIT_WEIGHTS, settings.seed)
    model = fit_boosted(split.part(TRAIN), spec, settings)
    interval_stage = calibrate(model, split.part(_CALIBRATION), coverage, spec.label)
    return interval_stage.transform(
        predict(model, split.rows.replace(_CALIBRATION, TRAIN, "split"))
    )
