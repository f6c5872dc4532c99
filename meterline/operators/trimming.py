"""Speed outlier removal per pickup hour using iterative sigma clipping."""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, from_json, lit

from meterline.operators.quantiles import count_values
from meterline.schemas import DURATION
from meterline.sources.scratch import materialize

HOURS_PER_DAY = 24


@dataclass
class _SpeedBounds:
    """Clipping state for one pickup hour. Bounds only tighten, so one range identifies all retained speeds."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    trims: int = 0
    settled: bool = False

    def narrow(self, stats: Row, sigmas: float) -> None:
        margin = sigmas * (stats.deviation or 0.0)
        low = stats.mean_speed - margin
        high = stats.mean_speed + margin
        self.settled = (
            stats.min_speed == stats.max_speed
            or low <= stats.min_speed <= stats.max_speed <= high
        )
        if not self.settled:
            self.low, self.high, self.centre = (
                max(self.low, low),
                min(self.high, high),
                stats.mean_speed,
            )
            self.trims += 1


_RETAINED_COUNT_SQL = "sum(if(isnull(kept), 0, frequency))"
_SUM_OF_SQUARES_SQL = f"greatest(0, sum(frequency * gap * gap) - pow(sum(frequency * gap), 2) / {_RETAINED_COUNT_SQL})"
_SUMMARY_EXPRS = (
    "sum(frequency) as trips",
    f"{_RETAINED_COUNT_SQL} as kept_trips",
    "max(clip.trims) as rounds",
    "min(kept) as min_speed",
    f"sum(frequency * kept) / {_RETAINED_COUNT_SQL} as mean_speed",
    "max(kept) as max_speed",
    f"sqrt(try_divide({_SUM_OF_SQUARES_SQL}, {_RETAINED_COUNT_SQL} - 1)) as deviation",
)


def _with_speed_bounds(
    speed_counts: DataFrame, hourly_bounds: list[_SpeedBounds]
) -> DataFrame:
    # A single array literal keeps the bounds out of the generated code, so every pass can reuse that code.
    bounds_json = lit(json.dumps([asdict(bounds) for bounds in hourly_bounds]))
    bounds_array = from_json(
        bounds_json,
        "array<struct<low double, high double, centre double, trims int, settled boolean>>",
    )
    return speed_counts.withColumn("clip", bounds_array[col("pickuphour")])


def _summarise_speeds(counts_with_bounds: DataFrame) -> DataFrame:
    # Centre on the previous mean before squaring to limit floating-point cancellation in the standard deviation.
    masked = counts_with_bounds.selectExpr(
        "*",
        "if(speed >= clip.low and speed <= clip.high, speed, null) as kept",
        "kept - clip.centre as gap",
    )
    return masked.groupBy("pickuphour").agg(*map(expr, _SUMMARY_EXPRS))


def trim_speeds(
    silver: DataFrame, sigmas: float = 3, max_passes: int = 20
) -> DataFrame:
    """Summarise speeds per pickup hour, iteratively dropping those over ``sigmas`` standard deviations from the mean.

    Trips are scanned once to materialize speed counts. Each pass runs one aggregation over the hours that have not
    converged and collects at most 24 rows.
    """
    if sigmas < 1:
        raise ValueError("trimming within one deviation could remove every trip")
    speed = 60 * col("trip_distance") / col(DURATION)
    speed_counts = materialize(
        count_values(silver.withColumn("speed", speed), ["pickuphour"], "speed")
    )
    hourly_bounds = [_SpeedBounds() for _ in range(HOURS_PER_DAY)]
    for _ in range(max_passes):
        hourly_stats = _summarise_speeds(
            _with_speed_bounds(speed_counts, hourly_bounds).filter("not clip.settled")
        ).collect()
        for stats in hourly_stats:
            hourly_bounds[stats.pickuphour].narrow(stats, sigmas)
        if all(hourly_bounds[stats.pickuphour].settled for stats in hourly_stats):
            break
    return _summarise_speeds(_with_speed_bounds(speed_counts, hourly_bounds)).drop(
        "deviation"
    )
