"""Detect trips that span a daylight saving time (DST) transition, which skews wall-clock duration by an hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    greatest,
    least,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    unix_timestamp,
)

from meterline.functions.temporal import trip_duration
from meterline.operators.cleaning import with_validation_flags
from meterline.schemas import DROPOFF, DURATION, PICKUP, TRIP_KEY

_SECONDS_PER_HOUR = 3600


def _offset_to_utc(local_seconds: Column, time_zone: str) -> Column:
    """Return the seconds to add to a local time to get UTC. Ambiguous times resolve to the earlier instant."""
    return (
        unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), time_zone))
        - local_seconds
    )


def _get_candidate_instants(local_seconds: Column, time_zone: str) -> list[Column]:
    """Return both candidate UTC instants for a local time. They differ only in the repeated DST hour."""
    earlier_offset = _offset_to_utc(local_seconds, time_zone)
    later_offset = greatest(
        earlier_offset, _offset_to_utc(local_seconds + _SECONDS_PER_HOUR, time_zone)
    )
    return [
        timestamp_seconds(local_seconds + offset)
        for offset in (earlier_offset, later_offset)
    ]


def find_dst_affected_trips(trips: DataFrame, time_zone: str) -> DataFrame:
    """Return trips whose ``elapsed_minutes`` in ``time_zone`` differ from ``trip_duration``, with an ``in_silver`` flag.

    Ambiguous local times are resolved to give the shortest non-negative duration.
    """
    start = unix_timestamp(PICKUP)
    end = unix_timestamp(DROPOFF)
    near_transition = _offset_to_utc(least(start, end), time_zone) != _offset_to_utc(
        greatest(start, end) + _SECONDS_PER_HOUR, time_zone
    )
    candidate_instants = {
        f"{name}_{index}": instant
        for name, local_seconds in (("start", start), ("end", end))
        for index, instant in enumerate(
            _get_candidate_instants(local_seconds, time_zone)
        )
    }
    candidate_durations = array(
        *(trip_duration(f"start_{i}", f"end_{j}") for i in (0, 1) for j in (0, 1))
    )
    elapsed = array_min(
        F.filter(candidate_durations, lambda minutes: minutes >= 0)
    ).alias("elapsed_minutes")
    candidates_df = with_validation_flags(trips.filter(near_transition)).withColumns(
        candidate_instants
    )
    return candidates_df.select(*TRIP_KEY, DURATION, elapsed, "in_silver").filter(
        f"elapsed_minutes != {DURATION}"
    )
