"""Tests for temporal and numeric column expressions."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col

from meterline.functions import numeric, temporal
from meterline.schemas import DOUBLE, TIMESTAMP, TIMESTAMP_NTZ, build_schema
from tests.support import INF, NAN, create_df, to_records, utc

SPAN_SCHEMA = build_schema(start=TIMESTAMP_NTZ, end=TIMESTAMP_NTZ)
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 900_000)


def evaluate(spark, expression, data_type, *values):
    df = create_df(spark, ({"x": value} for value in values), build_schema(x=data_type))
    return [row["y"] for row in to_records(df.select(expression.alias("y")))]


def compute_duration_minutes(spark, spans):
    df = create_df(
        spark, ({"start": start, "end": end} for start, end in spans), SPAN_SCHEMA
    )
    return [
        value
        for (value,) in df.select(temporal.trip_duration("start", "end")).collect()
    ]


def test_duration_is_rounded_half_up_for_every_second(spark):
    start = datetime(2025, 1, 1)
    seconds = range(-7300, 7301)
    expected = [
        float((Decimal(n) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n in seconds
    ]
    assert (
        compute_duration_minutes(
            spark, [(start, start + timedelta(seconds=n)) for n in seconds]
        )
        == expected
    )


@pytest.mark.parametrize(
    "midnight", [datetime(2025, 1, 1), datetime(1970, 1, 1), datetime(1960, 1, 1)]
)
def test_duration_truncates_timestamps_to_seconds(spark, midnight):
    offsets = [(0.9, 1.1), (0.0, 0.9), (-0.1, 0.1), (-1.5, -1.0), (-1.0, -0.5)]
    spans = [
        (midnight + timedelta(seconds=a), midnight + timedelta(seconds=b))
        for a, b in offsets
    ]
    assert compute_duration_minutes(spark, spans) == [0.02, 0.0, 0.02, 0.02, 0.0]


def test_duration_uses_wall_clock_time_and_propagates_nulls(spark):
    spans = [
        (datetime(2025, 3, 9, 1, 50), datetime(2025, 3, 9, 3, 10)),
        (None, DST_GAP_TIMESTAMP),
        (DST_GAP_TIMESTAMP, None),
    ]
    assert compute_duration_minutes(spark, spans) == [80.0, None, None]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    assert evaluate(
        spark, temporal.wall_clock_text("x"), TIMESTAMP_NTZ, DST_GAP_TIMESTAMP
    ) == ["2025-03-09 02:30:15"]
    assert evaluate(
        spark, temporal.wall_clock_hour("x"), TIMESTAMP_NTZ, DST_GAP_TIMESTAMP
    ) == [datetime(2025, 3, 9, 2)]


def test_calendar_parts_number_weekdays_from_sunday(spark):
    parts = array(*temporal.calendar_parts("x").values())
    timestamps = [DST_GAP_TIMESTAMP, datetime(2024, 12, 28, 23, 59, 59), None]
    assert evaluate(spark, parts, TIMESTAMP_NTZ, *timestamps) == [
        [2, 1, 3],
        [23, 7, 12],
        [None] * 3,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    instants = [
        utc(2025, 4, 2),
        utc(2025, 4, 1, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    expected = [date(2025, 4, 2), date(2025, 4, 1), date(1969, 12, 31)]
    assert evaluate(spark, temporal.utc_date("x"), TIMESTAMP, *instants) == expected


def test_whole_int_returns_null_instead_of_rounding_or_overflowing(spark):
    values = [2.0, -(2.0**31), 2.0**31 - 1, 2.0**31, 1.5, -0.5, NAN, INF, None]
    assert evaluate(spark, numeric.whole_int(col("x")), DOUBLE, *values) == [
        2,
        -(2**31),
        2**31 - 1,
        *[None] * 6,
    ]


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert evaluate(
        spark, numeric.finite(col("x")), DOUBLE, -1e308, NAN, INF, -INF, None
    ) == [-1e308, *[None] * 4]
