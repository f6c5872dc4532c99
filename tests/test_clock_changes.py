"""Check trips that span daylight saving time (DST) transitions against Python's time zone arithmetic."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from meterline.operators.clock_changes import find_dst_affected_trips
from meterline.plans.quality import clock_change_trips
from meterline.schemas import DROPOFF, PICKUP
from tests.support import connect_duckdb, create_df, trip

TIME_ZONE = "America/New_York"


def find_dst_affected_spans(spans):
    def get_candidate_epochs(local_time):
        return {
            local_time.replace(
                microsecond=0, tzinfo=ZoneInfo(TIME_ZONE), fold=fold
            ).timestamp()
            for fold in (0, 1)
        }

    for start, end in spans:
        elapsed = min(
            (
                b - a
                for a in get_candidate_epochs(start)
                for b in get_candidate_epochs(end)
                if b >= a
            ),
            default=None,
        )
        if elapsed not in (
            None,
            (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds(),
        ):
            yield start, end, round(elapsed / 60, 2)


def found(df):
    return sorted(map(tuple, df.select(PICKUP, DROPOFF, "elapsed_minutes").collect()))


def test_finds_affected_trips_around_both_dst_transitions(spark):
    transition_dates = (datetime(2024, 11, 3), datetime(2025, 3, 9))
    time_grids = [
        [midnight + timedelta(minutes=20 * n) for n in range(13)]
        for midnight in transition_dates
    ]
    time_grids[1] = [time for time in time_grids[1] if time.hour != 2]
    spans = [(start, end) for times in time_grids for start in times for end in times]
    trips_df = create_df(
        spark,
        [*(trip(start, tpep_dropoff_datetime=end) for start, end in spans), trip(None)],
    )
    result = found(find_dst_affected_trips(trips_df, TIME_ZONE))
    assert result == sorted(find_dst_affected_spans(spans))
    assert (datetime(2024, 11, 3, 1, 40), datetime(2024, 11, 3, 1, 0), 20.0) in result
    assert (datetime(2025, 3, 9, 1, 40), datetime(2025, 3, 9, 3, 0), 20.0) in result


def test_query_includes_archived_and_current_trips(spark, large_data):
    build_sql = f"SELECT {PICKUP}, {DROPOFF} FROM {{}} WHERE {PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL".format
    spans = (
        connect_duckdb(large_data)
        .sql(f"{build_sql('taxi_trips')} UNION ALL {build_sql('trip_archive')}")
        .fetchall()
    )
    result = found(clock_change_trips(spark, large_data))
    assert result == sorted(find_dst_affected_spans(spans))
    assert {start.year for start, _, _ in result} == {2024, 2025}
