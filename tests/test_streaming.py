"""Multi-batch streaming tests, including restarts that replay the last micro-batch."""

import os
from datetime import datetime, timedelta

import pytest

from meterline import schemas
from meterline.operators.cleaning import clean_trips
from meterline.plans import streams
from meterline.sources import incremental, tables
from meterline.sources.parquet import read_parquet
from meterline.streaming import reports, requests, trips
from tests.support import (
    NAN,
    LandingZone,
    assert_same_rows,
    make_request_row,
    get_data_file_mtimes,
    create_df,
    make_bronze_row,
    to_records,
    list_scratch_entries,
    trip,
    utc,
    write_file,
)

APRIL = datetime(2025, 4, 1, 8, 5)
WEEKS_LATE = datetime(2025, 3, 9, 2, 30)
FAR_FUTURE = datetime(2099, 1, 1)

INPUT_BATCHES = [
    [
        make_bronze_row(pickup=APRIL),
        make_bronze_row(pickup=APRIL, pulocationid=11),
        make_bronze_row(pickup=FAR_FUTURE),
        make_bronze_row(pickup=None),
    ],
    [
        make_bronze_row(pickup=APRIL, tip_amount=NAN),
        make_bronze_row("again", pickup=APRIL),
    ],
    [
        make_bronze_row("late", pickup=WEEKS_LATE, payment_type=2),
        make_bronze_row("late", pickup=APRIL, seconds=2400),
        make_bronze_row("late", pickup=APRIL, tip_amount=NAN),
        make_bronze_row("late", pickup=None),
    ],
]
ALL_ROWS = [row for rows in INPUT_BATCHES for row in rows]


@pytest.fixture
def store(tmp_path):
    return tmp_path / "store"


def run_stream_with_restart(
    spark, start_query, output_path, batches=INPUT_BATCHES, schema=schemas.BRONZE_SCHEMA
):
    LandingZone(output_path.parent, schema).deliver_with_restart(
        batches, lambda source: start_query(spark, source, output_path)
    )


def test_ingests_each_file_once_and_preserves_lineage(spark, tmp_path, store):
    landing = LandingZone(tmp_path, schemas.TRIP_SCHEMA)
    first_file = landing.land([trip(), trip(), trip(None)])
    trips.ingest_bronze(spark, landing.feed, store).awaitTermination()
    rows_before_restart = to_records(read_parquet(spark, store))
    landing.forget_last_batch()
    second_file = landing.land([trip(tip_amount=NAN)])
    os.utime(second_file, (0, datetime(2020, 1, 1).timestamp()))
    trips.ingest_bronze(spark, landing.feed, store).awaitTermination()

    bronze_df = read_parquet(spark, store)
    assert_same_rows(
        bronze_df.select(*schemas.TRIP_SCHEMA.names),
        [trip(), trip(), trip(None), trip(tip_amount=NAN)],
    )
    assert_same_rows(
        bronze_df.filter(bronze_df.source_file.endswith(first_file)),
        rows_before_restart,
    )
    assert (
        bronze_df.select(*schemas.LINEAGE_SCHEMA.names).dropna().distinct().count() == 2
    )


def test_streamed_silver_equals_batch_silver(spark, store):
    run_stream_with_restart(spark, trips.clean_to_silver, store)
    assert_same_rows(
        read_parquet(spark, store),
        clean_trips(create_df(spark, ALL_ROWS, schemas.BRONZE_SCHEMA)),
    )


def test_deduplicates_across_restart(spark, store):
    run_stream_with_restart(spark, trips.deduplicate, store)
    deduplicated_df = (
        trips.get_distinct_trips_table(spark, store).read().drop("pickup_date")
    )
    assert_same_rows(deduplicated_df, create_df(spark, ALL_ROWS).distinct())
    assert deduplicated_df.count() == 7


def test_reports_count_every_row_once(spark, store):
    run_stream_with_restart(spark, reports.keep_reports, store)
    assert sorted(
        map(tuple, reports.get_report_table(spark, store).read().collect())
    ) == [
        ("hour", 0, 1, 10.0),
        ("hour", 2, 1, 10.0),
        ("hour", 8, 4, 17.5),
        ("payment", 1, 5, 16.0),
        ("payment", 2, 1, 10.0),
    ]


def test_late_trips_update_their_window_after_far_future_event(spark, store):
    run_stream_with_restart(spark, reports.keep_zone_windows, store)
    assert sorted(
        map(
            tuple,
            reports.get_zone_traffic_table(spark, store)
            .read()
            .drop("window_date")
            .collect(),
        )
    ) == [
        (10, datetime(2025, 3, 9, 2), 1, 10.0, 12.0),
        (10, datetime(2025, 4, 1, 8), 3, 20.0, 6.0),
        (10, FAR_FUTURE, 1, 10.0, 12.0),
        (11, datetime(2025, 4, 1, 8), 1, 10.0, 12.0),
    ]


def test_request_windows_span_midnight_and_count_requests_once(spark, store):
    minute = timedelta(minutes=1)
    event_times = [
        utc(2025, 4, day) + offset
        for day in (1, 2, 3)
        for offset in (-minute, 0 * minute, 15 * minute)
    ]
    request_rows = [
        make_request_row(n, time, **({"tip_amount": None} if n % 4 == 0 else {}))
        for n, time in enumerate(event_times)
    ]
    batches = [
        request_rows[:4] + request_rows[6:],
        request_rows[4:5] * 2,
        request_rows[4:6],
    ]
    run_stream_with_restart(
        spark, requests.monitor_arrivals, store, batches, schemas.REQUEST_SCHEMA
    )

    expected = []
    for window_start in (utc(2025, 3, 31) + 15 * n * minute for n in range(400)):
        ids_in_window = [
            n
            for n, time in enumerate(event_times)
            if window_start <= time < window_start + 60 * minute
        ]
        invalid_count = sum(n % 4 == 0 for n in ids_in_window)
        if ids_in_window:
            counts = {
                "requests": len(ids_in_window),
                "invalid_requests": invalid_count,
                "invalid_pct": 100 * invalid_count / len(ids_in_window),
            }
            expected.append({"window_start": window_start, **counts})
    assert_same_rows(
        requests.get_window_counts_table(spark, store).read().drop("window_date"),
        expected,
    )


def test_ingestion_query_stores_every_raw_trip(spark, awkward_data, empty_data):
    bronze_df = streams.stream_bronze_ingest(spark, awkward_data)
    assert_same_rows(
        bronze_df.select(*schemas.TRIP_SCHEMA.names), tables.trips(spark, awkward_data)
    )
    [lineage] = bronze_df.select(*schemas.LINEAGE_SCHEMA.names).distinct().collect()
    assert lineage.ingestion_timestamp and lineage.source_file.endswith(
        "/taxi_trips.parquet"
    )
    assert streams.stream_bronze_ingest(spark, empty_data).isEmpty()


def test_ingestion_allows_schema_drift_but_rejects_missing_required_column(
    spark, tmp_path, store
):
    source = LandingZone(tmp_path, schemas.TRIP_SCHEMA).feed
    write_file(
        tmp_path / "landing" / "no fee [1].parquet", [trip()], schemas.TRIP_SCHEMA[:-1]
    )
    write_file(
        tmp_path / "landing" / "new.parquet",
        [trip(note="x")],
        schemas.build_schema(schemas.TRIP_SCHEMA, note=schemas.STRING),
    )
    trips.ingest_bronze(spark, source, store).awaitTermination()
    write_file(
        tmp_path / "landing" / "short.parquet", [trip()], schemas.TRIP_SCHEMA[1:]
    )
    with pytest.raises(Exception, match=r"short\.parquet.*lacks vendorid"):
        trips.ingest_bronze(spark, source, store).awaitTermination()
    bronze_df = (
        spark.read.option("mergeSchema", True)
        .parquet(str(store))
        .drop(*schemas.LINEAGE_SCHEMA.names)
    )
    assert_same_rows(bronze_df, [trip(note=None), trip(note="x")])


def test_deduplication_cleans_up_scratch_space_and_compacts_small_files(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(incremental, "PREFILTER_FROM_BYTES", 0)
    monkeypatch.setattr(incremental, "COMPACT_FROM_FILES", 3)
    landing = LandingZone(tmp_path, schemas.TRIP_SCHEMA)
    scratch_before = list_scratch_entries(spark)
    for batch_id in range(10):
        landing.land([trip(vendorid=batch_id), trip(vendorid=0)])
    trips.deduplicate(spark, landing.feed, store).awaitTermination()
    assert (
        list_scratch_entries(spark) == scratch_before
        and len(get_data_file_mtimes(store)) <= 4
    )
    assert sorted(
        row.vendorid
        for row in trips.get_distinct_trips_table(spark, store).read().collect()
    ) == list(range(10))
