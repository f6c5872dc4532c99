"""Shared fixtures: the Spark session, test data directories and a small trained model."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from meterline import schemas
from meterline.plans import inputs, models
from meterline.session import build_session
from meterline.sources import tables
from meterline.sources.models import load_model
from meterline.sources.scratch import materialize
from tests.support import (
    ARCHIVE_SCHEMA,
    INF,
    NAN,
    make_archive_row,
    make_request_row,
    make_bronze_row,
    trip,
    utc,
    write_file,
)

SCHEMAS = {
    tables.TRIPS: schemas.TRIP_SCHEMA,
    tables.LOADS: schemas.BRONZE_SCHEMA,
    tables.ARCHIVE: ARCHIVE_SCHEMA,
    tables.REQUESTS: schemas.REQUEST_SCHEMA,
    tables.PREDICTIONS: schemas.PREDICTION_SCHEMA,
    tables.SERVED: schemas.SERVED_PREDICTION_SCHEMA,
    tables.REQUEST_TRIPS: schemas.REQUEST_TRIP_SCHEMA,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            # Thousands of tiny jobs run faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_configured_database(monkeypatch):
    """Unset ``DATABASE_*`` environment variables so tests do not connect to a real database."""
    for name in [name for name in os.environ if name.startswith("DATABASE_")]:
        monkeypatch.delenv(name)


def _get_test_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_test_data_dir("sf0.1")


def _write_data_dir(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for table, schema in SCHEMAS.items():
        write_file(
            Path(tables.path(data_dir, table)), rows_by_table.get(table, []), schema
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return _write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write edge-case tables: a heavily duplicated record, nulls, NaN, infinities, outlier timestamps and a DST gap."""
    edge_case_times = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
        datetime(2025, 3, 9, 2, 30, 0, 900_000),
        datetime(9999, 12, 31),
    ]
    typical_trips = [
        trip(
            datetime(2025, 1, 1) + timedelta(hours=7 * n),
            seconds=60 + 97 * n,
            trip_distance=0.5 + n % 11,
            fare_amount=3.0 + n % 17 * 2.5,
            total_amount=5.0 + n % 23,
            vendorid=n % 3,
            ratecodeid=(1, 2, 10)[n % 7 % 3],
            payment_type=n % 4,
            pulocationid=n % 5 - 1,
        )
        for n in range(60)
    ]
    edge_case_trips = [
        *(trip(**{column: None}) for column in schemas.TRIP_SCHEMA.names),
        *(
            trip(**{column: value})
            for column in ("trip_distance", "fare_amount")
            for value in (NAN, INF, -INF, 0.0)
        ),
        *(trip(store_and_fwd_flag=flag) for flag in ("", "y", " Y", "é", "🚕")),
        *(trip(seconds=seconds) for seconds in (-60, 0, 1, 7200, 7201)),
        *map(trip, edge_case_times),
        *(trip(fare_amount=fare) for fare in (-12.0, -12.0, -6.0, 500.0, 500.01)),
        trip(tip_amount=NAN),
        trip(cbd_congestion_fee=-0.0),
        trip(cbd_congestion_fee=NAN),
        trip(ratecodeid=99),
        trip(passenger_count=0, ratecodeid=99, trip_distance=200.0),
        trip(payment_type=2**31 - 1, dolocationid=-(2**31)),
        dict.fromkeys(schemas.TRIP_SCHEMA.names),
    ]
    trips = [*typical_trips, *edge_case_trips, *[trip()] * 60]
    # File names that differ only in case, whitespace or accents refer to different files.
    file_names = [
        "a b.parquet",
        "A b.parquet",
        "a b.parquet ",
        "dépôt/" * 80 + "a.parquet",
    ]
    bronze_rows = [
        make_bronze_row(file_names[n % 4], 1 + n % 3, **row)
        for n, row in enumerate(trips)
    ]
    bronze_rows += [
        make_bronze_row(file_names[0], 9, passenger_count=0),
        make_bronze_row("fix.parquet", 9, tip_amount=1.0, ratecodeid=8),
    ]
    archive_rows = [
        make_archive_row(passenger_count=count, vendorid=vendor)
        for count in (1.0, 1.5, NAN, INF, None, 2.0**31, -(2.0**31))
        for vendor in (1, None, 2**31)
    ]
    midnight = utc(2025, 4, 2)
    requests = [
        *[make_request_row(1, midnight)] * 5,
        make_request_row(
            2,
            midnight - timedelta(microseconds=1),
            trip_distance=" 1e3 ",
            RatecodeID="77.0",
        ),
        make_request_row(
            3,
            midnight + timedelta(minutes=15),
            pickuphour=1.5,
            fare_amount="NaN",
            tip_amount=None,
        ),
        make_request_row(4, dayof_week=2**31, tolls_amount=True, total_amount=[1]),
        *(
            {**make_request_row(5 + n), "body": body}
            for n, body in enumerate([None, "", "[]", "{}", '{"trip_distance": 1'])
        ),
    ]
    predictions = [
        {
            "id": 3 * n,
            "predicted_trip_duration": minutes,
            "model_version": 1.0 + n % 2 / 10,
            "created_at": created_at,
        }
        for n, (minutes, created_at) in enumerate(
            (minutes, created_at)
            for minutes in (-1.0, 0.0, 7.5, 7.5, 120.0, 120.5, 9.25, INF)
            for created_at in (
                utc(2025, 2, 1),
                utc(2025, 1, 31, 23, 59),
                utc(1969, 12, 31, 12),
            )
        )
    ]
    served_predictions = [
        prediction | {"request_id": (1, 2, 3, None, 77)[n % 5]}
        for n, prediction in enumerate(predictions)
    ]
    served_predictions.append(
        served_predictions[0]
        | {"id": -1, "predicted_trip_duration": NAN, "model_version": 2.0}
    )
    request_trips = [
        {
            "request_id": (1, 1, 2, 3, None)[n % 5],
            "reported_at": utc(2025, 4, 2 + n % 2),
            **row,
        }
        for n, row in enumerate(trips)
    ]
    rows_by_table = dict(
        zip(
            SCHEMAS,
            [
                trips,
                bronze_rows,
                archive_rows,
                requests,
                predictions,
                served_predictions,
                request_trips,
            ],
        )
    )
    return _write_data_dir(tmp_path_factory.mktemp("awkward"), rows_by_table)


@pytest.fixture(scope="session")
def silver(spark, small_data):
    return materialize(inputs.get_silver_trips(spark, small_data))


@pytest.fixture(scope="session")
def training_report(spark, small_data):
    """Train once with the default settings and return the report. Other training tests use few trees for speed."""
    return models.duration_model_train(spark, small_data).first()


@pytest.fixture(scope="session")
def model_path(spark, small_data, training_report) -> str:
    return inputs.ensure_saved_model(spark, small_data)


@pytest.fixture(scope="session")
def model(spark, model_path):
    return load_model(spark, model_path)
