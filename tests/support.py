"""Helpers for building test data and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterline import schemas
from meterline.sources import files, tables
from meterline.sources.scratch import get_application_folder
from meterline.streaming.feed import Feed

NAN, INF = math.nan, math.inf
TABLES = (
    tables.TRIPS,
    tables.LOADS,
    tables.ARCHIVE,
    tables.REQUESTS,
    tables.PREDICTIONS,
    tables.SERVED,
    tables.REQUEST_TRIPS,
)
SUNDAY_MORNING = datetime(2025, 1, 5, 7, 3, 9)

_LEGACY_COLUMN_TYPES = {
    **dict.fromkeys(
        ["vendorid", "pulocationid", "dolocationid", "payment_type"], schemas.LONG
    ),
    **dict.fromkeys(["passenger_count", "ratecodeid"], schemas.DOUBLE),
}
ARCHIVE_SCHEMA = schemas.build_schema(
    **{
        field.name: _LEGACY_COLUMN_TYPES.get(field.name, field.dataType)
        for field in schemas.TRIP_SCHEMA[:-1]
    }
)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def trip(
    pickup: datetime | None = SUNDAY_MORNING, seconds: float = 600, **changes
) -> dict:
    """Build a trip that passes cleaning and reconciliation, then apply ``changes`` as overrides."""
    return {
        "vendorid": 2,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 19.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
        **changes,
    }


def make_bronze_row(file: str = "a.parquet", day: int = 1, **changes) -> dict:
    """Build a bronze row ingested from ``file`` on the given ``day`` of April 2025."""
    return {
        **trip(**changes),
        "ingestion_timestamp": utc(2025, 4, day, 6),
        "source_file": file,
    }


def make_archive_row(**changes) -> dict:
    """Build a trip row for the legacy archive schema."""
    return {
        name: value
        for name, value in trip(**changes).items()
        if name in ARCHIVE_SCHEMA.names
    }


def make_request_body(**changes) -> str:
    """Build a JSON request body from valid defaults, with ``changes`` as overrides."""
    fields = {
        "trip_distance": 2.0,
        "fare_amount": 12.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 19.0,
        "Airport_fee": 0.0,
        "RatecodeID": 1,
        "pickuphour": 7,
        "dayof_week": 1,
    }
    return json.dumps({**fields, **changes})


def make_request_row(
    request_id: int, received_at: datetime = utc(2025, 4, 1, 12), **changes
) -> dict:
    """Build a row for the request table."""
    return {
        "request_id": request_id,
        "received_at": received_at,
        "body": make_request_body(**changes),
    }


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_file(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.TRIP_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def to_records(table: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(tables.path(data_dir, table))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[dict],
    expected: DataFrame | pa.Table | Iterable[dict],
):
    """Assert that columns and rows match, including duplicates, ignoring row order and floating-point error."""
    actual_rows, expected_rows = (
        sorted(
            to_records(table),
            key=lambda row: [_sort_key(value) for value in row.values()],
        )
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows):
        assert list(a) == list(b) and all(
            map(_values_match, a.values(), b.values())
        ), f"{a} instead of {b}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def list_scratch_entries(spark: SparkSession) -> list[str]:
    return files.list_child_names(spark, get_application_folder(spark))


def get_data_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each non-hidden Parquet file under ``folder``, keyed by relative path."""
    relative_paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*.parquet")
    )
    visible_paths = (
        path
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {
        str(path): (Path(folder) / path).stat().st_mtime_ns for path in visible_paths
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Override Spark session settings inside the block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at(owner: object, step: str) -> Iterator[None]:
    """Simulate an application crash at ``owner.step`` and assert that the block raises the injected error."""
    with mock.patch.object(owner, step, side_effect=RuntimeError("stopped here")):
        with pytest.raises(Exception, match="stopped here"):
            yield


class LandingZone:
    """Source directory for a file stream that reads one file per micro-batch."""

    def __init__(self, root: Path, schema: StructType):
        self.feed = Feed(str(root / "landing"), str(root / "checkpoint"), max_files=1)
        self._schema = schema
        self._names = (f"file-{index}.parquet" for index in count())
        self._last_time = 0.0

    def land(self, rows: Iterable[dict]) -> str:
        path = Path(self.feed.source, next(self._names))
        written_path = write_file(path, rows, self._schema)
        # Keep mtimes strictly increasing: Spark orders files by mtime in milliseconds and breaks ties arbitrarily.
        self._last_time = max(path.stat().st_mtime, self._last_time + 0.01)
        os.utime(path, (self._last_time, self._last_time))
        return written_path

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.feed.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def deliver_with_restart(
        self, batches: list[list[dict]], start_query: Callable[[Feed], StreamingQuery]
    ) -> None:
        *initial_batches, last_batch = batches
        for rows in initial_batches:
            self.land(rows)
        start_query(self.feed).awaitTermination()
        self.forget_last_batch()
        self.land(last_batch)
        start_query(self.feed).awaitTermination()
