"""SparkSession configuration and utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site costs several JVM round trips per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("meterline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session in the same application with config ``overrides`` applied, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        try:
            if defaults.get(name) != value:
                new_session.conf.set(name, value)
        except AnalysisException as error:
            # A second getOrCreate() records static configs in the session, though they can no longer take effect.
            if name in overrides or not (error.getCondition() or "").startswith(
                "CANNOT_MODIFY"
            ):
                raise
    return new_session


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it does not start a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Apply ``func`` to each item, running the Spark jobs concurrently, and return the results in input order.

    Boosting runs many short sequential jobs that leave most cores idle, so fitting several models concurrently
    takes little longer than fitting one.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
