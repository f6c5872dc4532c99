"""Jobs that load and maintain the bronze layer: raw, uncleaned rows with lineage columns."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2, substring

from meterline.operators.joins import broadcast_if_small
from meterline.operators.layout import conform_trips
from meterline.operators.lineage import LOAD_KEY, get_latest_loads, with_lineage
from meterline.schemas import (
    BRONZE_SCHEMA,
    LINEAGE_SCHEMA,
    STRING,
    TRIP_SCHEMA,
    build_schema,
)
from meterline.sources import files
from meterline.sources.incremental import ParquetTable
from meterline.sources.parquet import read_parquet, write_parquet
from meterline.sources.scratch import materialize
from meterline.sources.trip_files import read_trip_files


def ingest(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite bronze with raw trips, adding the ingestion timestamp and source file. Returns the written rows.

    Extra columns are kept and legacy schemas are conformed. Unsupported schemas are rejected before bronze is modified.
    """
    files.require_disjoint_paths(spark, raw_path, bronze_path)
    return write_parquet(
        read_trip_files(spark, [raw_path], lambda df: with_lineage(df, loaded_at)),
        bronze_path,
    )


def compact(
    spark: SparkSession, source_path: str, target_path: str, file_count: int
) -> DataFrame:
    """Compact a Parquet dataset into ``file_count`` evenly sized files, overwriting the target. Returns the written rows."""
    files.require_disjoint_paths(spark, source_path, target_path)
    return write_parquet(
        read_parquet(spark, source_path), target_path, files=file_count
    )


def unify_schemas(
    spark: SparkSession, sources: Mapping[str, str], target_path: str
) -> DataFrame:
    """Conform all sources to the current trip schema and overwrite the target with their union. Returns the written rows.

    ``sources`` maps a name, recorded in the ``origin`` column, to a path whose files share one schema.
    """

    def read_and_conform(origin: str, path: str) -> DataFrame:
        files.require_disjoint_paths(spark, path, target_path)
        trips = conform_trips(read_parquet(spark, path))
        return trips.select(
            *TRIP_SCHEMA.names, lit(origin).alias("origin"), "lost_values"
        )

    return write_parquet(
        reduce(
            DataFrame.union, (read_and_conform(*source) for source in sources.items())
        ),
        target_path,
    )


def current_bronze_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the bronze table that holds the latest load of each source file, partitioned by file."""
    return ParquetTable(
        spark, path, build_schema(BRONZE_SCHEMA, file_key=STRING), ["file_key"]
    )


def apply_loads(loads: DataFrame, bronze_path: str) -> None:
    """Apply complete ``loads`` to the :func:`current_bronze_table`. Loads may arrive in any order.

    Each run overwrites only the affected partitions and reads no existing trips. A ledger tracks applied loads; it is
    written last, so an interrupted load is reapplied on retry.
    """
    spark = loads.sparkSession
    bronze_table = current_bronze_table(spark, bronze_path)
    ledger = ParquetTable(
        spark, files.join(bronze_path, "_ledger", "loads"), LINEAGE_SCHEMA
    )

    applied_loads = get_latest_loads(ledger.read()).withColumnRenamed(
        "ingestion_timestamp", "applied_at"
    )
    pending_loads = materialize(
        get_latest_loads(loads)
        .join(applied_loads, "source_file", "left")
        .filter("applied_at is null or ingestion_timestamp > applied_at")
        # Hash the path because it can be too long for a partition directory name.
        .select(*LOAD_KEY, substring(sha2("source_file", 256), 1, 32).alias("file_key"))
    )
    if not pending_loads.isEmpty():
        bronze_table.replace_partitions(
            loads.join(broadcast_if_small(pending_loads), list(LOAD_KEY))
        )
        ledger.append(pending_loads)
