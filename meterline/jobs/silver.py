"""Jobs that load and maintain the silver layer: cleaned trips with duration and calendar features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterline.functions.temporal import wall_clock_date
from meterline.operators.cleaning import SILVER_RULES, Rule, clean_trips
from meterline.operators.joins import broadcast_if_small
from meterline.operators.lineage import get_latest_trip_versions
from meterline.operators.quality import get_rejected_trips
from meterline.schemas import (
    BRONZE_SCHEMA,
    DATE,
    DURATION,
    TIMESTAMP,
    PICKUP,
    SILVER_SCHEMA,
    STRING,
    TRIP_SCHEMA,
    TRIP_KEY,
    build_schema,
)
from meterline.sources import files
from meterline.sources.database import SILVER_TABLE, Database, FolderDatabase
from meterline.sources.incremental import ParquetTable
from meterline.sources.parquet import read_parquet, write_parquet
from meterline.sources.scratch import materialize, scratch_scope
from meterline.sources.trip_files import read_trip_files

# Partition column for parallel reads of the silver table, as it is bounded and has thousands of distinct values.
SPLIT_COLUMN = DURATION


def _load_cleaned_trips(
    spark: SparkSession, bronze_path: str, rules: Sequence[Rule]
) -> DataFrame:
    return clean_trips(
        read_trip_files(spark, [bronze_path]).select(*TRIP_SCHEMA.names), rules
    )


def _replace_table(
    silver: DataFrame, source_path: str, database: Database, table: str
) -> DataFrame:
    if isinstance(database, FolderDatabase):
        files.require_disjoint_paths(
            silver.sparkSession, source_path, files.join(database.path, table)
        )
    database.replace(silver, table)
    return database.read(silver.sparkSession, table, SPLIT_COLUMN)


def refresh_table(
    spark: SparkSession,
    bronze_path: str,
    database: Database,
    table: str = SILVER_TABLE,
    rules: Sequence[Rule] = SILVER_RULES,
) -> DataFrame:
    """Overwrite the silver table with cleaned bronze trips and return its rows. Lineage columns are optional."""
    return _replace_table(
        _load_cleaned_trips(spark, bronze_path, rules), bronze_path, database, table
    )


def refresh_dataset(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    rules: Sequence[Rule] = SILVER_RULES,
) -> DataFrame:
    """Overwrite the silver Parquet dataset with cleaned bronze trips and return the written rows."""
    files.require_disjoint_paths(spark, bronze_path, silver_path)
    return write_parquet(_load_cleaned_trips(spark, bronze_path, rules), silver_path)


def publish(
    spark: SparkSession, silver_path: str, database: Database, table: str = SILVER_TABLE
) -> DataFrame:
    """Overwrite a database table with the silver Parquet dataset and return the table's rows."""
    return _replace_table(
        read_parquet(spark, silver_path, SILVER_SCHEMA), silver_path, database, table
    )


def refresh_with_quarantine(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    rules: Sequence[Rule] = SILVER_RULES,
) -> DataFrame:
    """Overwrite silver and quarantine, routing each bronze row to exactly one. Return the quarantined rows."""
    files.require_disjoint_paths(spark, bronze_path, quarantine_path)
    files.require_disjoint_paths(spark, silver_path, quarantine_path)
    refresh_dataset(spark, bronze_path, silver_path, rules)
    return write_parquet(
        get_rejected_trips(
            read_trip_files(spark, [bronze_path]).to(BRONZE_SCHEMA), rules
        ),
        quarantine_path,
    )


def merged_silver_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the deduplicated silver table (one row per trip), partitioned by pickup date."""
    schema = build_schema(
        SILVER_SCHEMA, ingestion_timestamp=TIMESTAMP, pickup_date=DATE
    )
    return ParquetTable(spark, path, schema, ["pickup_date"], time=PICKUP)


def get_changed_trips(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` trips that are new or supersede an ``existing`` one. Other existing trips skip the window."""
    matched = existing.join(
        broadcast_if_small(incoming.select(*TRIP_KEY)), list(TRIP_KEY), "left_semi"
    )
    versions = matched.withColumn("_stored", lit(True)).unionByName(
        incoming.withColumn("_stored", lit(False))
    )
    return (
        get_latest_trip_versions(versions, "_stored")
        .filter("not _stored")
        .drop("_stored")
    )


def merge_trips(
    bronze: DataFrame, target_path: str, rules: Sequence[Rule] = SILVER_RULES
) -> None:
    """Upsert the latest valid version of each trip into the :func:`merged_silver_table`.

    Rows without lineage are treated as the oldest. Pickup time is part of the trip key, so all versions of a trip
    share a date partition. Only changed partitions are rewritten, so replaying a batch writes nothing.
    """
    if "ingestion_timestamp" not in bronze.columns:
        bronze = bronze.withColumn("ingestion_timestamp", lit(None).cast(TIMESTAMP))
    trips = clean_trips(bronze, rules, carry=["ingestion_timestamp"]).withColumn(
        "pickup_date", wall_clock_date(PICKUP)
    )
    spark = bronze.sparkSession
    target = merged_silver_table(spark, target_path)
    if not files.list_child_names(spark, target_path):
        target.replace_partitions(get_latest_trip_versions(trips))
        return
    with scratch_scope(spark):
        incoming = materialize(trips)
        target.upsert(
            materialize(get_changed_trips(target.read_beside(incoming), incoming)),
            TRIP_KEY,
        )


def dated_silver_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the silver table that retains duplicates, partitioned by pickup date and then delivery."""
    return ParquetTable(
        spark,
        path,
        build_schema(SILVER_SCHEMA, pickup_date=DATE, delivery=STRING),
        ["pickup_date", "delivery"],
    )


def add_delivery(
    bronze: DataFrame,
    target_path: str,
    delivery: str,
    rules: Sequence[Rule] = SILVER_RULES,
) -> None:
    """Write the cleaned trips of a named delivery, new or late-arriving, to the :func:`dated_silver_table`.

    Existing rows are not read or rewritten. Reloading a delivery overwrites only its own partitions.
    """
    if not delivery:
        raise ValueError("a delivery needs a name")
    partition_cols = {"pickup_date": wall_clock_date(PICKUP), "delivery": lit(delivery)}
    dated_silver_table(bronze.sparkSession, target_path).replace_partitions(
        clean_trips(bronze, rules).withColumns(partition_cols)
    )
