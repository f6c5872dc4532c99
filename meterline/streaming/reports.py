"""Streaming aggregate reports over bronze trips.

No watermark is used: trips can arrive weeks late, and a single meter with a wrong clock would advance the watermark
past all valid trips. State holds a few sums per group, so it grows with the number of groups, not the number of trips.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.temporal import wall_clock_date, wall_clock_hour
from meterline.operators.cleaning import clean_trips
from meterline.operators.reports import duration_totals
from meterline.operators.reshape import melt, slot_name
from meterline.schemas import (
    BRONZE_SCHEMA,
    DATE,
    DOUBLE,
    DURATION,
    INT,
    LONG,
    PICKUP,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from meterline.session import clone_session
from meterline.sources.incremental import ParquetTable
from meterline.sources.scratch import materialize
from meterline.streaming.feed import Feed

# Maps each report name to its grouping column.
_REPORT_GROUP_COLUMNS = {"hour": "pickuphour", "payment": "payment_type"}

_MEAN_MINUTES = "duration_hundredths / trips / 100"


def _read_clean_trip_stream(spark: SparkSession, feed: Feed, most: int) -> DataFrame:
    """Read and clean the trip stream in a cloned session with one state partition per core, capped at ``most``.

    Each partition writes a file per micro-batch, so a partition count tuned for shuffling trips would write thousands.
    """
    num_partitions = min(spark.sparkContext.defaultParallelism, most)
    return clean_trips(
        feed.read(
            clone_session(spark, {"spark.sql.shuffle.partitions": num_partitions}),
            BRONZE_SCHEMA,
        )
    )


def get_report_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of trip counts and mean durations per ``report`` and group value."""
    return ParquetTable(
        spark,
        path,
        build_schema(
            report=STRING, group_value=INT, total_trips=LONG, avg_duration=DOUBLE
        ),
    )


def keep_reports(spark: SparkSession, feed: Feed, report_path: str) -> StreamingQuery:
    """Overwrite :func:`get_report_table` after each micro-batch with cumulative totals by hour and payment type."""

    def overwrite_reports(batch_df: DataFrame) -> None:
        get_report_table(batch_df.sparkSession, report_path).replace_all(batch_df)

    totals_df = (
        melt(
            _read_clean_trip_stream(spark, feed, most=4),
            list(_REPORT_GROUP_COLUMNS.values()),
            "int",
            keep=[DURATION],
        )
        .groupBy("slot", "value")
        .agg(*duration_totals())
    )
    reports_df = totals_df.select(
        slot_name(list(_REPORT_GROUP_COLUMNS)).alias("report"),
        col("value").alias("group_value"),
        col("trips").alias("total_trips"),
        expr(_MEAN_MINUTES).alias("avg_duration"),
    )
    return feed.for_each_batch(reports_df, overwrite_reports, "complete")


def get_zone_traffic_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of traffic metrics per pickup zone and wall-clock hour, partitioned by date."""
    schema = build_schema(
        pulocationid=INT,
        window_start=TIMESTAMP_NTZ,
        trips=LONG,
        avg_duration=DOUBLE,
        speed_mph=DOUBLE,
        window_date=DATE,
    )
    return ParquetTable(spark, path, schema, ["window_date"])


def keep_zone_windows(
    spark: SparkSession, feed: Feed, store_path: str
) -> StreamingQuery:
    """Upsert changed windows into :func:`get_zone_traffic_table`. Rows hold totals, so replays are idempotent."""

    def upsert_windows(batch_df: DataFrame) -> None:
        get_zone_traffic_table(batch_df.sparkSession, store_path).upsert(
            materialize(batch_df), ["pulocationid", "window_start"]
        )

    windows_df = (
        _read_clean_trip_stream(spark, feed, most=256)
        .groupBy("pulocationid", wall_clock_hour(PICKUP).alias("window_start"))
        .agg(*duration_totals(), F.sum("trip_distance").alias("miles"))
        .withColumns(
            {
                "avg_duration": expr(_MEAN_MINUTES),
                "speed_mph": expr("60 * miles / (duration_hundredths / 100)"),
                "window_date": wall_clock_date("window_start"),
            }
        )
    )
    return feed.for_each_batch(windows_df, upsert_windows, "update")
