"""Streaming jobs that ingest trips into bronze, clean them into silver and deduplicate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.temporal import wall_clock_date
from meterline.operators.cleaning import clean_trips
from meterline.operators.lineage import with_lineage
from meterline.schemas import BRONZE_SCHEMA, DATE, PICKUP, TRIP_SCHEMA, build_schema
from meterline.sources import files
from meterline.sources.incremental import ParquetTable
from meterline.sources.parquet import write_parquet
from meterline.sources.scratch import materialize
from meterline.sources.trip_files import escape_glob, read_trip_files
from meterline.streaming.feed import Feed


def _append_batch_idempotently(df: DataFrame, path: str, batch_key: str) -> None:
    """Stage a batch and move its files into ``path``. A replay moves only the files still in staging."""
    spark = df.sparkSession
    staging_path = files.join(path, "_staging", "rows")
    marker_path = files.join(path, "_staging", "batch")
    if files.read_text(spark, marker_path) != batch_key:
        write_parquet(df, staging_path)
        files.write_text(spark, marker_path, batch_key)
    for file_name in files.list_child_names(spark, staging_path):
        if file_name.startswith("part-"):
            files.move(
                spark, files.join(staging_path, file_name), files.join(path, file_name)
            )


def ingest_bronze(spark: SparkSession, feed: Feed, bronze_path: str) -> StreamingQuery:
    """Append each new raw file to bronze exactly once, adding its source path and the batch's ingestion timestamp.

    The stream is used only for file discovery. Files are read as in the batch job, so an incompatible schema fails
    the query with an error naming the file, and nothing from that micro-batch is written.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        source_files = (
            batch_df.distinct()
            .select("source_file", unix_micros("ingestion_timestamp"))
            .collect()
        )
        if source_files:
            paths = [escape_glob(path) for path, _ in source_files]
            ingestion_micros = source_files[0][1]
            ingested_at = timestamp_micros(lit(ingestion_micros))
            bronze_df = read_trip_files(
                batch_df.sparkSession, paths, lambda df: with_lineage(df, ingested_at)
            )
            _append_batch_idempotently(
                bronze_df, bronze_path, f"{ingestion_micros} {min(paths)}"
            )

    return feed.for_each_batch(
        with_lineage(feed.read(spark, TRIP_SCHEMA)).drop(*TRIP_SCHEMA.names),
        ingest_batch,
    )


def clean_to_silver(
    spark: SparkSession, feed: Feed, silver_path: str
) -> StreamingQuery:
    """Clean the trips in each new bronze file and append them to silver exactly once."""
    silver_df = clean_trips(feed.read(spark, BRONZE_SCHEMA))
    # The file sink records each committed batch's files in its metadata log, and Spark reads only those files.
    return feed.start(
        silver_df.writeStream.format("parquet").option("path", str(silver_path))
    )


def get_distinct_trips_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of distinct raw trip records, partitioned by pickup date."""
    return ParquetTable(
        spark,
        path,
        build_schema(TRIP_SCHEMA, pickup_date=DATE),
        ["pickup_date"],
        time=PICKUP,
    )


def deduplicate(spark: SparkSession, feed: Feed, store_path: str) -> StreamingQuery:
    """Append the first occurrence of each trip record to :func:`get_distinct_trips_table`.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. Instead, each micro-batch is
    deduplicated against the affected quarter hours of the target table, which also makes replays idempotent.
    """

    def append_new_trips(batch_df: DataFrame) -> None:
        table = get_distinct_trips_table(batch_df.sparkSession, store_path)
        incoming_df = materialize(batch_df)
        table.compact_beside(incoming_df)
        table.append_new(incoming_df)

    return feed.for_each_batch(
        feed.read(spark, TRIP_SCHEMA).withColumn(
            "pickup_date", wall_clock_date(PICKUP)
        ),
        append_new_trips,
    )
