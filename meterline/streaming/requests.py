"""Streaming jobs for duration prediction requests. Each request counts once, even if it is late or redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.temporal import utc_date
from meterline.jobs.serving import (
    MODEL_VERSION,
    PredictionLog,
    process_requests,
    rejected_requests_table,
)
from meterline.operators.requests import (
    count_by_quarter_hour,
    aggregate_sliding_hour_windows,
    validate_requests,
)
from meterline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    REQUEST_SCHEMA,
    build_schema,
)
from meterline.sources import files
from meterline.sources.incremental import ParquetTable
from meterline.sources.models import load_model
from meterline.sources.scratch import materialize
from meterline.streaming.feed import Feed

_SEEN_REQUESTS_SCHEMA = build_schema(
    request_id=LONG, received_at=TIMESTAMP, is_valid=BOOLEAN, request_date=DATE
)
_QUARTER_HOUR_COUNTS_SCHEMA = build_schema(
    quarter_start=TIMESTAMP, requests=LONG, invalid_requests=LONG, request_date=DATE
)
_WINDOW_COUNTS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    requests=LONG,
    invalid_requests=LONG,
    invalid_pct=DOUBLE,
    window_date=DATE,
)


def start_scoring_stream(
    spark: SparkSession,
    feed: Feed,
    model_path: str,
    log_path: str,
    rejects_path: str,
    model_version: float = MODEL_VERSION,
) -> StreamingQuery:
    """Score each micro-batch of requests with the batch job's logic, using the model loaded at stream start.

    Each micro-batch adds files to its date partitions in the log and rejects tables, which are compacted as needed.
    """
    model = load_model(spark, model_path)

    def score_batch(batch_df: DataFrame) -> None:
        process_requests(batch_df, model, log_path, rejects_path, model_version)
        dates_df = batch_df.select(utc_date("received_at").alias("request_date"))
        PredictionLog(batch_df.sparkSession, log_path).compact_beside(dates_df)
        rejected_requests_table(batch_df.sparkSession, rejects_path).compact_beside(
            dates_df
        )

    return feed.for_each_batch(feed.read(spark, REQUEST_SCHEMA), score_batch)


def get_window_counts_table(spark: SparkSession, state_path: str) -> ParquetTable:
    """Return the table of total and invalid requests per one-hour window (15-minute slide), partitioned by UTC date."""
    return ParquetTable(
        spark, files.join(state_path, "windows"), _WINDOW_COUNTS_SCHEMA, ["window_date"]
    )


def _expand_request_dates(
    df: DataFrame, start_offset: int, end_offset: int, output_col: str
) -> DataFrame:
    date_range = sequence(
        date_add("request_date", start_offset), date_add("request_date", end_offset)
    )
    return (
        df.select("request_date")
        .distinct()
        .select(explode(date_range).alias(output_col))
    )


def monitor_arrivals(
    spark: SparkSession, feed: Feed, state_path: str
) -> StreamingQuery:
    """Incrementally update the table returned by :func:`get_window_counts_table`.

    New requests are appended to a table of seen requests. Only the quarter hours affected by a micro-batch are
    recounted from that table, and the sliding windows are aggregated from the stored quarter-hour counts. The query
    uses no streaming state, and replays are idempotent.
    """

    def update_window_counts(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        seen_table = ParquetTable(
            session,
            files.join(state_path, "seen"),
            _SEEN_REQUESTS_SCHEMA,
            ["request_date"],
            time="received_at",
        )
        quarter_hour_table = ParquetTable(
            session,
            files.join(state_path, "quarters"),
            _QUARTER_HOUR_COUNTS_SCHEMA,
            ["request_date"],
        )
        validated_df = validate_requests(batch_df).withColumn(
            "request_date", utc_date("received_at")
        )
        incoming_df = materialize(validated_df.select(*_SEEN_REQUESTS_SCHEMA.names))
        seen_table.compact_beside(incoming_df)
        seen_table.append_new(incoming_df)
        counts_df = count_by_quarter_hour(
            seen_table.read_beside(incoming_df)
        ).withColumn("request_date", utc_date("quarter_start"))
        updated_counts_df = materialize(counts_df)
        quarter_hour_table.upsert(updated_counts_df, ["quarter_start"])

        # Windows can span midnight: a request can affect windows starting on its own date or the previous one, and
        # a date's windows can include requests from the next date.
        adjacent_counts_df = quarter_hour_table.read_beside(
            _expand_request_dates(updated_counts_df, -1, 1, "request_date")
        )
        windows_df = aggregate_sliding_hour_windows(adjacent_counts_df).withColumn(
            "window_date", utc_date("window_start")
        )
        affected_windows_df = windows_df.join(
            _expand_request_dates(updated_counts_df, -1, 0, "window_date"),
            "window_date",
            "left_semi",
        )
        get_window_counts_table(session, state_path).replace_partitions(
            affected_windows_df
        )

    return feed.for_each_batch(feed.read(spark, REQUEST_SCHEMA), update_window_counts)
