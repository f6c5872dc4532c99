"""Serving of duration predictions: validate requests, score them with the saved model, and log each exactly once."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from meterline.functions.temporal import utc_date
from meterline.ml.scoring import predict
from meterline.operators.ordering import compact_row_numbers, with_sparse_row_numbers
from meterline.operators.requests import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    validate_requests,
)
from meterline.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    PREDICTION_SCHEMA,
    STRING_ARRAY,
    build_schema,
)
from meterline.session import map_concurrently, create_small_dataframe
from meterline.sources import files
from meterline.sources.database import Database
from meterline.sources.incremental import ParquetTable, StagedChange
from meterline.sources.models import load_model
from meterline.sources.scratch import materialize, scratch_scope

MODEL_VERSION = 1.1
LOG_TABLE = "eta_predictions"

_REQUEST_METADATA_SCHEMA = build_schema(request_id=LONG, received_at=TIMESTAMP)
_INPUT_SCHEMA = build_schema(
    **{name.lower(): DOUBLE for name in NUMERIC_FIELDS},
    **{name.lower(): INT for name in CATEGORICAL_FIELDS},
)


class PredictionLog:
    """Append-only log of predictions, each with a sequential id, request metadata and model inputs.

    Entries are partitioned by UTC request date and sorted by ``received_at``. Redelivered requests keep that timestamp,
    so deduplication reads only the 15-minute windows present in a batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            PREDICTION_SCHEMA,
            _REQUEST_METADATA_SCHEMA,
            _INPUT_SCHEMA,
            request_date=DATE,
        )
        self._spark, self._path = spark, path
        self._table = ParquetTable(
            spark, path, schema, ["request_date"], time="received_at"
        )
        self._staging = StagedChange(
            spark, files.join(path, "_entries"), build_schema(schema, after=LONG)
        )
        self._last_id_note = files.join(path, "_last_id")

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self._table.read()

    def start_from(self, previous_log: DataFrame) -> None:
        """Seed the log from a previous log, whose entries have no request metadata. No-op if already initialized."""
        if (
            files.exists(self._spark, self._last_id_note)
            or self._staging.pending() is not None
        ):
            return
        empty_df = create_small_dataframe(self._spark, [], self._table.schema)
        entries = empty_df.unionByName(
            previous_log.select(*PREDICTION_SCHEMA.names), allowMissingColumns=True
        )
        # These entries have no received_at, so they share one partition and need no sorting.
        self._table.replace_partitions(entries, in_time_order=True)
        files.write_text(self._spark, self._last_id_note, str(self._last_id()))

    def continue_after(self, last_id: int) -> None:
        """Advance the id sequence, if needed, so that new entries get ids above ``last_id``."""
        self._finish_append()
        files.write_text(
            self._spark, self._last_id_note, str(max(last_id, self._last_id()))
        )

    def without_logged(
        self, requests: DataFrame, request_times: DataFrame
    ) -> DataFrame:
        """Filter out already logged ``requests``. ``request_times`` is a cheap-to-scan source of their ``received_at``."""
        self._finish_append()
        logged = self._table.read_beside(
            request_times.select(
                "received_at", utc_date("received_at").alias("request_date")
            )
        )
        return requests.join(logged.select("request_id"), "request_id", "left_anti")

    def append(
        self,
        pending_requests: DataFrame,
        model: PipelineModel,
        model_version: float = MODEL_VERSION,
    ) -> None:
        """Score and log valid, typed requests from a materialized result of :meth:`without_logged`.

        Ids are assigned without gaps in ``received_at`` order. Entries are staged with everything that determines their
        ids before any is appended, so the next run completes an interrupted append with identical rows.
        """
        numbered_requests = with_sparse_row_numbers(
            pending_requests.select(
                *_REQUEST_METADATA_SCHEMA.names, *_INPUT_SCHEMA.names
            ),
            ["received_at", "request_id"],
            "id",
        )
        metadata_cols = {
            "model_version": lit(float(model_version)),
            "created_at": current_timestamp(),
            "request_date": utc_date("received_at"),
            "after": lit(self._last_id()).cast(LONG),
        }
        staged = self._staging.hold(
            predict(model, numbered_requests, "predicted_trip_duration").withColumns(
                metadata_cols
            )
        )
        self._table.append(
            compact_row_numbers(staged, "id", col("after")), in_time_order=True
        )
        self._settle(staged)

    def publish(self, database: Database, table: str = LOG_TABLE) -> None:
        """Insert missing entries into a database table, matching on id. Skips ids up to the published high-water mark."""
        self._finish_append()
        checkpoint_path = files.join(self._path, f"_published_to_{table}")
        entries = self.read().select(*PREDICTION_SCHEMA.names)
        database.create(self._spark, table, PREDICTION_SCHEMA)
        last_published_id = files.read_text(self._spark, checkpoint_path)
        max_table_id = database.greatest(self._spark, table, "id")
        if last_published_id and max_table_id is not None:
            entries = entries.filter(
                col("id") > min(int(last_published_id), max_table_id)
            )
        database.append_missing(entries, table, "id")
        files.write_text(self._spark, checkpoint_path, str(self._last_id()))

    def compact_beside(self, dates: DataFrame) -> None:
        """Compact small files in each ``request_date`` partition listed in ``dates``. Entries are unchanged."""
        self._finish_append()
        self._table.compact_beside(dates)

    def _finish_append(self) -> None:
        self._table.finish_rewrite()
        if (staged := self._staging.pending()) is not None:
            self._table.append_new(compact_row_numbers(staged, "id", col("after")))
            self._settle(staged)

    def _settle(self, staged: DataFrame) -> None:
        last_id = staged.agg(F.max("after") + count("*")).first()[0]
        if last_id is not None:
            files.write_text(self._spark, self._last_id_note, str(last_id))
        self._staging.settle()

    def _last_id(self) -> int:
        saved_id = files.read_text(self._spark, self._last_id_note)
        if saved_id or not files.exists(self._spark, self._path):
            return int(saved_id or 0)
        return self.read().agg(F.max("id")).first()[0] or 0


def rejected_requests_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of rejected requests and their invalid field names, partitioned by UTC request date."""
    schema = build_schema(
        _REQUEST_METADATA_SCHEMA, bad_fields=STRING_ARRAY, request_date=DATE
    )
    return ParquetTable(spark, path, schema, ["request_date"], time="received_at")


def process_requests(
    requests: DataFrame,
    model: PipelineModel,
    log_path: str,
    rejects_path: str,
    model_version: float = MODEL_VERSION,
) -> None:
    """Log a prediction for each valid request not yet logged, and quarantine invalid requests. Idempotent."""
    spark = requests.sparkSession
    log = PredictionLog(spark, log_path)
    rejects = rejected_requests_table(spark, rejects_path)

    def write_requests(is_valid: bool) -> None:
        with scratch_scope(spark):
            if is_valid:
                log.append(pending_requests.filter("is_valid"), model, model_version)
            else:
                rejects.append_new(
                    pending_requests.filter("not is_valid").withColumn(
                        "request_date", utc_date("received_at")
                    )
                )

    with scratch_scope(spark):
        pending_requests = materialize(
            log.without_logged(validate_requests(requests), requests)
        )
        map_concurrently(spark, write_requests, [True, False])


def score_requests(
    requests: DataFrame,
    model_path: str,
    log_path: str,
    rejects_path: str,
    model_version: float = MODEL_VERSION,
) -> DataFrame:
    """Run :func:`process_requests` with the model saved at ``model_path``. Returns the full prediction log."""
    spark = requests.sparkSession
    process_requests(
        requests, load_model(spark, model_path), log_path, rejects_path, model_version
    )
    return PredictionLog(spark, log_path).read()


def score_into_table(
    requests: DataFrame,
    model_path: str,
    log_path: str,
    rejects_path: str,
    database: Database,
    table: str = LOG_TABLE,
    model_version: float = MODEL_VERSION,
    after: int | None = None,
) -> DataFrame:
    """Run :func:`score_requests` and insert each new prediction into the database table exactly once. Returns that table.

    The table has only the four prediction columns, so the log at ``log_path`` holds the request-to-id mapping. New ids
    start above ``after``, which defaults to the table's maximum id. The table must have no concurrent writers.
    """
    spark = requests.sparkSession
    log = PredictionLog(spark, log_path)
    database.create(spark, table, PREDICTION_SCHEMA)
    log.continue_after(
        (database.greatest(spark, table, "id") or 0) if after is None else after
    )
    score_requests(requests, model_path, log_path, rejects_path, model_version)
    log.publish(database, table)
    return database.read(spark, table, "id", PREDICTION_SCHEMA)
