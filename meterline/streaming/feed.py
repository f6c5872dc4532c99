"""Source, trigger and checkpoint configuration for file streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterline.sources import files
from meterline.sources.scratch import scratch_scope


@dataclass(frozen=True)
class Feed:
    """Configuration for streaming Parquet files from ``source``, a folder or a single file.

    ``checkpoint`` must be on durable storage. If ``every`` sets a trigger interval, such as ``"1 minute"``, the stream
    keeps running; otherwise it processes the available files and stops. ``max_files`` limits a micro-batch, not a run.
    """

    source: str
    checkpoint: str
    every: str | None = None
    max_files: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        reader = spark.readStream.schema(schema)
        if self.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        source = str(self.source)
        if files.is_file(spark, source):
            # The file source requires a folder or a glob, so use a glob that matches only this file.
            source = f"{source[:-1]}[{source[-1]}]"
        # The default maxFileAge skips files modified over a week before the newest one, which can include moved files.
        return reader.option("maxFileAge", "36500d").parquet(source)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch, then frees that batch's scratch space."""

        def process_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df)

        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
        )
