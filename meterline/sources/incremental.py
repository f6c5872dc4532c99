"""Incrementally updated Parquet datasets.

Data is stored as plain partitioned Parquet that any reader can open. Plain Parquet has no transactions, so
writes are instead designed to be safe to retry after a failure. Concurrent writers are not supported.
"""

import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from meterline.operators.joins import broadcast_if_small
from meterline.schemas import TIMESTAMP_NTZ
from meterline.session import create_small_dataframe
from meterline.sources import files
from meterline.sources.parquet import (
    rebalance_for_write,
    estimate_input_bytes,
    read_parquet,
    write_parquet,
)
from meterline.sources.scratch import materialize

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Minimum size at which existing rows are worth prefiltering before a shuffle, and the maximum hashes to broadcast.
PREFILTER_FROM_BYTES = 32 * 2**20
PREFILTER_MAX_HASHES = 2_000_000

# A partition is compacted when it exceeds this file count and its average file size is below this threshold.
COMPACT_FROM_FILES = 64
COMPACT_BELOW_BYTES = 8 * 2**20

_NTZ_EPOCH_SQL = "timestamp_ntz '1970-01-01 00:00:00'"
_QUARTER_HOUR_SECONDS = 900
_MAX_TIME_RANGES = 16


def _filter_candidate_matches(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return a superset of the existing rows that equal an incoming row, to reduce the shuffle for small batches."""
    if estimate_input_bytes(existing_df) < PREFILTER_FROM_BYTES:
        return existing_df
    row_hash = xxhash64(*existing_df.columns)
    hashes_df = materialize(incoming_df.select(row_hash.alias("_hash")))
    if hashes_df.count() > PREFILTER_MAX_HASHES:
        return existing_df
    return existing_df.join(broadcast(hashes_df), row_hash == col("_hash"), "left_semi")


def _compute_covering_ranges(values: Collection[int]) -> list[tuple[int, int]]:
    """Cover ``values`` with a bounded number of half-open ``(start, stop)`` ranges, split at the widest gaps."""
    sorted_values = sorted(values)
    gaps = [
        (prev + 1, curr)
        for prev, curr in zip(sorted_values, sorted_values[1:])
        if curr > prev + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    bounds = [
        *sorted_values[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *(x + 1 for x in sorted_values[-1:]),
    ]
    return list(zip(bounds[::2], bounds[1::2]))


@dataclass(frozen=True)
class StagedChange:
    """A durable write-ahead copy of a change, which lets a later run complete an interrupted write."""

    spark: SparkSession
    path: str
    schema: StructType

    def hold(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` as the pending change and return the staged copy."""
        staged_df = write_parquet(df, files.join(self.path, "rows"))
        files.write_text(self.spark, files.join(self.path, "state"), "pending")
        return staged_df

    def pending(self) -> DataFrame | None:
        """Return the staged rows, or None if no change is pending."""
        if files.read_text(self.spark, files.join(self.path, "state")) != "pending":
            return None
        return read_parquet(self.spark, files.join(self.path, "rows"), self.schema)

    def settle(self) -> None:
        """Mark the pending change as fully applied."""
        files.write_text(self.spark, files.join(self.path, "state"), "applied")


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet folder with an explicit schema, optionally partitioned by low-cardinality columns such as a date.

    If ``time`` names a timestamp column, files are sorted by it so that a batch can skip most of a daily partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    time: str | None = None

    @property
    def staging(self) -> StagedChange:
        """This table's staging area. Parquet readers skip it, as its name starts with an underscore."""
        return StagedChange(self.spark, files.join(self.path, "_staging"), self.schema)

    def read(self) -> DataFrame:
        """Read the whole table. The result is empty before the first write."""
        return self._scan(
            [str(self.path)] if files.exists(self.spark, self.path) else []
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions touched by ``df``, without listing files in other partitions.

        If ``time`` is set, a pushed-down filter further limits the result to a superset of the existing rows in the
        same 15-minute buckets as ``df``. Any interrupted rewrite is completed first.
        """
        self.finish_rewrite()
        if not self.partition_by:
            return self.read()
        paths = self._folders_of(df)
        return (
            self._scan(paths).filter(self._at_times_of(df))
            if paths and self.time
            else self._scan(paths)
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        write_parquet(
            df.select(*self.schema.names), self.path, partition_by=self.partition_by
        )

    def replace_partitions(self, df: DataFrame, in_time_order: bool = False) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        Set ``in_time_order`` to skip the shuffle when the rows are already ordered by time.
        """
        self._write(
            df if in_time_order else self._balanced(df),
            "overwrite",
            {"partitionOverwriteMode": "dynamic"},
        )

    def append(self, df: DataFrame, in_time_order: bool = False) -> None:
        """Append ``df``, skipping the shuffle if ``in_time_order`` is set. This is not idempotent."""
        # Jobs with the same attempt ID share a work folder and would commit files left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
        }
        self._write(
            df if in_time_order else self._balanced(df), "append", attempt_options
        )

    def append_new(self, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` that are not already in the table. Null equals null and NaN equals NaN.

        ``df`` is read more than once, so it should be materialized. A single aggregation removes both duplicates and
        existing rows, so partial aggregation collapses heavily duplicated rows before the shuffle.
        """
        columns = self.schema.names
        incoming_df = df.select(*columns).to(self.schema)
        existing_df = _filter_candidate_matches(
            self.read_beside(incoming_df), incoming_df
        )
        union_df = incoming_df.withColumn("_known", lit(False)).union(
            existing_df.withColumn("_known", lit(True))
        )
        self.append(
            union_df.groupBy(*columns)
            .agg(bool_or("_known").alias("_known"))
            .filter("not _known")
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same ``keys``. Keys must be unique in ``df`` and non-null.

        Only the partitions touched by ``df`` are rewritten. ``df`` is read more than once.
        """
        self.finish_rewrite()
        if paths := self._folders_of(df):
            unmatched_df = self._scan(paths).join(
                broadcast_if_small(df.select(*keys)), list(keys), "left_anti"
            )
            self._rewrite(unmatched_df.unionByName(df.select(*self.schema.names)))
        else:
            self.replace_partitions(df)

    def compact_beside(self, df: DataFrame) -> None:
        """Compact the partitions touched by ``df`` that have too many small files."""

        def needs_compaction(path: str) -> bool:
            file_count, total_bytes = files.get_file_count_and_size(self.spark, path)
            return (
                file_count > COMPACT_FROM_FILES
                and total_bytes < file_count * COMPACT_BELOW_BYTES
            )

        self.finish_rewrite()
        if paths := list(filter(needs_compaction, self._folders_of(df))):
            self._rewrite(self._scan(paths).hint("rebalance", *self.partition_by))

    def finish_rewrite(self) -> None:
        """Complete any pending or interrupted partition rewrite."""
        if (staged_df := self.staging.pending()) is not None:
            self.replace_partitions(staged_df)
            self.staging.settle()

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions via staging, so a failure between deleting and rewriting one cannot lose data."""
        self.staging.hold(df)
        self.finish_rewrite()

    def _balanced(self, df: DataFrame) -> DataFrame:
        return rebalance_for_write(df.select(*self.schema.names), self.partition_by)

    def _write(self, df: DataFrame, mode: str, options: dict[str, object]) -> None:
        sorted_df = (
            df.sortWithinPartitions(*self.partition_by, self.time) if self.time else df
        )
        writer = sorted_df.select(*self.schema.names).write.partitionBy(
            *self.partition_by
        )
        writer.mode(mode).options(**options).parquet(str(self.path))

    def _at_times_of(self, df: DataFrame) -> Column:
        """Build a ``time`` predicate covering the 15-minute buckets in ``df``. Collects up to 96 buckets per date."""
        if self.schema[self.time].dataType == TIMESTAMP_NTZ:
            to_seconds = f"cast({self.time} - {_NTZ_EPOCH_SQL} as decimal(19, 6))"
            from_seconds = f"{_NTZ_EPOCH_SQL} + interval '{{}}' second"
        else:
            to_seconds, from_seconds = (
                f"unix_seconds({self.time})",
                "timestamp_seconds({})",
            )
        buckets_df = df.selectExpr(
            f"bigint(floor({to_seconds} / {_QUARTER_HOUR_SECONDS}))"
        ).distinct()
        buckets = {bucket for (bucket,) in buckets_df.collect()}

        def format_bound(bucket: int) -> str:
            return from_seconds.format(bucket * _QUARTER_HOUR_SECONDS)

        ranges = _compute_covering_ranges(buckets - {None})
        predicates = [
            f"{self.time} >= {format_bound(lo)} and {self.time} < {format_bound(hi)}"
            for lo, hi in ranges
        ]
        return expr(
            " or ".join(
                [*predicates, f"{self.time} is null" if None in buckets else "false"]
            )
        )

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", str(self.path))
        return reader.parquet(*paths).select(*self.schema.names)

    def _folders_of(self, df: DataFrame) -> list[str]:
        column = self.partition_by[0]
        partitions = [
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith(f"{column}=")
        ]
        if not partitions:
            return []
        values = (
            df.select(column).distinct().select(col(column).cast("string")).collect()
        )
        affected_partitions = {
            f"{column}={value or _NULL_PARTITION}" for (value,) in values
        }
        return [
            files.join(self.path, name)
            for name in partitions
            if unquote(name) in affected_partitions
        ]
