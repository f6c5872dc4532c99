"""Shuffle large numbers of small rows as a few compressed blocks.

Spark has per-row overhead when shuffling, sorting or transferring data to Python. Each task therefore serializes its
rows for a bucket into a single compressed binary value, called a parcel. Unlike the keys in
:mod:`meterline.llm.repeated_keys`, these rows may contain variable-length values.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from meterline.llm.arrays import run_offsets
from meterline.llm.repeated_keys import BucketConfig

PARCEL_SCHEMA = "bucket bigint, n_rows bigint, parcel binary"


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine small ``batches`` into batches of about ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            num_rows = 0
            yield combined
    if num_rows:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class BucketRouter:
    """Routes rows of a given ``schema`` to ``count`` buckets, co-locating rows with the same ``address``."""

    schema: pa.Schema
    address: Callable[[pa.RecordBatch], np.ndarray]
    count: int
    sizes: BucketConfig

    @property
    def hops(self) -> int:
        """The number of shuffle stages needed to reach all buckets."""
        num_stages = 1
        while self.sizes.fan_out**num_stages < self.count:
            num_stages += 1
        return num_stages

    def parcels(self, batch: pa.RecordBatch, stage: int = 1) -> pa.RecordBatch:
        """Serialize rows by bucket as ``PARCEL_SCHEMA``. Before the final stage, adjacent buckets share a parcel."""
        buckets = (
            self.address(batch).astype(np.int64)
            % self.count
            // self.sizes.fan_out ** (self.hops - stage)
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        batch, buckets = batch.cast(self.schema).take(order), buckets[order]
        offsets = run_offsets(buckets)
        payloads = [
            zstandard.compress(batch[start:stop].serialize(), 1)
            for start, stop in pairwise(offsets.tolist())
        ]
        metadata = {"bucket": buckets[offsets[:-1]], "n_rows": np.diff(offsets)}
        return pa.record_batch({**metadata, "parcel": pa.array(payloads, pa.binary())})

    def opened(
        self, batches: Iterable[pa.RecordBatch | pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        """Deserialize each parcel into a record batch."""
        for parcel in (parcel for batch in batches for parcel in batch["parcel"]):
            yield pa.ipc.read_record_batch(
                pa.py_buffer(zstandard.decompress(parcel.as_py())), self.schema
            )

    def deliver(
        self,
        parcels: DataFrame,
        func: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle parcels to their buckets and apply ``func`` to all rows of each bucket."""

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(func(pa.concat_batches([*self.opened([bucket])])))

        for stage in range(2, self.hops + 1):
            parcels = self._forwarded(parcels, stage)
        return parcels.groupBy("bucket").applyInArrow(process_bucket, schema)

    def _forwarded(self, parcels: DataFrame, stage: int) -> DataFrame:
        def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                self.parcels(batch, stage)
                for batch in coalesce_batches(self.opened(batches), self.sizes.entries)
            )

        return (
            parcels.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(rebucket, PARCEL_SCHEMA)
        )
