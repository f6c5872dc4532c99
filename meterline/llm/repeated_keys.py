"""Find duplicate keys in a corpus that has roughly one key per word.

One Spark row per key would make the shuffle many times larger than the corpus. Keys are therefore serialized into
parcels, one compressed binary value per bucket. They are shuffled by key, and the duplicates are then shuffled by
document. Each entry is a column of an integer matrix whose rows hold the document key, a mark (position and flags) and
one or more 64-bit key words.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from meterline.llm.arrays import (
    SPANS_TYPE,
    mix64,
    sizes_to_offsets,
    parent_indices,
    reduce_per_run,
    run_offsets,
    iter_slices,
    to_span_lists,
)

# Maps a batch of documents to each key's row index, its position in that row, and the keys as rows of 64-bit words.
KeySource = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, list[np.ndarray]]]

_ID, _VARIANT, _MARK, _KEY = range(4)
# A mark stores a position in its high bits and these two flags in its low bits.
_REPEATED, _LATER = 2, 1
_PARCEL_SCHEMA = "bucket bigint, parcel binary"


@dataclass(frozen=True)
class BucketConfig:
    """Shuffle sizing: a task buffers about ``entries`` keys and partitions them into at most ``fan_out`` parcels.

    When there are more buckets than ``fan_out``, extra shuffle stages keep parcels from shrinking to a few keys each.
    """

    entries: int = 2**19
    fan_out: int = 4096


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Split entries into byte planes by significance, drop the all-zero planes and compress the rest."""
    planes = (
        entries.copy().view(np.uint8).reshape(len(entries), -1, 8).transpose(0, 2, 1)
    )
    plane_mask = np.bitwise_or.reduce(entries, 1).view(np.uint8).reshape(-1, 8) > 0
    # Always write at least one plane, since its length gives the number of entries.
    plane_mask[_MARK, 0] = True
    return bytes([len(entries), *np.packbits(plane_mask)]) + zstandard.compress(
        planes[plane_mask].tobytes(), 1
    )


def _deserialize_entries(parcel: bytes) -> np.ndarray:
    num_rows = parcel[0]
    mask = (
        np.unpackbits(np.frombuffer(parcel, np.uint8, num_rows, 1)).reshape(num_rows, 8)
        > 0
    )
    planes = np.frombuffer(
        zstandard.decompress(parcel[1 + num_rows :]), np.uint8
    ).reshape(np.count_nonzero(mask), -1)
    entries = np.zeros((num_rows, planes.shape[1]), np.int64)
    entries.view(np.uint8).reshape(num_rows, -1, 8).transpose(0, 2, 1)[mask] = planes
    return entries


def _deserialize_parcels(parcels: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (_deserialize_entries(parcel.as_py()) for parcel in parcels["parcel"])


def _coalesce_entries(
    chunks: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Combine ``chunks`` into matrices of about ``target_size`` entries."""
    buffer, num_entries = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_entries += chunk.shape[1]
        if num_entries >= target_size:
            combined = np.hstack(buffer)
            buffer = []
            num_entries = 0
            yield combined
    if num_entries:
        yield np.hstack(buffer)


def _document_hashes(ids: np.ndarray, variants: np.ndarray) -> np.ndarray:
    return mix64(ids.view(np.uint64)).view(np.int64) ^ variants


def _mark_duplicates(entries: np.ndarray) -> np.ndarray:
    """Flag duplicate keys in place: ``_REPEATED`` on every occurrence, and ``_LATER`` on all but the first."""
    order = np.argsort(entries[_KEY])
    counts = np.diff(run_offsets(entries[_KEY].take(order)))
    duplicates = order[np.repeat(counts > 1, counts)]
    offsets = sizes_to_offsets(counts[counts > 1])
    extra_words = entries[_KEY + 1 :].take(duplicates, 1)
    if (
        extra_words != np.repeat(extra_words[:, offsets[:-1]], np.diff(offsets), 1)
    ).any():
        duplicates = duplicates[np.lexsort(entries[_KEY:].take(duplicates, 1))]
        offsets = run_offsets(*entries[_KEY:].take(duplicates, 1))

    # Find each group's first occurrence by narrowing the candidates by id, then variant, then position.
    first = duplicates
    group_ids = parent_indices(offsets)
    for sort_key in (entries[_ID], entries[_VARIANT], entries[_MARK] >> 2):
        if len(first) >= len(offsets) and sort_key.any():
            values = sort_key.take(first)
            is_min = values == reduce_per_run(
                np.minimum, values, run_offsets(group_ids)
            )
            first = first[is_min]
            group_ids = group_ids[is_min]
    flags = np.zeros(len(order), np.int8)
    flags[duplicates] = _REPEATED | _LATER
    # Identical entries come from duplicate rows of one document and do not count as repeats of each other.
    flags[first] = _REPEATED * (np.bincount(group_ids) < np.diff(offsets))[group_ids]
    entries[_MARK] |= flags
    return entries


def _route_by_key(entries: np.ndarray) -> np.ndarray:
    """Flag duplicates map-side and return each entry's partition key.

    An entry already flagged as a later occurrence need not be co-located with the others of its key. Its key is
    replaced with a salted document hash to avoid skew, so even a hot key found in a third of the corpus sends its
    bucket only one entry per matrix.
    """
    later = np.flatnonzero(_mark_duplicates(entries)[_MARK] & _LATER)
    salt = np.bitwise_xor.reduce(entries[_KEY])
    entries[_KEY:, later] = 0
    entries[_KEY, later] = (
        _document_hashes(entries[_ID, later], entries[_VARIANT, later]) ^ salt
    )
    return entries[_KEY]


def _route_by_document(entries: np.ndarray) -> np.ndarray:
    return _document_hashes(entries[_ID], entries[_VARIANT])


@dataclass(frozen=True)
class _EntryRouter:
    """Routes entries to ``count`` buckets. Before the final stage, ``stride`` adjacent buckets share a parcel."""

    address: Callable[[np.ndarray], np.ndarray]
    count: int
    sizes: BucketConfig

    def strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.sizes.fan_out < self.count:
            strides.insert(0, strides[0] * self.sizes.fan_out)
        return strides

    def parcels(self, entries: np.ndarray, stage: int = 0) -> pa.RecordBatch:
        buckets = self.address(entries) % self.count // self.strides()[stage]
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        entries, buckets = entries.take(order, 1), buckets[order]
        offsets = run_offsets(buckets)
        payloads = pa.array(
            [
                _serialize_entries(entries[:, start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ],
            pa.binary(),
        )
        return pa.record_batch({"bucket": buckets[offsets[:-1]], "parcel": payloads})

    def deliver(
        self,
        parcels: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle parcels to their buckets and apply ``func`` to all entries of each bucket."""
        for stage in range(1, len(self.strides())):
            parcels = self._forwarded(parcels, stage)
        return parcels.groupBy("bucket").applyInArrow(
            lambda bucket: pa.table(func(np.hstack([*_deserialize_parcels(bucket)]))),
            schema,
        )

    def _forwarded(self, parcels: DataFrame, stage: int) -> DataFrame:
        def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk for batch in batches for chunk in _deserialize_parcels(batch)
            )
            return (
                self.parcels(entries, stage)
                for entries in _coalesce_entries(chunks, self.sizes.entries)
            )

        return (
            parcels.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(rebucket, _PARCEL_SCHEMA)
        )


def _build_entries(
    batch: pa.RecordBatch, keys_of: KeySource, unused_bits: int
) -> Iterator[np.ndarray]:
    distinct = np.unique(
        _document_hashes(batch["id"].to_numpy(), batch["variant"].to_numpy()),
        return_index=True,
    )[1]
    if len(distinct) < len(batch):
        batch = batch.take(distinct)
    for batch_slice in iter_slices(batch["text"]):
        rows, positions, keys = keys_of(batch[batch_slice])
        doc_keys = [
            batch[name][batch_slice].to_numpy()[rows] for name in ("id", "variant")
        ]
        yield np.stack(
            [
                *doc_keys,
                positions << 2,
                *((key >> unused_bits).view(np.int64) for key in keys),
            ]
        )


def _collect_position_runs(gap: int, entries: np.ndarray) -> pa.RecordBatch:
    """Aggregate repeated entries into one row per document, merging their positions into runs."""
    _, first, doc_idx = np.unique(
        _route_by_document(entries), return_index=True, return_inverse=True
    )
    marks = np.sort(doc_idx << 34 | entries[_MARK])

    def get_positions(flag: int) -> np.ndarray:
        flagged = marks[marks & flag > 0] >> 2
        return flagged[run_offsets(flagged)[:-1]]

    def build_runs(flag: int) -> pa.Array:
        positions = get_positions(flag)
        offsets = run_offsets(np.cumsum(np.diff(positions, prepend=0) > gap + 1))
        rows, starts = np.divmod(positions[offsets[:-1]], 2**32)
        return to_span_lists(
            rows, starts, positions[offsets[1:] - 1] % 2**32 + 1, len(first)
        )

    key = {"id": entries[_ID, first], "variant": entries[_VARIANT, first]}
    counts = np.bincount(get_positions(_REPEATED) >> 32)
    return pa.record_batch(
        {
            **key,
            "n_repeated": counts,
            "repeated": build_runs(_REPEATED),
            "later": build_runs(_LATER),
        }
    )


def repeated_keys(
    rows: DataFrame,
    keys_of: KeySource,
    expected: int,
    exact: bool,
    sizes: BucketConfig,
    gap: int = 0,
) -> DataFrame:
    """Return ``n_repeated``, ``repeated`` and ``later`` for each keyed document with a key that also occurs elsewhere.

    ``repeated`` holds the position runs of duplicate keys, and ``later`` the runs excluding each key's first
    occurrence. ``expected`` is the estimated total number of keys. Unless ``exact`` is set, keys are truncated to give
    a false positive rate of about 0.1% with no false negatives, which is sufficient for a prefilter. Runs separated by
    at most ``gap`` positions are merged.
    """
    num_buckets = max(
        math.ceil(expected / sizes.entries),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    unused_bits = (
        0 if exact else max(0, 64 - 8 * math.ceil((expected.bit_length() + 10) / 8))
    )
    key_router = _EntryRouter(_route_by_key, num_buckets, sizes)
    doc_router = _EntryRouter(_route_by_document, num_buckets, sizes)

    def bucket_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _build_entries(batch, keys_of, unused_bits)
        )
        return map(key_router.parcels, _coalesce_entries(chunks, sizes.entries))

    def bucket_repeats_by_doc(entries: np.ndarray) -> pa.RecordBatch:
        return doc_router.parcels(
            entries[:_KEY].compress(_mark_duplicates(entries)[_MARK] & _REPEATED, 1)
        )

    repeated = key_router.deliver(
        rows.mapInArrow(bucket_by_key, _PARCEL_SCHEMA),
        bucket_repeats_by_doc,
        _PARCEL_SCHEMA,
    )
    schema = f"id bigint, variant bigint, n_repeated bigint, repeated {SPANS_TYPE}, later {SPANS_TYPE}"
    return doc_router.deliver(repeated, partial(_collect_position_runs, gap), schema)
