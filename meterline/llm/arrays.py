"""Shared executor-side helpers: NumPy views of Arrow strings, word splitting, hashing and spans.

Nested lists are stored flat, with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPANS_TYPE = "array<struct<start: int, stop: int>>"

# Texts are processed in slices of about this size to bound memory use and keep the arrays in the CPU cache.
SLICE_BYTES = 2**18

# The multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each pair."""
    sizes = np.maximum(stops - starts, 0)
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def reduce_per_run(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result for every value in the run."""
    return np.repeat(ufunc.reduceat(values, offsets[:-1]), np.diff(offsets))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of about ``target_bytes`` each, never splitting a text."""
    boundaries = run_offsets(to_byte_buffer(texts)[1][:-1] // target_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def text_udf(kernel: Callable[..., pa.Array], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to a text column and any other columns, one slice at a time."""

    def apply_by_slice(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[row_slice] for column in columns))
                for row_slice in iter_slices(columns[0])
            ]
        )

    # Marked nondeterministic so Spark does not run the kernel twice, in both a filter on its result and the projection.
    return arrow_udf(apply_by_slice, schema).asNondeterministic()


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class Words(NamedTuple):
    """Words delimited by ASCII whitespace: their byte ranges, and the offsets that group them by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its eight-byte blocks."""
        sizes = self.stops - self.starts
        block_offsets = sizes_to_offsets((sizes + 7) // 8)
        word_indices = parent_indices(block_offsets)
        byte_offsets = (np.arange(block_offsets[-1]) - block_offsets[word_indices]) * 8
        remaining_bytes = (sizes[word_indices] - byte_offsets).astype(np.uint64)
        blocks = uint64_windows(self.data)[
            self.starts[word_indices] + byte_offsets
        ] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining_bytes * GOLDEN), block_offsets[:-1]
        )


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts in the format returned by :func:`to_byte_buffer` on ASCII whitespace."""
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def window_hashes(
    hashes: np.ndarray, window_size: int, current_size: int = 1
) -> np.ndarray:
    """Hash each sliding window of ``window_size`` items, given the hashes of windows of ``current_size`` items."""
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
        current_size = current_size + step
    return hashes


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow list array of structs from offsets and flat field arrays."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), to_struct_array(**fields))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, num_rows: int
) -> pa.Array:
    """Group spans, already sorted by row, into a ``SPANS_TYPE`` column of length ``num_rows``."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return to_struct_lists(
        offsets, start=starts.astype(np.int32), stop=stops.astype(np.int32)
    )


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, starts and stops, treating nulls as empty. The inverse of :func:`to_span_lists`."""
    flat = spans.flatten()
    sizes = spans.value_lengths().fill_null(0).to_numpy()
    return (
        parent_indices(sizes_to_offsets(sizes)),
        flat.field("start").to_numpy(),
        flat.field("stop").to_numpy(),
    )


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    starts = np.sort((row_indices << 32) + starts)
    stops = np.sort((row_indices << 32) + stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts in ``data``. Ranges must be sorted, disjoint and each within one text."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return from_byte_buffer(
        data[keep_mask],
        offsets - sizes_to_offsets(stops - starts)[np.searchsorted(starts, offsets)],
    )
