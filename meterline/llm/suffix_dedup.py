"""Byte-level substring deduplication: find maximal repeats with enhanced suffix arrays and remove later occurrences.

A suffix array of the whole corpus does not fit on one machine, so it is built in partitions. Suffixes that share their
first ``length`` bytes have the same anchor (minimizer): the minimum hash of a shorter n-gram in those bytes. Adjacent
suffixes with the same anchor form a segment, and segments are partitioned by anchor. Each partition is sorted, its
longest common prefix (LCP) array is computed, and a stack-based scan traverses its LCP interval tree (Abouelhoda, Kurtz
and Ohlebusch, 2004). An interval whose suffixes are not all preceded by the same byte is a maximal repeat, and its
suffixes are all the occurrences.

Within partitions, a long repeat appears as a chain of overlapping repeats. These cover the same bytes, which is enough
for removal. :mod:`meterline.llm.repeat_groups` descends further into the tree and lists each repeat in full.

For removal, segments and their locations are shuffled in packed batches (parcels), and the spans to remove are shuffled
back the same way, which avoids one Spark row per segment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from meterline.llm.arrays import (
    GOLDEN,
    SPANS_TYPE,
    from_byte_buffer,
    uint64_windows,
    flatten_spans,
    merge_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
    reduce_per_run,
    concat_ranges,
    run_offsets,
    iter_slices,
    to_span_lists,
    to_struct_lists,
    to_struct_array,
    text_udf,
    to_byte_buffer,
    remove_byte_ranges,
)
from meterline.llm.corpus import (
    KEY,
    NULL_ID_SENTINEL,
    to_compact_keyed_rows,
    restore_columns,
    stored,
    total_text_bytes,
    join_findings,
)
from meterline.llm.parcels import PARCEL_SCHEMA, BucketRouter, coalesce_batches
from meterline.llm.repeated_keys import BucketConfig, repeated_keys
from meterline.operators.joins import broadcast_if_small
from meterline.sources.scratch import delete_materialized

# Sentinel for the preceding byte when a suffix has none, or when it differs across an interval's suffixes.
DIVERSE = -1
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENT_OCCURRENCE_SCHEMA = (
    "id bigint, variant bigint, start int, anchor bigint, segment binary"
)
_LOCATION_FIELDS = [("id", pa.int64()), ("variant", pa.int64()), ("start", pa.int32())]
# 32 bits of the anchor are enough for the shuffle: anchors that collide just share a suffix array.
_SEGMENT_SHUFFLE_SCHEMA = pa.schema(
    [*_LOCATION_FIELDS, ("anchor", pa.uint32()), ("segment", pa.binary())]
)
_SPAN_SHUFFLE_SCHEMA = pa.schema([*_LOCATION_FIELDS, ("size", pa.int32())])
_DISPATCH_SCHEMA = f"{PARCEL_SCHEMA}, settled boolean"


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for finding repeats of at least ``length`` bytes. The other fields only tune execution.

    Anchors are hashes of ``gram`` bytes. Each suffix array covers about ``segments`` segments, and a skewed anchor with
    more than that is split by the first ``length`` bytes of its suffixes. A bucket's segment capacity is a quarter of
    the key limit in ``buckets``. When listing repeats, the arrays are built in ``waves`` sequential passes, because a
    single shuffle with one row per segment would be several times the size of the text.
    """

    length: int = 50
    gram: int = 24
    segments: int = 20_000
    buckets: BucketConfig = BucketConfig(2**20)
    waves: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.length:
            raise ValueError(
                f"a gram must have from 1 to {self.length} bytes, not {self.gram}"
            )

    @property
    def grams(self) -> int:
        """The number of n-grams in ``length`` bytes, which is also the maximum number of suffixes per segment."""
        return self.length - self.gram + 1


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` bytes."""
    blocks = (uint64_windows(data) << 8 * max(8 - size, 0)) * GOLDEN
    blocks ^= blocks >> 32
    hashes = np.zeros(max(len(data) - size + 1, 0), np.uint64)
    for offset in [*range(0, size - 8, 8), max(size - 8, 0)]:
        hashes += blocks[offset : offset + len(hashes)]
        hashes *= GOLDEN
    return hashes


def _compute_segments(
    search: RepeatSearch, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segment offsets per text, and each segment's start position, suffix count and anchor."""
    min_hashes = _gram_hashes(data, search.gram)
    width = 1
    while width < search.grams:
        step = min(width, search.grams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    ends = np.maximum(offsets[1:] - search.length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([run_offsets(min_hashes), offsets, ends])] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1] < ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]

    # Periodic text has the same anchor throughout, so split long runs to cap the segment size.
    segment_offsets = sizes_to_offsets(-((starts - stops) // search.grams))
    run_idx = parent_indices(segment_offsets)
    starts = (
        starts[run_idx]
        + (np.arange(len(run_idx)) - segment_offsets[run_idx]) * search.grams
    )
    return (
        np.searchsorted(starts, offsets),
        starts,
        np.minimum(stops[run_idx] - starts, search.grams),
        mix64(min_hashes[starts]),
    )


def _anchor_keys(
    search: RepeatSearch, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    segment_offsets, _, _, anchors = _compute_segments(
        search, *to_byte_buffer(batch["text"])
    )
    rows = parent_indices(segment_offsets)
    return rows, np.arange(len(rows)) - segment_offsets[rows], [anchors]


def _extract_segments(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in iter_slices(input_batch["text"])
    ):
        data, offsets = to_byte_buffer(batch["text"])
        segment_offsets, *segments = _compute_segments(search, data, offsets)
        rows, first, stop = flatten_spans(batch["repeated"])
        segment_idx, rows = concat_ranges(
            segment_offsets[rows] + first, segment_offsets[rows] + stop
        ), np.repeat(rows, stop - first)
        starts, suffix_counts, anchors = (field[segment_idx] for field in segments)
        sizes = suffix_counts + search.length - 1
        content = from_byte_buffer(
            data[concat_ranges(starts, starts + sizes)], sizes_to_offsets(sizes)
        )
        location = {
            **{name: batch[name].take(rows) for name in KEY},
            "start": (starts - offsets[rows]).astype(np.int32),
        }
        yield pa.record_batch(
            {**location, "anchor": anchors.view(np.int64), "segment": content}
        )


def _shared_anchors(keyed_df: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each document's segments whose anchor is not unique. Any other segment can only repeat within itself."""
    texts_df = keyed_df.select(*KEY, "text")
    estimated_anchors = 2 * total_text_bytes(keyed_df) // (search.grams + 1)
    repeats_df = repeated_keys(
        texts_df,
        partial(_anchor_keys, search),
        estimated_anchors,
        exact=False,
        sizes=search.buckets,
    )
    return stored(repeats_df.select(*KEY, "n_repeated", "repeated"))


def _shared_segments(keyed_df: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return one row per segment whose anchor occurs more than once."""
    texts_df = keyed_df.select(*KEY, "text")
    shared_df = _shared_anchors(keyed_df, search)
    segments = stored(
        join_findings(texts_df, shared_df).mapInArrow(
            partial(_extract_segments, search), _SEGMENT_OCCURRENCE_SCHEMA
        )
    )
    delete_materialized(shared_df)
    return segments


def _split_skewed_anchors(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    """Split segments with skewed anchors into single suffixes keyed by a hash of all their bytes; keep the rest."""
    skewed_df = stored(
        segments.groupBy("anchor").count().filter(col("count") > search.segments)
    )
    is_skewed = col("count").isNotNull()
    suffix_offsets = when(
        is_skewed, sequence(lit(0), octet_length("segment") - search.length)
    )
    exploded_df = segments.join(
        broadcast_if_small(skewed_df), "anchor", "left"
    ).withColumn("skip", explode_outer(suffix_offsets))
    prefix = substring("segment", col("skip") + 1, search.length)
    return exploded_df.select(
        *KEY,
        (col("start") + coalesce("skip", lit(0))).alias("start"),
        when(is_skewed, xxhash64(prefix)).otherwise(col("anchor")).alias("anchor"),
        when(is_skewed, prefix).otherwise(col("segment")).alias("segment"),
    )


def suffix_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and the LCP length between each sorted suffix and the next."""
    width = sizes.max(initial=0) + 1
    suffixes = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    suffixes *= np.arange(width) < sizes[:, None]
    order = np.lexsort((sizes, suffixes.view(f"S{width}")[:, 0]))
    suffixes, sizes = suffixes[order], sizes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[:-1] = np.minimum(mismatches.argmax(1), np.minimum(sizes[1:], sizes[:-1]))
    return order, lcp


def maximal_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the depth, first rank and stop rank of each LCP interval that cannot be extended to the left.

    The stack holds the open intervals, each with the byte preceding all its suffixes so far, or ``DIVERSE``.
    """
    stack: list[tuple[int, int, int]] = []
    for rank, (depth, byte) in enumerate(zip(lcp, prev_bytes)):
        first = rank
        while stack and stack[-1][0] >= depth:
            open_depth, first, open_byte = stack.pop()
            byte = byte if byte == open_byte else DIVERSE
            if open_depth > depth and byte == DIVERSE:
                yield open_depth, first, rank + 1
        if depth:
            stack.append((depth, first, byte))


def _prefix_hashes(blocks: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start position. ``blocks`` is the ``uint64_windows`` of the data."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes += blocks[offset:][starts] << 8 * max(8 - length, 0)
        hashes *= GOLDEN
        hashes ^= hashes >> 32
    return hashes


def _enumerate_suffixes(
    length: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start in ``data`` and prefix hash of every suffix of at least ``length`` bytes."""
    starts = concat_ranges(offsets[:-1], offsets[1:] - length + 1)
    return (
        parent_indices(sizes_to_offsets(np.diff(offsets) - length + 1)),
        starts,
        _prefix_hashes(uint64_windows(data), starts, length),
    )


def _scan_segments(
    search: RepeatSearch, partition: pa.RecordBatch, suffix_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run :func:`_find_suffix_repeats` on the first ``suffix_counts`` suffixes of each distinct segment.

    Large partitions are split across several suffix arrays, with one result yielded per array.
    """
    data, offsets = to_byte_buffer(partition["segment"])
    blocks = uint64_windows(data)
    suffix_offsets = sizes_to_offsets(suffix_counts)

    def lookup_suffixes(suffix_idx: np.ndarray) -> tuple[np.ndarray, ...]:
        segment_idx = np.searchsorted(suffix_offsets, suffix_idx, "right") - 1
        starts = offsets[segment_idx] + suffix_idx - suffix_offsets[segment_idx]
        return segment_idx, starts, _prefix_hashes(blocks, starts, search.length)

    num_arrays = max(len(partition) // search.segments, 1)
    array_ids = np.zeros(suffix_offsets[-1], np.min_scalar_type(num_arrays))
    if num_arrays > 1:
        for first, stop in pairwise(
            [*suffix_offsets[: -1 : search.segments], suffix_offsets[-1]]
        ):
            array_ids[first:stop] = (
                lookup_suffixes(np.arange(first, stop))[2] % num_arrays
            )
    for array_id in range(num_arrays):
        yield _find_suffix_repeats(
            search.length,
            partition,
            data,
            offsets,
            *lookup_suffixes(np.flatnonzero(array_ids == array_id)),
        )


def _find_suffix_repeats(
    length: int,
    partition: pa.RecordBatch | pa.Table,
    data: np.ndarray,
    offsets: np.ndarray,
    segment: np.ndarray,
    starts: np.ndarray,
    prefix_hashes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Find the maximal repeats among the given suffixes.

    Returns each occurrence's segment index, offset in that segment and size, and the repeat's smallest document id.
    """
    prev_bytes = np.where(
        starts == offsets[segment], DIVERSE, data[starts - 1].astype(np.int16)
    )

    # If all suffixes with a given prefix have the same preceding byte, none starts a maximal repeat, so skip sorting them.
    order = np.argsort(prefix_hashes)
    prefix_runs = run_offsets(prefix_hashes[order])
    min_prev, max_prev = (
        reduce_per_run(ufunc, prev_bytes[order], prefix_runs)
        for ufunc in (np.minimum, np.maximum)
    )
    leaves = order[(min_prev != max_prev) | (min_prev == DIVERSE)]
    # Two leaves are enough to represent all copies of a segment.
    leaves = np.repeat(
        leaves, np.minimum(partition["copies"].to_numpy(), 2)[segment[leaves]]
    )

    order, lcp = suffix_array(
        data, starts[leaves], offsets[segment[leaves] + 1] - starts[leaves]
    )
    leaves = leaves[order]
    intervals = maximal_intervals(
        np.where(lcp >= length, lcp, 0).tolist(), prev_bytes[leaves].tolist()
    )
    depths, first_ranks, stop_ranks = np.array([*intervals], np.int64).reshape(-1, 3).T

    members = leaves[concat_ranges(first_ranks, stop_ranks)]
    interval_offsets = sizes_to_offsets(stop_ranks - first_ranks)
    first_ids = reduce_per_run(
        np.minimum, partition["first_id"].to_numpy()[segment[members]], interval_offsets
    )
    depths = np.repeat(depths, stop_ranks - first_ranks)
    unique_idx = np.unique(members << 32 | depths, return_index=True)[1]
    segment_idx = segment[members[unique_idx]]
    return (
        segment_idx,
        starts[members[unique_idx]] - offsets[segment_idx],
        depths[unique_idx],
        first_ids[unique_idx],
    )


def _find_partition_repeats(length: int, partition: pa.Table) -> pa.Table:
    """Return the maximal repeats in each distinct segment, each with the smallest id of any document containing it."""
    data, offsets = to_byte_buffer(partition["segment"].combine_chunks())
    segment_idx, repeat_starts, sizes, first_ids = _find_suffix_repeats(
        length, partition, data, offsets, *_enumerate_suffixes(length, data, offsets)
    )
    boundaries = run_offsets(segment_idx)
    repeats = to_struct_lists(
        boundaries,
        skip=repeat_starts.astype(np.int32),
        size=sizes.astype(np.int32),
        first_id=first_ids,
    )
    return (
        partition.select([*_SEGMENT_KEY, "first_id", "size"])
        .take(segment_idx[boundaries[:-1]])
        .append_column("repeats", repeats)
    )


def _iter_passes(
    segments: DataFrame, search: RepeatSearch
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each pass's segment locations and the repeats per distinct segment. Duplicates are aggregated first."""
    num_partitions = max(math.ceil(segments.count() / search.segments), 1)
    balanced_df = _split_skewed_anchors(segments, search)
    partition_id = pmod("anchor", lit(num_partitions))
    repeats_type = "array<struct<skip: int, size: int, first_id: bigint>>"
    schema = f"anchor bigint, digest bigint, first_id bigint, size int, repeats {repeats_type}"
    for pass_idx in range(min(search.waves, num_partitions)):
        pass_df = balanced_df.filter(partition_id % search.waves == pass_idx)
        distinct_df = pass_df.groupBy("anchor", "segment").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
        hashed_df = distinct_df.withColumns(
            {"digest": xxhash64("segment"), "size": octet_length("segment")}
        )
        locations_df = pass_df.withColumn("digest", xxhash64("segment"))
        yield locations_df, hashed_df.groupBy(partition_id).applyInArrow(
            lambda table: _find_partition_repeats(search.length, table), schema
        )


def _find_periodic_segments(search: RepeatSearch, texts: pa.Array) -> pa.Array:
    """Return, per text, the index spans of segments where a suffix has the same prefix as a nearby earlier suffix."""
    data, offsets = to_byte_buffer(texts)
    segment_offsets, starts, suffix_counts, _ = _compute_segments(search, data, offsets)
    prefix_hashes = _gram_hashes(data, search.length)[
        concat_ranges(starts, starts + suffix_counts)
    ]
    is_periodic = np.zeros(len(prefix_hashes), bool)
    for period in range(1, search.grams):
        is_periodic[period:] |= prefix_hashes[period:] == prefix_hashes[:-period]
    segment_idx = np.unique(
        np.repeat(np.arange(len(starts)), suffix_counts)[is_periodic]
    )
    rows = parent_indices(segment_offsets)[segment_idx]
    return to_span_lists(
        rows,
        segment_idx - segment_offsets[rows],
        segment_idx - segment_offsets[rows] + 1,
        len(texts),
    )


def find_repeat_starts(keyed_df: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return every candidate ``start`` of a maximal repeat in the keyed rows, with its prefix as ``beginning``.

    All occurrences of each returned prefix are included, some of them more than once.
    """
    annotated_df = keyed_df.select(
        *KEY,
        "text",
        text_udf(partial(_find_periodic_segments, search), SPANS_TYPE)("text").alias(
            "repeated"
        ),
    )
    periodic_df = annotated_df.filter("size(repeated) > 0").mapInArrow(
        partial(_extract_segments, search), _SEGMENT_OCCURRENCE_SCHEMA
    )
    passes = _iter_passes(
        stored(_shared_segments(keyed_df, search).union(periodic_df).distinct()), search
    )
    occurrences_df = reduce(
        DataFrame.union,
        (
            locations_df.join(stored(repeats_df), _SEGMENT_KEY)
            for locations_df, repeats_df in passes
        ),
    )
    return occurrences_df.select(
        *KEY, "start", "segment", explode(array_distinct("repeats.skip")).alias("skip")
    ).select(
        *KEY,
        (col("start") + col("skip")).alias("start"),
        substring("segment", col("skip") + 1, search.length).alias("beginning"),
    )


def _anchor_partition_keys(segments: pa.RecordBatch) -> np.ndarray:
    return segments["anchor"].to_numpy().astype(np.uint32)


def _document_partition_keys(places: pa.RecordBatch) -> np.ndarray:
    return (
        mix64(places["id"].to_numpy().view(np.uint64)).view(np.int64)
        ^ places["variant"].to_numpy()
    )


def _build_span_batch(
    places: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of spans, taking the document keys from the given ``rows`` of ``places``."""
    return pa.record_batch(
        {
            **{name: places[name].take(rows) for name in KEY},
            "start": starts,
            "size": sizes,
        }
    )


def _merge_document_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's spans into maximal contiguous ranges."""
    _, first_rows, doc_idx = np.unique(
        _document_partition_keys(spans), return_index=True, return_inverse=True
    )
    starts = spans["start"].to_numpy()
    doc_idx, starts, stops = merge_spans(
        doc_idx, starts, starts + spans["size"].to_numpy()
    )
    return _build_span_batch(spans, first_rows[doc_idx], starts, stops - starts)


def _group_spans_by_document(spans: pa.RecordBatch) -> pa.RecordBatch:
    merged = _merge_document_spans(spans)
    boundaries = run_offsets(_document_partition_keys(merged))
    starts = merged["start"].to_numpy()
    span_lists = to_span_lists(
        parent_indices(boundaries),
        starts,
        starts + merged["size"].to_numpy(),
        len(boundaries) - 1,
    )
    return merged.select(KEY).take(boundaries[:-1]).append_column("spans", span_lists)


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct segments with their counts and smallest document ids, and each input's index among them."""
    encoded = segments["segment"].dictionary_encode()
    inverse_idx = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    anchors = np.zeros(num_distinct, np.uint32)
    first_ids = np.full(num_distinct, NULL_ID_SENTINEL)
    anchors[inverse_idx] = _anchor_partition_keys(segments)
    np.minimum.at(first_ids, inverse_idx, segments["id"].to_numpy())
    columns = {
        "segment": encoded.dictionary,
        "size": np.diff(to_byte_buffer(encoded.dictionary)[1]),
        "anchor": anchors,
    }
    return (
        pa.record_batch(
            {**columns, "copies": np.bincount(inverse_idx), "first_id": first_ids}
        ),
        inverse_idx,
    )


def _bucket_spans(search: RepeatSearch, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return the span of each segment in a bucket that is covered by repeats from earlier documents.

    A segment is shorter than twice the minimum repeat length, so all its repeats overlap and form a single span.
    """
    distinct, inverse_idx = _deduplicate_segments(segments)
    sizes = distinct["size"].to_numpy()
    segment_first_ids = distinct["first_id"].to_numpy()
    order = np.argsort(_anchor_partition_keys(distinct))
    anchor_runs = run_offsets(_anchor_partition_keys(distinct)[order])
    # A segment with a unique anchor can only match its own copies, so checking its first suffix is enough.
    suffix_counts = np.where(
        np.repeat(np.diff(anchor_runs) == 1, np.diff(anchor_runs)),
        1,
        sizes[order] - search.length + 1,
    )

    full_match_ids = np.full(len(distinct), NULL_ID_SENTINEL)
    starts = sizes.copy()
    stops = np.zeros_like(sizes)
    for first, stop in pairwise(
        anchor_runs[run_offsets(anchor_runs[:-1] // search.segments)]
    ):
        partition_rows = order[first:stop]
        for segment_idx, repeat_starts, repeat_sizes, first_ids in _scan_segments(
            search, distinct.take(partition_rows), suffix_counts[first:stop]
        ):
            segment_idx = partition_rows[segment_idx]
            is_full_match = repeat_sizes == sizes[segment_idx]
            in_earlier_doc = first_ids < segment_first_ids[segment_idx]
            full_match_ids[segment_idx[is_full_match]] = first_ids[is_full_match]
            np.minimum.at(
                starts, segment_idx[in_earlier_doc], repeat_starts[in_earlier_doc]
            )
            np.maximum.at(
                stops,
                segment_idx[in_earlier_doc],
                (repeat_starts + repeat_sizes)[in_earlier_doc],
            )

    is_duplicate = full_match_ids[inverse_idx] < segments["id"].to_numpy()
    starts = np.where(is_duplicate, 0, starts[inverse_idx])
    stops = np.where(is_duplicate, sizes[inverse_idx], stops[inverse_idx])
    rows = np.flatnonzero(starts < stops)
    return _build_span_batch(
        segments,
        rows,
        (segments["start"].to_numpy() + starts)[rows],
        (stops - starts)[rows],
    )


def _dispatch_segments(
    segment_router: BucketRouter,
    span_router: BucketRouter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate segments map-side, yielding parcels of segments to scan and ``settled`` parcels of duplicate spans.

    Identical segments map to the same leaves of the tree, so within each coalesced batch only the earliest document's
    copies are sent to their bucket. This keeps the bucket's load low however many documents contain a passage.
    """
    for segments in coalesce_batches(batches, segment_router.sizes.entries):
        distinct, inverse_idx = _deduplicate_segments(segments)
        is_duplicate = (
            distinct["first_id"].to_numpy()[inverse_idx] < segments["id"].to_numpy()
        )
        rows = np.flatnonzero(is_duplicate)
        spans = _build_span_batch(
            segments,
            rows,
            segments["start"].to_numpy()[rows],
            distinct["size"].to_numpy()[inverse_idx[rows]],
        )
        segments = segments.set_column(
            segments.schema.get_field_index("anchor"),
            "anchor",
            _anchor_partition_keys(segments),
        )
        for parcels, settled in (
            (segment_router.parcels(segments.filter(~is_duplicate)), False),
            (span_router.parcels(_merge_document_spans(spans)), True),
        ):
            yield parcels.append_column("settled", np.full(len(parcels), settled))


def _split_into_suffixes(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split segments into single-suffix segments, each anchored by a hash of all its bytes."""
    step = search.segments
    for segments in (
        batch[first : first + step]
        for batch in batches
        for first in range(0, len(batch), step)
    ):
        data, offsets = to_byte_buffer(segments["segment"])
        rows, starts, prefix_hashes = _enumerate_suffixes(search.length, data, offsets)
        windows = sliding_window_view(data, search.length)[starts]
        content = from_byte_buffer(
            windows.ravel(), np.arange(len(rows) + 1) * search.length
        )
        start = segments["start"].to_numpy()[rows] + starts - offsets[rows]
        location = {**{name: segments[name].take(rows) for name in KEY}, "start": start}
        yield pa.record_batch({**location, "anchor": prefix_hashes, "segment": content})


def _find_duplicate_spans(keyed_df: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return, per document, the ``spans`` of repeats that also occur in a document with a smaller id.

    Buckets that exceed twice their capacity because of skewed anchors are split into single suffixes and repartitioned.
    """
    shared_df = _shared_anchors(keyed_df, search)
    parallelism = keyed_df.sparkSession.sparkContext.defaultParallelism
    num_segments = shared_df.agg(F.sum("n_repeated")).first()[0] or 0
    capacity = math.ceil(search.buckets.entries / 4)
    span_router = BucketRouter(
        _SPAN_SHUFFLE_SCHEMA,
        _document_partition_keys,
        max(math.ceil(num_segments / search.buckets.entries), parallelism),
        search.buckets,
    )

    def build_segment_router(segments: int) -> BucketRouter:
        num_buckets = max(math.ceil(segments / capacity), parallelism)
        return BucketRouter(
            _SEGMENT_SHUFFLE_SCHEMA,
            _anchor_partition_keys,
            num_buckets,
            replace(search.buckets, entries=2 * capacity),
        )

    def compute_spans(router: BucketRouter, parcels_df: DataFrame) -> DataFrame:
        pending_df, settled_df = (
            parcels_df.filter(condition).drop("settled")
            for condition in ("not settled", "settled")
        )
        return router.deliver(
            pending_df,
            lambda bucket: span_router.parcels(_bucket_spans(search, bucket)),
            PARCEL_SCHEMA,
        ).union(settled_df)

    def route_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dispatch_segments(
            segment_router, span_router, _extract_segments(search, batches)
        )

    def reroute_skewed_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _dispatch_segments(
            suffix_router,
            span_router,
            _split_into_suffixes(search, segment_router.opened(batches)),
        )

    segment_router = build_segment_router(num_segments)
    routed_dfs = [
        stored(
            join_findings(keyed_df.select(*KEY, "text"), shared_df).mapInArrow(
                route_segments, _DISPATCH_SCHEMA
            )
        )
    ]
    bucket_sizes_df = (
        routed_dfs[0]
        .filter("not settled")
        .groupBy("bucket")
        .agg(F.sum("n_rows").alias("load"))
    )
    skewed_buckets = dict(bucket_sizes_df.filter(col("load") > 2 * capacity).collect())
    is_skewed = ~col("settled") & col("bucket").isin(list(skewed_buckets))
    spans_df = compute_spans(segment_router, routed_dfs[0].filter(~is_skewed))
    if skewed_buckets:
        suffix_router = build_segment_router(
            sum(skewed_buckets.values()) * search.grams
        )
        routed_dfs.append(
            stored(
                routed_dfs[0]
                .filter(is_skewed)
                .mapInArrow(reroute_skewed_segments, _DISPATCH_SCHEMA)
            )
        )
        spans_df = spans_df.union(compute_spans(suffix_router, routed_dfs[1]))
    doc_spans_df = stored(
        span_router.deliver(
            spans_df,
            _group_spans_by_document,
            f"id bigint, variant bigint, spans {SPANS_TYPE}",
        )
    )
    delete_materialized(shared_df, *routed_dfs)
    return doc_spans_df


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    rows, starts, stops = merge_spans(*flatten_spans(spans))
    remaining_bytes = remove_byte_ranges(
        data, offsets, offsets[rows] + starts, offsets[rows] + stops
    )
    return to_struct_array(
        kept=remaining_bytes, removed=to_span_lists(rows, starts, stops, len(texts))
    )


def remove_repeated_bytes(
    docs: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Return all rows, removing any ``search.length``-byte substring found in a document with a smaller ``doc_id``.

    Matches are evaluated against the original input and never cross document boundaries. Repeats within a document,
    or between rows with the same ``doc_id``, are preserved.

    Adds ``n_bytes``, the merged ``removed`` spans (zero-based UTF-8 byte offsets) and the ``kept`` bytes. ``text`` is
    decoded from those bytes, with U+FFFD where a removal splits a character. Null and empty texts are left unchanged.
    Other columns are passed through, and duplicate rows get identical results.
    """
    keyed_df = to_compact_keyed_rows(docs)
    dedup_udf = text_udf(_remove_spans, f"kept binary, removed {SPANS_TYPE}")
    matched_text = when(col("spans").isNotNull(), col("text"))
    remaining_bytes = when(F.size("cut.removed") > 0, col("cut.kept")).otherwise(
        col("text").cast("binary")
    )
    return restore_columns(
        join_findings(
            keyed_df, _find_duplicate_spans(keyed_df, search), "left"
        ).withColumn("cut", dedup_udf(matched_text, "spans")),
        docs,
        text=make_valid_utf8(remaining_bytes.cast("string")),
        n_bytes=octet_length("text").cast("long"),
        removed=col("cut.removed"),
        kept=remaining_bytes,
    )
