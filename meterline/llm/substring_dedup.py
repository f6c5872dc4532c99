"""Word-level substring deduplication by iteratively doubling the length of repeated windows.

A window can repeat only if all shorter windows inside it do, so the full text is scanned only at a short length. Each
subsequent level doubles the window length and checks only the previous level's candidates, until none remain.
The texts are shuffled once into materialized shards, and each level's results are joined to those shards.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    transform,
)

from meterline.llm.arrays import (
    SPANS_TYPE,
    flatten_spans,
    merge_spans,
    concat_ranges,
    to_span_lists,
    split_words,
    to_struct_array,
    text_udf,
    to_byte_buffer,
    window_hashes,
    remove_byte_ranges,
)
from meterline.llm.corpus import (
    BYTES_PER_WORD,
    KEY,
    ROW_BYTES,
    to_compact_keyed_rows,
    shard_rows,
    restore_columns,
    shard_count,
    stored,
    total_text_bytes,
    join_findings,
    drop_text_copy,
)
from meterline.llm.repeated_keys import BucketConfig, repeated_keys
from meterline.sources.scratch import delete_materialized

# Shorter windows repeat by chance too often to prune any candidates.
_MIN_LEVEL_LENGTH = 4


def _window_keys(
    length: int, exact: bool, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the row index, word position and hash key of each candidate window in a batch.

    An exact key has 128 bits: the hash of the window and the hash of its first half.
    """
    words = split_words(*to_byte_buffer(batch["text"]))
    rows, starts, stops = flatten_spans(batch["candidates"])
    stops = np.clip(np.diff(words.offsets)[rows] - length + 1, starts, stops)
    rows, positions = np.repeat(rows, stops - starts), concat_ranges(starts, stops)
    half_length = (length + 1) // 2
    half_hashes = window_hashes(words.hashes(), half_length)
    key_parts = [
        window_hashes(half_hashes, length, half_length),
        *([half_hashes] if exact else []),
    ]
    return (
        rows,
        positions,
        [hashes[words.offsets[rows] + positions] for hashes in key_parts],
    )


def _anchor_keys(
    length: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a batch's anchors (minimizers): windows with the minimum hash in some window of twice their ``length``.

    Identical windows have identical anchors, so anchors prune the next level's windows without false negatives.
    """
    rows, positions, (hashes,) = _window_keys(length, False, batch)
    num_windows = max(len(hashes) - length, 0)
    shifts = [slice(shift, shift + num_windows) for shift in range(length + 1)]
    min_hashes = reduce(np.minimum, (hashes[shift] for shift in shifts))
    is_anchor = np.zeros(len(hashes), bool)
    for shift in shifts:
        is_anchor[shift] |= hashes[shift] == min_hashes
    anchor_idx = np.flatnonzero(is_anchor)
    return rows[anchor_idx], positions[anchor_idx], [hashes[anchor_idx]]


def _candidates_from_anchors(runs_col: str, length: int, window: int) -> Column:
    """Return start ranges for windows of twice ``length`` along repeated anchor runs that can fit a full ``window``."""
    widened = transform(
        runs_col,
        lambda run: run.withField("start", greatest(run.start - length, lit(0))),
    )
    return F.filter(widened, lambda run: run.stop - run.start > window - 2 * length)


def _next_level_candidates(runs_col: str, length: int) -> Column:
    """Return start ranges for windows of twice ``length`` in which every window of ``length`` repeats."""
    shortened = transform(
        runs_col, lambda run: run.withField("stop", run.stop - length)
    )
    return F.filter(shortened, lambda run: run.stop > run.start)


def _iter_levels(
    sharded_df: DataFrame,
    size: int,
    window: int,
    longest: int | None,
    buckets: BucketConfig,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and the ``repeated_keys`` result for documents with repeats of that length.

    ``sharded_df`` and ``size`` are the outputs of ``shard_rows``.
    """
    length = window
    while length % 2 == 0 and length // 2 >= _MIN_LEVEL_LENGTH:
        length //= 2
    full_span = array(struct(lit(0), octet_length("text"))).cast(SPANS_TYPE)
    active_df = sharded_df.select(*KEY, "text", full_span.alias("candidates"))
    num_windows = size // BYTES_PER_WORD
    min_length = length
    while length <= window or num_windows:
        exact = length >= window
        if length == min_length and not exact:
            # About 2 in every length + 2 windows are anchors, with at most length windows between adjacent anchors.
            key_fn = partial(_anchor_keys, length)
            num_anchors = 2 * num_windows // (length + 2)
            repeats_df = stored(
                repeated_keys(
                    active_df, key_fn, num_anchors, exact, buckets, gap=length
                )
            )
            starts = _candidates_from_anchors("repeated", length, window)
        else:
            repeats_df = stored(
                repeated_keys(
                    active_df,
                    partial(_window_keys, length, exact),
                    num_windows,
                    exact,
                    buckets,
                )
            )
            starts = _next_level_candidates("repeated", length)
        yield length, repeats_df
        if exact and longest is not None and 2 * length > longest:
            break
        candidates_df = repeats_df.select(*KEY, starts.alias("candidates")).filter(
            "size(candidates) > 0"
        )
        num_windows = (
            candidates_df.select(inline("candidates"))
            .selectExpr("sum(stop - start)")
            .first()[0]
            or 0
        )
        num_shards = shard_count(sharded_df.sparkSession, size)
        previous_df = active_df
        active_df = stored(
            join_findings(active_df.drop("candidates"), candidates_df, sharded=True),
            num_shards,
        )
        delete_materialized(previous_df)
        length = 2 * length
        size = total_text_bytes(active_df, ROW_BYTES)
    delete_materialized(active_df)


def _remove_duplicate_windows(
    window: int, texts: pa.Array, later: pa.Array
) -> pa.Array:
    """Remove the words covered by the duplicate windows in ``later``, along with their trailing whitespace."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(data, offsets)
    rows, starts, stops = flatten_spans(later)
    rows, starts, stops = merge_spans(rows, starts, stops + window - 1)
    boundaries = np.append(words.starts, len(data))
    word_offsets = words.offsets[rows]
    deduped = remove_byte_ranges(
        data,
        offsets,
        boundaries[word_offsets + starts],
        np.minimum(boundaries[word_offsets + stops], offsets[rows + 1]),
    )
    removed = to_span_lists(rows, starts, stops, len(texts))
    return to_struct_array(
        text=deduped.view(pa.string()), n_words=np.diff(words.offsets), removed=removed
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    longest: int | None = None,
    buckets: BucketConfig = BucketConfig(),
) -> DataFrame:
    """Return all rows, removing from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller ``doc_id`` or starts earlier in the same document.
    Matches are evaluated against the original input, and words are split on ASCII whitespace.

    Adds ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word offsets) and ``longest_repeat``: the largest
    of ``window``, ``2 * window``, ``4 * window``, ... at which a passage of the document also occurs elsewhere, or 0.
    This distinguishes copied articles from boilerplate. Set ``longest`` to stop the doubling early.

    Null and empty texts have no words and are left unchanged, as are texts shorter than the window. Other columns
    are passed through, and duplicate rows get identical results.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    sharded_df, size = shard_rows(drop_text_copy(to_compact_keyed_rows(docs), docs))
    levels = dict(_iter_levels(sharded_df, size, window, longest, buckets))
    level_dfs = [
        df.select(*KEY, lit(length).alias("level"))
        for length, df in levels.items()
        if length >= window
    ]
    max_level_df = (
        reduce(DataFrame.union, level_dfs)
        .groupBy(*KEY)
        .agg(F.max("level").alias("level"))
    )
    findings_df = stored(levels[window].select(*KEY, "later").join(max_level_df, KEY))
    delete_materialized(*levels.values())

    dedup_udf = text_udf(
        partial(_remove_duplicate_windows, window),
        f"text string, n_words bigint, removed {SPANS_TYPE}",
    )
    return restore_columns(
        join_findings(sharded_df, findings_df, "left", sharded=True).withColumn(
            "cut", dedup_udf("text", "later")
        ),
        docs,
        text=col("cut.text"),
        n_words=col("cut.n_words"),
        n_removed=aggregate(
            "cut.removed",
            lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        removed=col("cut.removed"),
        longest_repeat=coalesce("level", lit(0)),
    )
