"""Deduplicate blocks of lines, such as menus and footers, using content-defined chunking.

A rolling hash over the line hashes determines the chunk boundaries. Boundaries depend only on nearby lines, so a
block is split the same way at any position, and its interior chunks are identical in every document that contains it.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterline.llm.corpus import (
    KEY,
    map_adjacent_boundaries,
    array_indices,
    to_keyed_rows,
    let,
    restore_columns,
    stored,
    join_findings,
)
from meterline.sources.scratch import delete_materialized


@dataclass(frozen=True)
class Chunking:
    """A chunk ends at a line whose rolling hash over ``window`` lines is the strict minimum within ``radius`` lines.

    Chunks therefore have more than ``radius`` lines, and ``2 * radius + 1`` on average.
    """

    window: int = 2
    radius: int = 1

    def rolling_hashes(self, lines: Column) -> Column:
        """Return the cyclic polynomial hash (buzhash) of the window of line hashes ending at each line."""

        def rotate_left(value: Column, bits: int) -> Column:
            return coalesce(
                shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits)),
                lit(0),
            )

        def hash_window(hashes: Column, end_index: Column) -> Column:
            terms = [
                rotate_left(get(hashes, end_index - lag), lag)
                for lag in range(self.window)
            ]
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        line_hashes = transform(lines, lambda line: xxhash64(line))
        return let(
            line_hashes,
            lambda hashes: transform(hashes, lambda _, i: hash_window(hashes, i)),
        )

    def cuts(self, lines: Column) -> Column:
        """Return the chunk boundaries: each chunk's starting line offset, followed by the total line count."""
        n_lines = size(lines)
        neighbor_offsets = [
            offset for offset in range(-self.radius, self.radius + 1) if offset
        ]

        def is_boundary(hashes: Column, pos: Column) -> Column:
            is_interior = (pos > self.radius) & (pos < n_lines - self.radius)
            local_min_checks = [
                get(hashes, pos - 1) < get(hashes, pos - 1 + offset)
                for offset in neighbor_offsets
            ]
            return (
                (pos == 0)
                | (pos == n_lines)
                | reduce(operator.and_, local_min_checks, is_interior)
            )

        positions = sequence(lit(0), n_lines)
        return let(
            self.rolling_hashes(lines),
            lambda hashes: F.filter(positions, lambda pos: is_boundary(hashes, pos)),
        )

    def chunks(self, text: Column) -> Column:
        """Split a text into structs of ``start`` and ``stop`` (zero-based line offsets) and the ``chunk`` text."""
        return let(
            _split_lines(text),
            lambda lines: map_adjacent_boundaries(
                self.cuts(lines), lambda *bounds: _chunk_struct(lines, *bounds)
            ),
        )


def _split_lines(text: Column) -> Column:
    return split(text, "\n", -1)


def _chunk_struct(lines: Column, start: Column, stop: Column) -> Column:
    text = array_join(F.slice(lines, start + 1, stop - start), "\n")
    return struct(start.alias("start"), stop.alias("stop"), text.alias("chunk"))


def _spans_by_document(chunks: DataFrame) -> DataFrame:
    return stored(
        chunks.groupBy(*KEY).agg(collect_set(struct("start", "stop")).alias("spans"))
    )


def _find_candidate_chunks(rows: DataFrame, chunking: Chunking) -> DataFrame:
    """Return, per document, the spans of chunks that have at least two non-blank lines and a duplicate hash."""
    chunks = rows.select(*KEY, inline(chunking.chunks(col("text"))))
    is_multiline = btrim("chunk", lit(" \t\n\x0b\f\r")).contains("\n")
    hashed = stored(chunks.filter(is_multiline).withColumn("chunk", xxhash64("chunk")))
    duplicate_hashes = stored(
        hashed.groupBy("chunk").count().filter("count > 1").select("chunk")
    )
    candidates = _spans_by_document(hashed.join(duplicate_hashes, "chunk", "left_semi"))
    delete_materialized(hashed, duplicate_hashes)
    return candidates


def _find_duplicate_chunks(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return, per document, the spans of candidate chunks that are byte-identical to an earlier chunk."""
    chunk_array = let(
        _split_lines(col("text")),
        lambda lines: transform(
            "spans", lambda span: _chunk_struct(lines, span.start, span.stop)
        ),
    )
    chunks = stored(join_findings(rows, candidates).select(*KEY, inline(chunk_array)))
    position = struct(*KEY, "start")
    first_occurrences = stored(
        chunks.groupBy("chunk").agg(F.min(position).alias("first"))
    )
    duplicates = _spans_by_document(
        chunks.join(first_occurrences, "chunk").filter(position != col("first"))
    )
    delete_materialized(candidates, chunks, first_occurrences)
    return duplicates


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text``, and add ``n_lines`` and ``n_lines_removed``.

    The first occurrence of a chunk, ordered by ``doc_id`` and then line, is kept, as is any chunk with fewer than two
    non-blank lines. Hashes only identify candidates; removal requires a byte-for-byte match. A null or empty text
    has no lines and is unchanged. Other columns are passed through, and duplicate rows get identical results.
    """
    rows = to_keyed_rows(docs)
    with_spans = join_findings(
        rows,
        _find_duplicate_chunks(rows, _find_candidate_chunks(rows, chunking)),
        "left",
    )
    removed_indices = flatten(
        transform("spans", lambda span: sequence(span.start, span.stop - 1))
    )

    def rebuild_text(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(array_indices(lines), removed_indices), lambda i: lines[i]
            ),
            "\n",
        )

    text = col("text")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return restore_columns(
        with_spans,
        docs,
        text=when(col("spans").isNull(), text).otherwise(
            let(_split_lines(text), rebuild_text)
        ),
        n_lines=when(text == "", 0).otherwise(n_newlines + 1),
        n_lines_removed=coalesce(array_size(removed_indices), lit(0)),
    )
