"""Enumerate the maximal repeats in a corpus, each at its full length and with all its occurrences.

The suffix arrays in :mod:`meterline.llm.suffix_dedup` identify candidate start positions, but cover only a segment of
each suffix. This module traverses the longest common prefix (LCP) interval tree from there, one layer at a time.
Suffixes in a group share their first ``depth`` bytes. Their next ``width`` bytes are sorted and scanned with a stack.
Suffixes that still match form a group in the next layer, unless they are all preceded by the same byte.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    conv,
    count,
    inline,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from meterline.llm.arrays import (
    sizes_to_offsets,
    reduce_per_run,
    concat_ranges,
    to_byte_buffer,
)
from meterline.llm.corpus import (
    KEY,
    to_compact_keyed_rows,
    to_doc_id,
    stored,
    join_findings,
)
from meterline.llm.suffix_dedup import (
    DIVERSE,
    RepeatSearch,
    maximal_intervals,
    find_repeat_starts,
    suffix_array,
)
from meterline.sources.scratch import delete_materialized

_DIGEST_BYTES = 16
_INITIAL_WIDTH = 512
_GROWTH_FACTOR = 8


def _path_digest(path_col: str) -> Column:
    """Return the digest that identifies a group's common prefix."""
    return unhex(md5(path_col))


def _join_document_bytes(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the document's bytes to each position as ``data``. Positions are grouped so each text is transferred once."""
    grouped = positions.groupBy(*KEY).agg(
        collect_list(struct(*positions.drop(*KEY).columns)).alias("places")
    )
    texts = rows.select(*KEY, col("text").cast("binary").alias("data"))
    return join_findings(texts, grouped).select(*KEY, "data", inline("places"))


def _read_ahead(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each suffix's preceding byte (``before``), group plus next bytes (``path``) and path digest (``branch``)."""
    start = col("start")
    prev_byte = conv(F.hex(substring("data", start, 1)), 16, 10).cast("int")
    before = when(start > 0, prev_byte).otherwise(DIVERSE).alias("before")
    path = concat(
        "group", substring("data", start + col("depth") + 1, col("width"))
    ).alias("path")
    suffixes = _join_document_bytes(rows, positions).select(
        *positions.columns, before, path
    )
    return suffixes.distinct().withColumn("branch", _path_digest("path"))


def _find_partition_repeats(part: pa.Table) -> pa.Table:
    """Find the maximal repeats ending on each distinct path, with their added length ``gained`` and first document."""
    data, offsets = to_byte_buffer(part["path"].combine_chunks())
    leaves = np.repeat(np.arange(len(part)), part["leaves"].to_numpy())
    order, lcp = suffix_array(data, offsets[leaves], np.diff(offsets)[leaves])
    leaves = leaves[order]
    group_lcp = np.where(lcp >= _DIGEST_BYTES, lcp, 0)
    intervals = maximal_intervals(
        group_lcp.tolist(), part["before"].to_numpy()[leaves].tolist()
    )
    depths, starts, stops = np.array([*intervals], np.int64).reshape(-1, 3).T

    members = leaves[concat_ranges(starts, stops)]
    gained = np.repeat(depths - _DIGEST_BYTES, stops - starts)
    first_ids = reduce_per_run(
        np.minimum,
        part["first_id"].to_numpy()[members],
        sizes_to_offsets(stops - starts),
    )
    unique = np.unique(members << 32 | gained, return_index=True)[1]
    return pa.table(
        {
            "branch": part["branch"].take(members[unique]),
            "gained": gained[unique],
            "first_id": first_ids[unique],
        }
    )


def _process_layer(
    rows: DataFrame, positions: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of repeats that end in this layer, and the suffix positions for the next layer.

    Identical paths are aggregated first. A group whose distinct paths exceed ``max_bytes`` is deferred to the next
    layer with a smaller read width.
    """
    width = col("width")
    suffixes = stored(_read_ahead(rows, positions))
    before = (
        when(F.min("before") == F.max("before"), F.min("before"))
        .otherwise(DIVERSE)
        .alias("before")
    )
    by_path = suffixes.groupBy("group", "width", "path", "branch")
    branches = stored(
        by_path.agg(before, F.min("id").alias("first_id"), count("*").alias("copies"))
    )
    group_sizes = stored(
        branches.groupBy("group", "width").agg(F.sum(width).alias("bytes"))
    )
    oversized = (
        group_sizes.filter((width > 1) & (col("bytes") > max_bytes))
        .select("group")
        .hint("merge")
    )
    num_partitions = max(
        math.ceil((group_sizes.agg(F.sum("bytes")).first()[0] or 0) / max_bytes), 1
    )

    within_limit = branches.join(oversized, "group", "left_anti")
    is_repeated = col("copies") > 1
    is_full_width = octet_length("path") == _DIGEST_BYTES + width
    # Identical suffixes that end here cannot be extended, so two leaves are enough to represent them.
    leaves = within_limit.withColumn(
        "leaves", when(is_repeated & ~is_full_width, 2).otherwise(1)
    )
    partitioned = leaves.groupBy("width", pmod(xxhash64("group"), lit(num_partitions)))
    repeats = partitioned.applyInArrow(
        _find_partition_repeats, "branch binary, gained bigint, first_id bigint"
    )
    size = (col("depth") + col("gained")).cast("int").alias("size")
    completed = stored(
        suffixes.join(repeats.hint("merge"), "branch").select(
            *KEY, "start", size, "first_id"
        )
    )

    extendable = within_limit.filter(
        is_repeated & is_full_width & (col("before") == DIVERSE)
    ).hint("merge")
    updates = {
        "group": col("branch"),
        "depth": col("depth") + width,
        "width": least(width * _GROWTH_FACTOR, lit(max_bytes)),
    }
    extended = (
        suffixes.join(extendable, "branch", "left_semi")
        .withColumns(updates)
        .select(*positions.columns)
    )
    deferred = positions.join(oversized, "group", "left_semi").withColumn(
        "width", ceil(width / _GROWTH_FACTOR).cast("int")
    )
    next_positions = stored(extended.unionByName(deferred))
    delete_materialized(positions, suffixes, branches, group_sizes)
    return completed, next_positions


def maximal_repeats(
    docs: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``search.length`` bytes.

    A repeat is maximal if extending it by a byte on either side would lose an occurrence. Repeats never cross document
    boundaries. The output columns are ``repeat`` (the bytes), ``size`` (their length), ``doc_id``, ``start`` (a
    zero-based UTF-8 byte offset) and ``first_doc_id``. Duplicate rows count once, null or short texts contain no
    repeats, and other columns are ignored.

    Occurrences may overlap, so their number is quadratic in the length of a periodic run. If only the cleaned texts
    are needed, use :func:`meterline.llm.suffix_dedup.remove_repeated_bytes`, which does not enumerate occurrences.
    """
    rows, layers = to_compact_keyed_rows(docs), []
    starts = (
        find_repeat_starts(rows, search)
        .select(*KEY, "start", _path_digest("beginning").alias("group"))
        .distinct()
    )
    positions = stored(
        starts.withColumns({"depth": lit(search.length), "width": lit(_INITIAL_WIDTH)})
    )
    while not (layers and positions.isEmpty()):
        completed, positions = _process_layer(
            rows, positions, search.segments * _INITIAL_WIDTH
        )
        layers.append(completed)
    occurrences = _join_document_bytes(rows, reduce(DataFrame.union, layers))
    repeats = occurrences.withColumn(
        "data", substring("data", col("start") + 1, col("size"))
    ).distinct()
    result = repeats.select("data", "size", to_doc_id(), "start", to_doc_id("first_id"))
    return result.toDF("repeat", "size", "doc_id", "start", "first_doc_id")
