"""Exact near-duplicate detection: find documents whose word shingle sets have a high Jaccard similarity.

This uses the metric-space join in :mod:`meterline.llm.voronoi`. Pivots cannot separate disjoint sets, which all lie
at distance 1 and therefore fall in every window. Three lossless steps build the top-level regions first: prune sets
with too many unique shingles, deduplicate identical sets, and partition the rest into connected components by
shared rare shingles (prefix filtering).

Shingles unique to a set are counted in two passes. The first uses a hash-based sample of the shingles, which is
enough to prune most unrelated documents. Pruned documents cannot match anything, so the second pass counts the
remaining shingles only for the distinct candidate sets.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from meterline.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    split_words,
    to_struct_array,
    text_udf,
    to_byte_buffer,
    window_hashes,
)
from meterline.llm.components import connected_components
from meterline.llm.corpus import (
    BYTES_PER_WORD,
    KEY,
    to_compact_keyed_rows,
    to_doc_id,
    shard_rows,
    restore_columns,
    shard_count,
    stored,
    join_findings,
    drop_text_copy,
)
from meterline.llm.repeated_keys import BucketConfig, repeated_keys
from meterline.llm.voronoi import RegionConfig, metric_join
from meterline.sources.scratch import delete_materialized


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words is a single shingle,
    and a text with no words has no shingles and is never linked. The other fields only tune execution.
    """

    words: int = 5
    percent: int = 80
    regions: RegionConfig = RegionConfig()
    buckets: BucketConfig = BucketConfig()

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def _shingle_sets(length: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(
        data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5, offsets
    )
    hashes = words.hashes()
    bounds = words.offsets.tolist()
    windows = window_hashes(hashes, length)

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < length:
            return window_hashes(hashes[start:stop], stop - start)
        return np.sort(windows[start : stop - length + 1])

    shingles_by_text = list(map(get_shingles, bounds, bounds[1:]))
    values = np.concatenate(shingles_by_text)
    offsets = sizes_to_offsets([len(shingles) for shingles in shingles_by_text])
    distinct_indices = run_offsets(values, parent_indices(offsets))[:-1]
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _pass_ranges(similarity: Similarity) -> tuple[range, range]:
    """Split 100 hash buckets between the passes. The first is sized to prune sets that are over one-third unique."""
    cutoff = min(round(3 * (100 - similarity.percent)), 100)
    return range(cutoff), range(cutoff, 100)


def _filter_to_pass(
    part: range, shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each set to the shingles whose hash bucket is in ``part``."""
    buckets = shingles % 100
    selected = np.flatnonzero((part.start <= buckets) & (buckets < part.stop))
    return shingles[selected], np.searchsorted(selected, offsets)


def _shingle_keys(
    length: int, part: range, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    shingles, offsets = _filter_to_pass(part, *_shingle_sets(length, batch["text"]))
    rows = parent_indices(offsets)
    return rows, np.arange(len(rows)) - offsets[rows], [shingles]


def _count_shared_shingles(
    texts: DataFrame, n_shingles: int, part: range, similarity: Similarity
) -> DataFrame:
    """Count each text's shingles in this pass that also occur in another text, as ``n_repeated``.

    ``n_shingles`` is the estimated total number of shingles in ``texts``.
    """
    key_fn = partial(_shingle_keys, similarity.words, part)
    expected_keys = n_shingles * len(part) // 100
    shared = repeated_keys(
        texts.select(*KEY, "text"),
        key_fn,
        expected_keys,
        exact=False,
        sizes=similarity.buckets,
    )
    return stored(shared.select(*KEY, "n_repeated"))


def _candidate_set_digests(
    similarity: Similarity, texts: pa.Array, shared: pa.Array
) -> pa.Array:
    """Return each text's set size and digest. The digest is null if the first pass rules out any link."""
    shingles, offsets = _shingle_sets(similarity.words, texts)
    sizes = np.diff(offsets)
    _, sample_offsets = _filter_to_pass(_pass_ranges(similarity)[0], shingles, offsets)
    n_unique = np.diff(sample_offsets) - shared.fill_null(0).to_numpy()
    candidate_sizes = sizes * (100 * (sizes - n_unique) >= similarity.percent * sizes)
    digests = [
        xxhash.xxh3_128_digest(shingles[start : start + size]) if size else None
        for start, size in zip(offsets, candidate_sizes)
    ]
    return to_struct_array(size=sizes, digest=pa.array(digests, pa.binary()))


def _shingle_lists(length: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = _shingle_sets(length, texts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))


def _find_candidate_sets(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``node``, ``size`` and ``elements`` of the sets that remain candidates after the second pass.

    ``nodes`` has the key of each set's first document in the sharded ``texts``, and the first pass's ``n_shared``.
    """
    n_shingles = nodes.agg(F.sum("size")).first()[0] or 0
    distinct_texts = join_findings(texts, nodes.select(*KEY), sharded=True)
    shared = _count_shared_shingles(
        distinct_texts, n_shingles, _pass_ranges(similarity)[1], similarity
    )
    node_counts = join_findings(nodes, shared, "left").fillna(
        0, ["n_shared", "n_repeated"]
    )
    candidates = node_counts.filter(
        100 * (col("n_shared") + col("n_repeated")) >= similarity.percent * col("size")
    )
    candidates = stored(candidates.select(*KEY, "node", "size"))
    shingles_udf = text_udf(partial(_shingle_lists, similarity.words), "array<bigint>")
    sets = join_findings(texts, candidates, sharded=True).dropDuplicates(KEY)
    sets = stored(sets.select("node", "size", shingles_udf("text").alias("elements")))
    delete_materialized(shared, candidates)
    return sets


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``node``'s prefix (its rarest shingles) as ``sign`` rows, excluding shingles unique to that set.

    With shingles globally ordered by ascending frequency, any two linked sets share a shingle in their prefixes.
    """
    postings = sets.select("node", "size", explode("elements").alias("shingle"))
    counts = stored(postings.groupBy("shingle").count().filter("count > 1"))
    rank = row_number().over(
        Window.partitionBy("node").orderBy(asc_nulls_first("count"), "shingle")
    )
    ranked = postings.join(counts, "shingle", "left").withColumn("rank", rank)
    in_prefix = 100 * (col("rank") - 1) <= (100 - percent) * col("size")
    prefixes = stored(
        ranked.filter(in_prefix & col("count").isNotNull()).selectExpr(
            "node", "shingle as sign"
        )
    )
    delete_materialized(counts)
    return prefixes


def _assign_initial_regions(prefixes: DataFrame) -> DataFrame:
    """Assign each candidate ``node`` a ``region``: its component by shared prefix shingles, which no link leaves."""
    min_nodes = stored(prefixes.groupBy("sign").agg(F.min("node").alias("first")))
    components = connected_components(
        prefixes.join(min_nodes, "sign").select("node", "first")
    )
    delete_materialized(min_nodes)
    return (
        components.select("parent", "node")
        .union(components.select("parent", "parent").distinct())
        .toDF("region", "node")
    )


class _JoinResult(NamedTuple):
    """Each document's set size and ``node``, each node's first document, and the links between nodes."""

    members: DataFrame
    firsts: DataFrame
    links: DataFrame


def _similarity_join(
    rows: DataFrame, size: int, similarity: Similarity, every_link: bool
) -> _JoinResult:
    """Run the Jaccard self-join on the ``rows`` and ``size`` returned by ``shard_rows``."""
    texts = rows.select(*KEY, "text")
    shared = _count_shared_shingles(
        texts, size // BYTES_PER_WORD, _pass_ranges(similarity)[0], similarity
    )
    digest_udf = text_udf(
        partial(_candidate_set_digests, similarity), "size bigint, digest binary"
    )
    with_digests = join_findings(texts, shared, "left", sharded=True).withColumn(
        "set", digest_udf("text", "n_repeated")
    )
    candidate_text = when(col("set.digest").isNotNull(), col("text")).alias("text")
    with_digests = stored(
        with_digests.select(*KEY, "set.*", "n_repeated", candidate_text),
        shard_count(rows.sparkSession, size),
    )

    by_digest = with_digests.filter("digest is not null").groupBy("digest", "size")
    nodes = by_digest.agg(
        F.min(struct(*KEY)).alias("first"), F.max("n_repeated").alias("n_shared")
    )
    nodes = stored(
        nodes.select(
            "first.*",
            "digest",
            "size",
            "n_shared",
            monotonically_increasing_id().alias("node"),
        )
    )
    members = with_digests.select(*KEY, "size", "digest").distinct()
    members = stored(
        members.join(nodes["digest", "node"].hint("merge"), "digest", "left")
    )
    sets = _find_candidate_sets(with_digests.select(*KEY, "text"), nodes, similarity)
    delete_materialized(shared, with_digests)

    prefixes = _build_prefixes(sets, similarity.percent)
    node_regions = _assign_initial_regions(prefixes)
    links = stored(
        metric_join(
            sets,
            node_regions,
            prefixes,
            similarity.percent,
            every_link,
            similarity.regions,
        )
    )
    delete_materialized(sets, prefixes)
    return _JoinResult(
        members.drop("digest"), nodes.select("node", struct(*KEY).alias("first")), links
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id`` and ``is_first`` to every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``is_first`` marks the first
    document of each component. A null, empty or blank text forms a singleton component.
    Other columns are passed through, and duplicate rows get identical results.
    """
    rows, size = shard_rows(drop_text_copy(to_compact_keyed_rows(docs), docs))
    members, _, links = _similarity_join(rows, size, similarity, every_link=False)
    components = connected_components(links.select("left", "right"))
    linked = members.filter("node is not null").join(components, "node", "left")
    linked = stored(
        linked.select(*KEY, "size", coalesce("parent", "node").alias("component"))
    )
    representatives = stored(
        linked.groupBy("component").agg(F.min(struct(*KEY)).alias("first"))
    )
    singletons = members.filter("node is null").select(
        *KEY, "size", struct(*KEY).alias("first")
    )
    groups = (
        linked.join(representatives.hint("merge"), "component")
        .drop("component")
        .unionByName(singletons)
    )
    return restore_columns(
        join_findings(rows, groups, sharded=True),
        docs,
        n_shingles=col("size"),
        component_id=to_doc_id("first.id"),
        is_first=struct(*KEY) == col("first"),
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is represented by its smallest ``doc_id``. The first table has ``left_id``, ``right_id`` and ``similarity``,
    the second ``doc_id`` and ``representative_id``. The pair count is quadratic in the size of a near-duplicate group,
    so :func:`near_duplicate_groups` is far cheaper if only the groups are needed. Both handle edge cases the same way.
    """
    texts, size = shard_rows(to_compact_keyed_rows(docs).select(*KEY, "text"))
    members, representatives, links = _similarity_join(
        texts, size, similarity, every_link=True
    )
    delete_materialized(texts)
    rep_ids = stored(representatives.select("node", col("first.id").alias("name")))
    for side in ("left", "right"):
        links = links.join(rep_ids.toDF(side, f"{side}_name"), side)
    endpoints = {
        "low": least("left_name", "right_name"),
        "high": greatest("left_name", "right_name"),
    }
    pairs = (
        links.distinct()
        .withColumns(endpoints)
        .select(to_doc_id("low"), to_doc_id("high"), "similarity")
    )
    assignments = (
        members.join(rep_ids, "node")
        .select("id", "name")
        .union(members.filter("node is null").select("id", "id"))
    )
    membership = assignments.select(to_doc_id("id"), to_doc_id("name"))
    return pairs.toDF("left_id", "right_id", "similarity"), membership.toDF(
        "doc_id", "representative_id"
    )
