"""Exact set similarity join under Jaccard distance, using recursive Voronoi partitioning (Jacox and Samet, 2008).

Each set in a region is compared with a few pivots and assigned to the nearest pivot's cell. By the triangle
inequality, a set can only have a match in another cell if that cell's pivot is at most twice the join distance farther
away, so only those boundary sets are replicated. Cells are partitioned recursively: across the cluster while they are
large, then within a single task.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterline.llm.arrays import sizes_to_offsets, concat_ranges
from meterline.operators.joins import broadcast_if_small
from meterline.sources.scratch import materialize

# Minimum distance between pivots. Sets farther than this from every pivot go to a shared outer cell.
_RADIUS = 0.75
_EPSILON = 1e-9
_LINKS_SCHEMA = "left bigint, right bigint, similarity double"


@dataclass(frozen=True)
class RegionConfig:
    """Partitioning limits: maximum ``pivots`` per split, and approximate maximum ``sets`` or ``elements`` per task."""

    pivots: int = 16
    sets: int = 1000
    elements: int = 1_000_000


@dataclass(frozen=True)
class _JoinConfig:
    percent: int
    every_link: bool
    regions: RegionConfig


class _Sets(NamedTuple):
    """Non-empty sets stored as a flat array with offsets, with elements encoded as integers in ``[0, universe)``."""

    elements: np.ndarray
    offsets: np.ndarray
    universe: int

    def take(self, indices: np.ndarray) -> "_Sets":
        starts = self.offsets[indices]
        stops = self.offsets[indices + 1]
        return _Sets(
            self.elements[concat_ranges(starts, stops)],
            sizes_to_offsets(stops - starts),
            self.universe,
        )

    def overlaps(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each set's intersection and union with the set at index ``pivot``."""
        in_pivot = np.zeros(self.universe, np.uint8)
        in_pivot[self.elements[self.offsets[pivot] : self.offsets[pivot + 1]]] = 1
        overlap = np.add.reduceat(
            in_pivot[self.elements], self.offsets[:-1], dtype=np.int64
        )
        sizes = np.diff(self.offsets)
        return overlap, sizes + sizes[pivot] - overlap


def _sets_from_table(table: pa.Table) -> _Sets:
    lists = table["elements"].combine_chunks()
    universe, elements = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    return _Sets(
        elements, sizes_to_offsets(lists.value_lengths().to_numpy()), len(universe)
    )


def _select_pivots(
    sets: _Sets, num_candidates: int, max_pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily select well-separated pivots from the first ``num_candidates`` sets.

    Returns the pivot indices and their intersection and union sizes with every set.
    """
    pivots = []
    pivot_overlaps = []
    eligible = np.ones(num_candidates, bool)
    while eligible.any() and len(pivots) < max_pivots:
        pivots.append(eligible.argmax())
        overlap, union = sets.overlaps(pivots[-1])
        pivot_overlaps.append((overlap, union))
        eligible &= (1 - overlap / union)[:num_candidates] > _RADIUS
    return np.array(pivots), *np.stack(pivot_overlaps, 1)


def voronoi_cells(distances: np.ndarray, max_distance: float) -> np.ndarray:
    """Return a cell-by-set membership mask from a pivot-by-set distance matrix. The last row is the outer cell.

    Any two sets within ``max_distance`` share a cell: each lies in the boundary window of the other's cell, and the
    cell with the higher index gets the replica. The outer cell has a fixed-radius boundary, so its window is half as
    wide.
    """
    distances = np.vstack([distances, np.full(distances.shape[1], _RADIUS)])
    windows = (
        np.append(np.full(len(distances) - 1, 2 * max_distance), max_distance)
        + _EPSILON
    )
    in_window = distances - distances.min(0) <= windows[:, None]
    return in_window & (np.arange(len(distances))[:, None] >= distances.argmin(0))


def _join_in_task(
    sets: _Sets, config: _JoinConfig
) -> tuple[np.ndarray, list[tuple[int, int, float]]]:
    """Self-join the sets in memory, returning connected component labels and, if ``every_link`` is set, the links."""
    labels = np.arange(len(sets.offsets) - 1)
    links = []
    pending = [labels.copy()]
    while pending:
        members = pending.pop()
        if (
            len(members) < 2
            or not config.every_link
            and (labels[members] == labels[members[0]]).all()
        ):
            continue
        # Process the smallest components first, because a region is done once it has a single component.
        members = members[
            np.argsort(np.bincount(labels[members])[labels[members]], kind="stable")
        ]
        pivots, overlap, union = _select_pivots(
            sets.take(members), len(members), config.regions.pivots
        )
        for row, pivot in enumerate(members[pivots]):
            matches = np.flatnonzero(
                (100 * overlap[row] >= config.percent * union[row]) & (members != pivot)
            )
            labels[np.isin(labels, labels[members[matches]])] = labels[pivot]
            if config.every_link:
                links += [
                    (pivot, members[other], overlap[row, other] / union[row, other])
                    for other in matches
                ]

        # The pivots have already been compared with every member. Merge the cells if they overlap too much to save work.
        cells = voronoi_cells(1 - overlap / union, 1 - config.percent / 100)
        cells[:, pivots] = False
        should_split = np.square(cells.sum(1)).sum() < (len(members) - len(pivots)) ** 2
        pending += (
            [members[cell] for cell in cells]
            if should_split
            else [members[cells.any(0)]]
        )
    return labels, links


def _link_table(
    nodes: np.ndarray,
    labels: np.ndarray,
    links: list[tuple[int, int, float]],
    config: _JoinConfig,
) -> pa.Table:
    if not config.every_link:
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, labels, nodes)
        return pa.table(
            {
                "left": min_nodes[labels],
                "right": nodes,
                "similarity": pa.nulls(len(nodes), pa.float64()),
            }
        )
    link_array = np.array(links, np.float64).reshape(-1, 3)
    endpoints = np.sort(nodes[link_array[:, :2].astype(np.int64)])
    return pa.table(
        {
            "left": endpoints[:, 0],
            "right": endpoints[:, 1],
            "similarity": link_array[:, 2],
        }
    )


def _join_groups(
    members: DataFrame, group_keys: list[str], config: _JoinConfig
) -> DataFrame:
    def find_links(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        return _link_table(
            table["node"].to_numpy(),
            *_join_in_task(_sets_from_table(table), config),
            config,
        )

    return (
        members.select(*group_keys, "node", "elements")
        .groupBy(*group_keys)
        .applyInArrow(find_links, _LINKS_SCHEMA)
    )


def _split_block(
    config: _JoinConfig, candidates: pa.Table, block: pa.Table
) -> pa.Table:
    """Return one row with the ``links`` within a block of a large region and its sets' cell assignments (``places``).

    Every block of a region receives the same candidates, so all select the same pivots. A set is marked ``attached``
    in a cell if it is known to be in the same connected component as the cell's pivot.
    """
    table = pa.concat_tables(
        [
            part.select(["node", "elements"]).sort_by("node")
            for part in (candidates, block)
        ]
    )
    nodes = table["node"].to_numpy()
    sets = _sets_from_table(table)
    labels, links = _join_in_task(sets, config)
    pivots, overlap, union = _select_pivots(
        sets, len(candidates), config.regions.pivots
    )
    cells = voronoi_cells(1 - overlap / union, 1 - config.percent / 100)
    cells[:, : len(candidates)] = cells[:, np.isin(nodes, nodes[pivots])] = False
    cell, member = np.nonzero(cells)
    attached = (np.append(labels[pivots], -1)[cell] == labels[member]) & (
        not config.every_link
    )
    assignments = pa.table({"cell": cell, "node": nodes[member], "attached": attached})

    def to_struct_list(rows: pa.Table) -> pa.Array:
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in rows.columns], rows.column_names
        )
        return pa.ListArray.from_arrays([0, len(rows)], structs)

    nested_columns = {
        "links": to_struct_list(_link_table(nodes, labels, links, config)),
        "places": to_struct_list(assignments),
    }
    return pa.table(
        {
            "region": candidates["region"][:1],
            "load": candidates["load"][:1],
            **nested_columns,
        }
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _split_large_regions(members: DataFrame, config: _JoinConfig) -> DataFrame:
    """Split regions that are too large for a single task, processing them block by block."""
    sample_hash = xxhash64("region", "node")
    buckets = members.groupBy(
        "region", "load", pmod(sample_hash, lit(config.regions.pivots))
    )
    candidates = buckets.agg(
        min_by(struct("node", "elements"), sample_hash).alias("set")
    ).select("region", "load", "set.*")
    replicated = candidates.withColumn(
        "block", explode(sequence(lit(0).cast("long"), ceil("load") - 1))
    )
    blocks = members.select(
        "region", "node", "elements", _block_id(ceil("load")).alias("block")
    )
    cogrouped = replicated.groupBy("region", "block").cogroup(
        blocks.toDF(*blocks.columns).groupBy("region", "block")
    )
    assignments_type = "array<struct<cell: bigint, node: bigint, attached: boolean>>"
    schema = f"region bigint, load double, links array<struct<{_LINKS_SCHEMA}>>, places {assignments_type}"
    return materialize(
        cogrouped.applyInArrow(
            lambda pivots, block: _split_block(config, pivots, block), schema
        )
    )


def _block_nested_loop_join(
    members: DataFrame, signatures: DataFrame, config: _JoinConfig
) -> DataFrame:
    """Run a block nested loop join on regions that are too dense to split by pivots.

    A set is only paired with blocks that share one of its signatures. Attached sets are already connected, so pairs
    of attached blocks are skipped.
    """
    num_loose_blocks = ceil("loose_load")
    num_attached_blocks = greatest(ceil(col("load") - col("loose_load")), lit(1))
    # Blocks of attached sets have negative IDs.
    block_id = when(col("attached"), -1 - _block_id(num_attached_blocks)).otherwise(
        _block_id(num_loose_blocks)
    )
    assigned = materialize(
        members.filter("loose_load > 0").select(
            "region", "node", "elements", block_id.alias("own")
        )
    )
    node_signatures = assigned.drop("elements").join(signatures, "node")
    block_signatures = materialize(
        node_signatures.select("region", "sign", col("own").alias("other")).distinct()
    )
    block_pairs = node_signatures.join(block_signatures, ["region", "sign"]).filter(
        "own >= 0 or other >= 0"
    )
    tasks = block_pairs.selectExpr(
        "region", "node", "least(own, other) as low", "greatest(own, other) as high"
    ).distinct()
    return _join_groups(
        tasks.join(assigned, ["region", "node"]), ["region", "low", "high"], config
    )


def metric_join(
    sets: DataFrame,
    assignments: DataFrame,
    signatures: DataFrame,
    percent: int,
    every_link: bool,
    regions: RegionConfig,
) -> DataFrame:
    """Find pairs of sets in the same region whose Jaccard similarity is at least ``percent`` / 100.

    ``sets`` has columns ``node``, ``size`` and non-empty ``elements``; ``assignments`` has ``region`` and ``node``;
    ``signatures`` has ``node`` and ``sign``, and any two matching sets must share a signature.

    Returns links as ``left``, ``right`` and ``similarity``, possibly with duplicates. Unless ``every_link`` is set,
    sets that are already connected are not compared, so the cost of a cluster of near-duplicates is linear in its
    size. In that case a row only indicates that two sets are in the same connected component.
    """
    config = _JoinConfig(percent, every_link, regions)
    links = []
    weight = greatest(
        lit(1 / regions.sets), least(col("size") / regions.elements, lit(0.5))
    )
    assignments = assignments.withColumns(
        {"attached": lit(False), "parent_load": lit(float("inf"))}
    )
    while True:
        members = assignments.join(sets, "node")
        load_aggs = [
            F.sum(weight).alias("load"),
            F.sum(weight * (~col("attached")).cast("int")).alias("loose_load"),
        ]
        large_regions = materialize(
            members.groupBy("region", "parent_load").agg(*load_aggs).filter("load > 1")
        )
        members = members.join(
            broadcast_if_small(large_regions), ["region", "parent_load"], "left"
        )
        links.append(_join_groups(members.filter("load is null"), ["region"], config))

        is_splittable = col("load") < 0.75 * col("parent_load")
        num_splittable, num_dense = large_regions.select(
            count_if(is_splittable), count_if(~is_splittable)
        ).first()
        if num_dense:
            links.append(
                _block_nested_loop_join(
                    members.filter(~is_splittable), signatures, config
                )
            )
        if not num_splittable:
            return reduce(DataFrame.union, links).filter("left != right")
        split = _split_large_regions(members.filter(is_splittable), config)
        links.append(split.select(inline("links")))
        cells = split.select(
            "region", col("load").alias("parent_load"), inline("places")
        )
        assignments = cells.withColumn("region", xxhash64("region", "cell")).drop(
            "cell"
        )
