"""Histogram-based gradient boosting with squared error, for large cell tables cached as blocks of feature codes.

At each level of each tree, Spark ML updates a histogram for every slot of every cell's feature vector, even though
nearly all slots are one-hot zeros. Here each level is one Spark job whose tasks aggregate their blocks by node and
code, and only those histograms are collected. The result is a standard ``GBTRegressionModel`` with the same trees
Spark ML would fit, except that every bin edge is evaluated, not just those in a sample, and ties go to the first split.
"""

import json
import math
import operator
import sys
import time
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType

from meterline.ml.trees import (
    FeatureEncoding,
    SplitNode,
    Tree,
    create_empty_tree,
    find_leaf_nodes,
    sum_tree_predictions,
)
from meterline.schemas import DOUBLE, INT, LONG, STRING, build_schema
from meterline.session import create_small_dataframe
from meterline.sources import files
from meterline.sources.scratch import new_scratch_path, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_CELLS = 2**16

# Maximum entries per node in a joint histogram of several columns, so that it fits in the CPU cache.
_MAX_JOINT_CODES = 1024

# Checkpoint the residuals after this many trees. In between, each job subtracts the newer trees' predictions on the fly.
_TREES_PER_CHECKPOINT = 5

# Relative tolerance for comparing sums, since floating-point results depend on summation order.
_EPSILON = 1e-11

_SAVED_SPLIT_SCHEMA = build_schema(
    featureIndex=INT, leftCategoriesOrThreshold=ArrayType(DOUBLE), numCategories=INT
)
_SAVED_NODE_SCHEMA = build_schema(
    build_schema(
        id=INT,
        prediction=DOUBLE,
        impurity=DOUBLE,
        impurityStats=ArrayType(DOUBLE),
        rawCount=LONG,
    ),
    build_schema(gain=DOUBLE, leftChild=INT, rightChild=INT, split=_SAVED_SPLIT_SCHEMA),
)

# A batch of cells as (feature codes in columnar layout, weights, residuals).
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def _build_blocks(
    cells: DataFrame, encoding: FeatureEncoding, weight_col: str, label: str
) -> RDD:
    columns, dtype = encoding.columns, encoding.dtype

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        for block in (
            pa.Table.from_batches(batches).combine_chunks().to_batches(_BLOCK_CELLS)
        ):
            *codes, weights, labels = (
                column.to_numpy(zero_copy_only=False) for column in block.columns
            )
            if not all(np.isfinite(values).all() for values in (*codes, labels)):
                raise ValueError(
                    "a model cannot be fitted on null numbers or on labels that are not finite"
                )
            arrays = np.array(codes, dtype), weights.astype(float), labels
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["codes", "weights", "labels"]
            )

    def unpack(row: Row) -> _Block:
        codes = np.frombuffer(row.codes, dtype).reshape(len(columns), -1)
        return codes, np.frombuffer(row.weights), np.frombuffer(row.labels)

    numeric_df = cells.select(*columns, weight_col, cells[label].cast(DOUBLE))
    return numeric_df.mapInArrow(
        pack, "codes binary, weights binary, labels binary"
    ).rdd.map(unpack)


def _stored(blocks: RDD) -> RDD:
    """Eagerly cache the blocks for reuse across many short jobs, and checkpoint them to survive executor loss."""
    blocks.cache().checkpoint()
    blocks.count()
    return blocks


def _update_residuals(trees: Sequence[Tree], block: _Block) -> _Block:
    codes, weights, residuals = block
    return codes, weights, residuals - sum_tree_predictions(codes, trees)


def _group_columns(widths: Sequence[int]) -> list[list[int]]:
    groups: list[list[int]] = []
    for column, width in enumerate(widths):
        if (
            groups
            and width * math.prod(widths[i] for i in groups[-1]) <= _MAX_JOINT_CODES
        ):
            groups[-1].append(column)
        else:
            groups.append([column])
    return groups


def _level_histograms(
    widths: Sequence[int],
    forks: Sequence[SplitNode],
    level: int,
    scale: float,
    block: _Block,
) -> np.ndarray:
    """Sum the weight, weighted target, weighted squared target and cell count by code for each node at ``level``.

    The target is ``scale`` times the residual. The codes of all columns are concatenated along the last axis.
    """
    codes, weights, residuals = block
    targets, num_nodes = scale * residuals, 2**level
    terms = weights, weights * targets, weights * targets * targets, None
    # Index 0 collects the cells that reached a leaf above this level.
    node_indices = (
        np.maximum(find_leaf_nodes(codes, forks), num_nodes - 1) - (num_nodes - 1)
    ).astype(np.int32)
    histograms = []
    for group in _group_columns(widths):
        keys, shape = node_indices, (
            num_nodes + 1,
            *(widths[column] for column in group),
        )
        for column in group:
            keys = keys * widths[column] + codes[column]
        keys = keys.astype(np.intp)
        joint = np.array(
            [
                np.bincount(keys, term, math.prod(shape)).reshape(shape)[1:]
                for term in terms
            ]
        )
        axes = range(2, joint.ndim)
        histograms += [
            joint.sum(tuple(other for other in axes if other != axis)) for axis in axes
        ]
    return np.concatenate(histograms, axis=2)


def _find_best_split(
    node: int, histogram: np.ndarray, encoding: FeatureEncoding
) -> tuple[SplitNode, float, np.ndarray, np.ndarray] | None:
    """Return a node's best split, its gain and its left and right child stats, or None if no split reduces variance."""
    by_column = np.split(histogram, np.cumsum(encoding.widths)[:-1], axis=1)
    candidates, passing = [], []
    for column, category_code in encoding.slots:
        if category_code is None:
            candidates += [
                (column, code, True) for code in range(encoding.widths[column])
            ]
            passing.append(by_column[column].cumsum(axis=1))
        else:
            candidates.append((column, category_code, False))
            passing.append(by_column[column][:, category_code, None])
    totals = by_column[0].sum(axis=1)
    passing = np.hstack(passing)
    failing = totals[:, None] - passing
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = np.where(
            (passing[3] > 0) & (failing[3] > 0),
            passing[1] / passing[0] - failing[1] / failing[0],
            0,
        )
    gains = passing[0] * failing[0] * (mean_diffs / totals[0]) ** 2
    if gains.max() <= _EPSILON**2 * totals[2] / totals[0]:
        return None
    best = np.argmax(gains >= gains.max() * (1 - _EPSILON))
    column, code, ordered = candidates[best]
    # For a one-hot feature, Spark ML sends the value with the lower mean to the left child.
    split = SplitNode(
        node, column, code, ordered, ordered or bool(mean_diffs[best] < 0)
    )
    left, right = (passing, failing) if split.passing_go_left else (failing, passing)
    return split, gains[best], left[:, best], right[:, best]


def _serialize_split(
    split: SplitNode, encoding: FeatureEncoding, cells_by_code: np.ndarray
) -> tuple:
    if not split.ordered:
        return (
            encoding.slots.index((split.column, split.code)),
            [float(split.passing_go_left)],
            2,
        )
    # Place the threshold halfway to the next non-empty bin.
    empty_bins = np.flatnonzero(
        cells_by_code[sum(encoding.widths[: split.column]) + split.code + 1 :]
    )[0]
    return split.column, [split.code + (empty_bins + 1) / 2], -1


def _serialize_nodes(
    node_stats: dict[int, np.ndarray],
    splits: dict[int, tuple],
    node: int = 1,
    start_id: int = 0,
) -> list[tuple]:
    """Serialize the subtree at ``node`` in Spark ML's saved format, assigning preorder IDs from ``start_id``."""
    weight, total, sum_squares, num_cells = node_stats[node]
    fields = (
        start_id,
        total / weight,
        (sum_squares - total * total / weight) / weight,
        [weight, total, sum_squares],
        int(num_cells),
    )
    if node not in splits:
        return [(*fields, -1.0, -1, -1, (-1, [], -1))]
    gain, split = splits[node]
    left = _serialize_nodes(node_stats, splits, 2 * node, start_id + 1)
    right = _serialize_nodes(node_stats, splits, 2 * node + 1, start_id + 1 + len(left))
    return [
        (*fields, gain, start_id + 1, start_id + 1 + len(left), split),
        *left,
        *right,
    ]


def _grow_tree(
    blocks: RDD, encoding: FeatureEncoding, depth: int, scale: float, tree_weight: float
) -> tuple[Tree, list[tuple]]:
    """Fit a tree to ``scale`` times the residuals.

    Returns the tree, with its values multiplied by ``tree_weight``, and its serialized nodes.
    """
    tree = create_empty_tree()
    node_stats = {}
    splits = {}
    for level in range(depth):
        if not (
            nodes := [node for node in node_stats if node >= 2**level] if level else [1]
        ):
            break
        histograms = blocks.map(
            partial(_level_histograms, encoding.widths, tree.forks, level, scale)
        ).reduce(operator.add)
        if level == 0:
            node_stats[1], cells_by_code = (
                histograms[:, 0, : encoding.widths[0]].sum(axis=1),
                histograms[3, 0],
            )
        for node in nodes:
            if best := _find_best_split(node, histograms[:, node - 2**level], encoding):
                split, gain, node_stats[2 * node], node_stats[2 * node + 1] = best
                tree.forks.append(split)
                splits[node] = gain, _serialize_split(split, encoding, cells_by_code)
    for node, (node_weight, total, *_) in node_stats.items():
        tree.values[node] = tree_weight * (total / node_weight)
    return tree, _serialize_nodes(node_stats, splits)


def _to_spark_model(
    spark: SparkSession,
    booster: GBTRegressor,
    trees: Sequence[list[tuple]],
    weights: Sequence[float],
    slots: int,
) -> GBTRegressionModel:
    """Write the trees in Spark ML's saved model format and load them back.

    Loading is the only public API for building a model from existing trees.
    """

    def build_metadata(
        class_name: str, uid: str, params: dict[str, object], **extra: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            dict(
                header,
                timestamp=int(time.time() * 1000),
                paramMap=params,
                defaultParamMap={},
                **extra,
            )
        )

    params = {param.name: value for param, value in booster.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel",
        booster.uid,
        params,
        numFeatures=slots,
        numTrees=len(trees),
    )
    trees_metadata = [
        (
            tree_id,
            build_metadata(
                "DecisionTreeRegressionModel", f"{booster.uid}_{tree_id}", {}
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    outputs = [
        ("metadata", "text", [(model_metadata,)], build_schema(value=STRING)),
        (
            "treesMetadata",
            "parquet",
            trees_metadata,
            build_schema(treeID=INT, metadata=STRING, weights=DOUBLE),
        ),
        (
            "data",
            "parquet",
            nodes,
            build_schema(treeID=INT, nodeData=_SAVED_NODE_SCHEMA),
        ),
    ]
    with scratch_scope(spark):
        path = new_scratch_path(spark, "trees")
        for name, file_format, rows, schema in outputs:
            create_small_dataframe(spark, rows, schema).coalesce(1).write.save(
                files.join(path, name), file_format
            )
        return GBTRegressionModel.load(path)


def boost(
    booster: GBTRegressor, cells: DataFrame, encoding: FeatureEncoding
) -> GBTRegressionModel:
    """Fit on the encoded ``cells`` using the label and weight columns, tree count, depth and step size of ``booster``."""
    weights = [1.0, *[booster.getStepSize()] * (booster.getMaxIter() - 1)]
    blocks = _stored(
        _build_blocks(cells, encoding, booster.getWeightCol(), booster.getLabelCol())
    )
    pending_trees, serialized_trees = [], []
    try:
        for weight in weights:
            if len(pending_trees) == _TREES_PER_CHECKPOINT:
                old_blocks, blocks, pending_trees = (
                    blocks,
                    _stored(blocks.map(partial(_update_residuals, pending_trees))),
                    [],
                )
                old_blocks.unpersist()
            # The first tree fits the label; later trees fit the negative gradient of the squared error.
            scale = 2.0 if serialized_trees else 1.0
            tree, nodes = _grow_tree(
                blocks.map(partial(_update_residuals, pending_trees)),
                encoding,
                booster.getMaxDepth(),
                scale,
                weight,
            )
            pending_trees = [*pending_trees, tree]
            serialized_trees.append(nodes)
    finally:
        blocks.unpersist()
    return _to_spark_model(
        cells.sparkSession, booster, serialized_trees, weights, len(encoding.slots)
    )
