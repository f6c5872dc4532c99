"""Vectorized scoring of shallow trees over bin and category indexes.

Spark ML traverses every tree for one feature vector at a time. Here each row is encoded as a few small integer
codes, and each split is a single vectorized comparison on a column of codes.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer, StringIndexerModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The root is node 1 and the children of node n are 2n and 2n + 1. Up to this depth, node IDs fit in one byte.
MAX_DEPTH = 7

_DEBUG_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= |in \{)([^)}]+)|Predict: (\S+)"
)


class FeatureEncoding(NamedTuple):
    """The encoded columns, their cardinalities, and the mapping from feature vector slots to those columns.

    Each slot is ``(column index, category code)`` for a one-hot feature, or ``(column index, None)`` for a binned one.
    """

    columns: list[str]
    widths: list[int]
    slots: list[tuple[int, int | None]]

    @property
    def dtype(self) -> np.dtype:
        """The smallest integer type that holds every code."""
        return np.min_scalar_type(max(self.widths))


class SplitNode(NamedTuple):
    """A tree split that tests ``value <= code`` for an ``ordered`` column and ``value == code`` otherwise."""

    node: int
    column: int
    code: int
    ordered: bool
    passing_go_left: bool


class Tree(NamedTuple):
    """A tree's split nodes, parents first, and each leaf's contribution to the prediction, indexed by node ID."""

    forks: list[SplitNode]
    values: np.ndarray


def get_feature_encoding(
    bucketizer: Bucketizer, indexers: Sequence[StringIndexerModel]
) -> FeatureEncoding:
    """Return the encoding produced by these stages. An indexer's last code is for unknown values and has no slot."""
    bin_counts = [len(splits) - 1 for splits in bucketizer.getSplitsArray()]
    vocab_sizes = [len(stage.labelsArray[0]) for stage in indexers]
    one_hot_slots = [
        (column, code)
        for column, size in enumerate(vocab_sizes, len(bin_counts))
        for code in range(size)
    ]
    return FeatureEncoding(
        [*bucketizer.getOutputCols(), *(stage.getOutputCol() for stage in indexers)],
        [*bin_counts, *(size + 1 for size in vocab_sizes)],
        [*((column, None) for column in range(len(bin_counts))), *one_hot_slots],
    )


def create_empty_tree() -> Tree:
    """Create a tree with no splits and all values set to zero."""
    return Tree([], np.zeros(2 ** (MAX_DEPTH + 1)))


def find_leaf_nodes(
    codes: Sequence[np.ndarray], splits: Sequence[SplitNode]
) -> np.ndarray:
    """Return the leaf node ID for each row. ``codes`` holds one array per column."""
    node_ids = np.ones(len(codes[0]), np.uint8)
    for node, column, code, ordered, left_on_match in splits:
        matches = codes[column] <= code if ordered else codes[column] == code
        goes_right = ~matches if left_on_match else matches
        node_ids += (node_ids == node).view(np.uint8) * (
            goes_right.view(np.uint8) + node
        )
    return node_ids


def sum_tree_predictions(
    codes: Sequence[np.ndarray], trees: Sequence[Tree]
) -> np.ndarray:
    """Sum the predictions of ``trees`` for each row."""
    total = np.zeros(len(codes[0]))
    for splits, values in trees:
        total += values.take(find_leaf_nodes(codes, splits))
    return total


def bins_are_ordered(booster: GBTRegressionModel, encoding: FeatureEncoding) -> bool:
    """Return whether ``booster`` uses only threshold splits, never categorical splits, on binned features."""
    categorical_slots = set(
        re.findall(r"If \(feature (\d+) in ", booster.toDebugString)
    )
    return all(encoding.slots[int(slot)][1] is not None for slot in categorical_slots)


def _parse_trees(
    booster: GBTRegressionModel, encoding: FeatureEncoding
) -> Iterator[Tree]:
    # The debug string lists each tree depth-first at full precision, and reading it does not trigger a Spark job.
    parsed_nodes = iter(_DEBUG_NODE_PATTERN.findall(booster.toDebugString))
    for weight in booster.treeWeights:
        tree, stack = create_empty_tree(), [1]
        while stack:
            node, (slot, split_value, leaf_value) = stack.pop(), next(parsed_nodes)
            if leaf_value:
                tree.values[node] = weight * float(leaf_value)
                continue
            column, category_code = encoding.slots[int(slot)]
            if category_code is None:
                tree.forks.append(
                    SplitNode(node, column, int(float(split_value)), True, True)
                )
            else:
                tree.forks.append(
                    SplitNode(
                        node, column, category_code, False, float(split_value) == 1
                    )
                )
            stack += [2 * node + 1, 2 * node]
        yield tree


def build_prediction_column(
    booster: GBTRegressionModel, encoding: FeatureEncoding
) -> Column:
    """Build the prediction column for ``booster`` from the encoded columns. Results do not depend on batching."""
    trees = list(_parse_trees(booster, encoding))
    dtype = encoding.dtype

    @arrow_udf("double")
    def estimate(*columns: pa.Array) -> pa.Array:
        if any(column.null_count for column in columns):
            raise ValueError("a row with a null number cannot be scored")
        return pa.array(
            sum_tree_predictions(
                [column.to_numpy().astype(dtype) for column in columns], trees
            )
        )

    return estimate(*encoding.columns)
