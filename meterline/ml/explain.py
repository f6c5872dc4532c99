"""Tree inspection and per-prediction feature attribution (SHAP values) for boosted models.

Contributions are exact Shapley values using the value function of Lundberg, Erion and Lee (2018): an excluded feature
follows both branches of a split, weighted by their training proportions. The one-hot slots of a categorical column
count as one feature. A leaf's contribution depends only on which conditions along its path a row satisfies, so it is
computed once per pattern in a batch and then looked up for each row.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, when

from meterline.sources import files
from meterline.sources.parquet import read_parquet
from meterline.sources.scratch import new_scratch_path


class _PathStep(NamedTuple):
    """A split condition on the path to a leaf, and the fraction of training rows at that split that satisfy it."""

    slot: int
    threshold: float
    at_most: bool
    share: float


_Path = tuple[_PathStep, ...]


def tree_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per node of a ``fit_boosted`` model, with its split, gain, value and training trip count."""
    path = new_scratch_path(spark, "trees")
    model.stages[-1].save(path)
    return read_parquet(spark, files.join(path, "data")).selectExpr(
        "treeID as tree",
        "nodeData.id as node",
        "nodeData.prediction as value",
        "nodeData.impurityStats[0] as trips",
        "nodeData.gain",
        "nodeData.leftChild as left",
        "nodeData.rightChild as right",
        "nodeData.split.featureIndex as slot",
        "nodeData.split.leftCategoriesOrThreshold as cut",
        "nodeData.split.numCategories > 0 as on_indicator",
    )


def slot_features(model: PipelineModel) -> list[str]:
    """Return the source feature name for each slot of the model's feature vector."""
    bucketizer, *other_stages = model.stages
    indexers = [
        stage for stage in other_stages if isinstance(stage, StringIndexerModel)
    ]
    return [
        *bucketizer.getInputCols(),
        *(stage.getInputCol() for stage in indexers for _ in stage.labelsArray[0]),
    ]


def _iter_leaves(
    nodes: dict[int, Row], node_id: int = 0, path: _Path = ()
) -> Iterator[tuple[float, _Path]]:
    node = nodes[node_id]
    if node.left < 0:
        yield node.value, path
        return
    threshold, low_goes_left = (
        (0.5, node.cut == [0.0]) if node.on_indicator else (node.cut[0], True)
    )
    for child, at_most in ((node.left, low_goes_left), (node.right, not low_goes_left)):
        step = _PathStep(node.slot, threshold, at_most, nodes[child].trips / node.trips)
        yield from _iter_leaves(nodes, child, (*path, step))


def _weighted_leaves(
    spark: SparkSession, model: PipelineModel
) -> list[tuple[float, _Path]]:
    """Return each leaf's value in minutes, scaled by its tree weight, and its path from the root."""
    weights = model.stages[-1].treeWeights
    trees: list[dict[int, Row]] = [{} for _ in weights]
    for node in tree_nodes(spark, model).collect():
        trees[node.tree][node.node] = node
    return [
        (weight * value, path)
        for weight, nodes in zip(weights, trees)
        for value, path in _iter_leaves(nodes)
    ]


def _feature_contributions(
    vector: Column, leaves: list[tuple[float, _Path]], slot_to_feature: list[int]
) -> Column:
    """Return an array of per-feature contributions. ``slot_to_feature`` maps slots of ``vector`` to feature indices."""
    paths = [(value, [tuple(step) for step in path]) for value, path in leaves]
    conditions = {step[:3] for _, path in paths for step in path}
    num_features = max(slot_to_feature) + 1
    points, weights = np.polynomial.legendre.leggauss((num_features + 1) // 2)

    def compute_leaf_shap(path: list[tuple], patterns: np.ndarray) -> np.ndarray:
        """Return per-feature Shapley values for a leaf with value 1, for each bitmask of satisfied conditions."""
        included = np.ones((len(patterns), num_features))
        excluded = np.ones(num_features)
        for bit, (slot, _, _, fraction) in enumerate(path):
            included[:, slot_to_feature[slot]] *= patterns >> bit & 1
            excluded[slot_to_feature[slot]] *= fraction
        # A Shapley value is the expected marginal contribution when each other feature is included with probability
        # t, uniform on (0, 1). That is a polynomial in t, which Gauss-Legendre quadrature integrates exactly.
        marginal = included - excluded
        path_probs = excluded + marginal * (points[:, None, None] + 1) / 2
        return marginal * np.einsum(
            "p,prf->rf",
            weights / 2,
            path_probs.prod(axis=2, keepdims=True) / path_probs,
        )

    @arrow_udf("array<double>")
    def sum_contributions(vectors: pa.Array) -> pa.Array:
        values = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(slot_to_feature)).T
        )
        satisfied = {
            (slot, threshold, at_most): ((values[slot] <= threshold) == at_most).astype(
                np.int32
            )
            for slot, threshold, at_most in conditions
        }
        total = np.zeros((len(vectors), num_features))
        for value, path in paths:
            pattern = sum(
                (satisfied[step[:3]] << bit for bit, step in enumerate(path)),
                np.zeros(len(vectors), np.int32),
            )
            # For short paths, enumerating every possible pattern is cheaper than deduplicating the observed ones.
            is_short_path = 2 ** len(path) <= len(vectors) // 16
            patterns, indices = (
                (np.arange(2 ** len(path)), pattern)
                if is_short_path
                else np.unique(pattern, return_inverse=True)
            )
            total += (value * compute_leaf_shap(path, patterns)).take(indices, axis=0)
        return pa.FixedSizeListArray.from_arrays(total.ravel(), num_features).cast(
            pa.list_(pa.float64())
        )

    return sum_contributions(vector_to_array(vector))


def explain(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``, ``base_value`` and a ``<feature>_contribution`` in minutes for each feature.

    The base value is the mean prediction over the training trips. Adding the contributions to it gives the prediction.
    """
    slots = slot_features(model)
    features = list(dict.fromkeys(slots))
    leaves = _weighted_leaves(df.sparkSession, model)
    base_value = sum(
        value * math.prod(step.share for step in path) for value, path in leaves
    )
    contributions = _feature_contributions(
        col("features"), leaves, [features.index(name) for name in slots]
    )

    explained = model.transform(df).withColumn("_parts", contributions)
    contribution_cols = [
        col("_parts")[index].alias(f"{name}_contribution")
        for index, name in enumerate(features)
    ]
    return explained.select(
        *df.columns,
        "prediction",
        lit(base_value).alias("base_value"),
        *contribution_cols,
    )


def describe_trees(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each tree's weight, leaf count, root split feature and range of weighted leaf values in minutes."""
    weight = lit(list(model.stages[-1].treeWeights))[col("tree")]
    is_leaf = col("left") < 0
    root_feature = when(
        (col("node") == 0) & ~is_leaf, lit(slot_features(model))[col("slot")]
    )
    return (
        tree_nodes(spark, model)
        .groupBy((col("tree") + 1).alias("tree_no"), weight.alias("weight"))
        .agg(
            count_if(is_leaf).alias("leaves"),
            F.max(root_feature).alias("first_split"),
            F.min(when(is_leaf, weight * col("value"))).alias("min_minutes"),
            F.max(when(is_leaf, weight * col("value"))).alias("max_minutes"),
        )
    )
