"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from meterline.operators.joins import broadcast_if_small
from meterline.sources.scratch import delete_materialized, materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "inline(array((node, 1 as up), (parent as node, 0 as up)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter("parents > 0 and edges > 1").count() == 0


def _star_step(edges: DataFrame, large_star: bool) -> DataFrame:
    """Link each node's larger neighbours (large-star), or it and its smaller ones, to its neighbourhood minimum."""
    min_neighbours = materialize(
        edges.groupBy(col("node").alias("centre")).agg(F.min("parent").alias("least"))
    )
    join_condition = col("parent" if large_star else "node") == col("centre")
    joined = edges.join(broadcast_if_small(min_neighbours), join_condition, "left")
    if large_star:
        new_edges = joined.select("node", coalesce("least", "parent"))
    else:
        new_edges = joined.select(explode(array("node", "parent")), "least")
    result = materialize(
        new_edges.toDF("node", "parent").filter("node != parent").distinct()
    )
    delete_materialized(min_neighbours, edges)
    return result


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``pairs`` to ``parent``, the minimum node of its component.

    The minimum nodes themselves are omitted. The number of iterations is logarithmic in the component size.
    """
    endpoint_cols = pairs.columns
    directed_edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(directed_edges.filter("node != parent").distinct())
    large_star = False
    while not _is_star_forest(edges):
        edges = _star_step(edges, large_star)
        large_star = not large_star
    return edges
