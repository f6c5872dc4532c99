"""Correlations between columns, and measures of their association with trip duration."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    grouping,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from meterline.functions.numeric import apply_with_scale, is_finite, safe_exponent
from meterline.operators.ordering import global_row_number
from meterline.operators.quantiles import quantiles_from_counts
from meterline.operators.reshape import (
    fill_missing_slots,
    melt,
    with_slot_names,
    slot_name,
)
from meterline.schemas import DIMENSIONS, DURATION, MEASURES

# Scores are rounded to this many decimals before ranking, so that summation order cannot break a tie.
_RANK_DECIMALS = 12


def _correlations_from_moments(moments: DataFrame) -> DataFrame:
    """Merge partial moments into one ``correlation`` per ``slot``; null where Spark's ``corr`` would raise.

    Each input row has the count ``n``, the sum of centred products ``joint``, and for the sides ``_a`` and ``_b`` the
    minimum ``low``, maximum ``high``, ``mean`` and sum of centred squares ``spread``. Means and sums are computed on
    values divided by that side's ``2 ** exponent``, which prevents overflow for all finite inputs.
    """
    slot_window = Window.partitionBy("slot")
    n = col("n")
    for side in "ab":
        factor = F.pow(
            2.0, col(f"exponent_{side}") - F.max(f"exponent_{side}").over(slot_window)
        )
        mean = col(f"mean_{side}") * col(f"factor_{side}")
        shift = mean - F.sum(n * mean).over(slot_window) / F.sum(n).over(slot_window)
        moments = moments.withColumn(f"factor_{side}", factor).withColumn(
            f"shift_{side}", shift
        )

    def merge_moment(name: str, left: str, right: str) -> Column:
        return expr(
            f"sum({name} * factor_{left} * factor_{right} + n * shift_{left} * shift_{right})"
        )

    scale = sqrt(merge_moment("spread_a", "a", "a")) * sqrt(
        merge_moment("spread_b", "b", "b")
    )
    ratio = try_divide(merge_moment("joint", "a", "b"), scale)
    is_defined = (
        expr("min(low_a) < max(high_a) and min(low_b) < max(high_b)")
        & is_finite(scale)
        & is_finite(ratio)
    )
    correlation = when(is_defined, greatest(lit(-1.0), least(lit(1.0), ratio)))
    return moments.groupBy("slot").agg(correlation.alias("correlation"))


def _compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments per input partition and unordered column pair, for :func:`_correlations_from_moments`.

    One matrix product per Arrow batch is several times faster than a SQL aggregate for each pair.
    """
    num_cols = len(columns)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        mean = np.zeros(num_cols)
        comoments = np.zeros((num_cols, num_cols))
        low = np.full(num_cols, np.inf)
        high = np.full(num_cols, -np.inf)
        exponent = np.zeros(num_cols, np.int32)
        with np.errstate(invalid="ignore", over="ignore"):
            for batch in filter(len, batches):
                values = np.array([column.to_numpy() for column in batch.columns])
                low, high = np.minimum(low, values.min(axis=1)), np.maximum(
                    high, values.max(axis=1)
                )
                prev_exponent, exponent = (
                    exponent,
                    np.frexp(
                        np.maximum(-low, high) + np.finfo(float).smallest_subnormal
                    )[1],
                )
                exponent_delta = prev_exponent - exponent
                mean, comoments = np.ldexp(mean, exponent_delta), np.ldexp(
                    comoments, exponent_delta[:, None] + exponent_delta
                )
                values = np.ldexp(values, -exponent[:, None])

                batch_mean = values.mean(axis=1)
                centred, mean_delta = values - batch_mean[:, None], batch_mean - mean
                batch_weight = len(batch) / (row_count + len(batch))
                comoments += centred @ centred.T + np.outer(
                    mean_delta * row_count * batch_weight, mean_delta
                )
                mean += mean_delta * batch_weight
                row_count += len(batch)
        if row_count:
            a, b = np.triu_indices(num_cols)
            result = {
                "slot": a * num_cols + b,
                "n": np.full(len(a), row_count),
                "joint": comoments[a, b],
            }
            for name, column_stats in zip(
                stat_names,
                (mean, comoments.diagonal(), low, high, exponent.astype(float)),
            ):
                result |= {f"{name}_a": column_stats[a], f"{name}_b": column_stats[b]}
            yield pa.RecordBatch.from_pydict(result)

    stat_names = ("mean", "spread", "low", "high", "exponent")
    stats_ddl = ", ".join(
        f"{name}_{side} double" for name in stat_names for side in "ab"
    )
    numeric_df = df.select(*(col(name).cast("double") for name in columns)).dropna()
    return numeric_df.mapInArrow(
        compute_partition_moments, f"slot long, n long, joint double, {stats_ddl}"
    )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] = (*MEASURES, DURATION)
) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of ``columns``, excluding rows missing any of them.

    The correlation is null if either column is constant or contains an infinite value.
    """
    upper_triangle = _correlations_from_moments(_compute_pairwise_moments(df, columns))
    num_cols = len(columns)
    names = lit(list(columns))
    a = expr(f"int(slot div {num_cols})")
    b = expr(f"int(slot % {num_cols})")
    symmetric = upper_triangle.select(
        explode(array_distinct(array(a * num_cols + b, b * num_cols + a))).alias(
            "slot"
        ),
        when(a == b, rint("correlation"))
        .otherwise(col("correlation"))
        .alias("correlation"),
    )
    return fill_missing_slots(symmetric, num_cols**2).select(
        names[a].alias("col_a"), names[b].alias("col_b"), "correlation"
    )


def rank_by_target_correlation(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    label: str = DURATION,
    top: int = 6,
) -> DataFrame:
    """Rank columns by absolute correlation with ``label``, marking the first ``top`` as ``selected``."""
    sides = {"a": col("value"), "b": col(label).cast("double")}
    pairs = melt(df, columns, keep=[label]).dropna()
    aggregates = [
        count("*").alias("n"),
        (covar_pop("scaled_a", "scaled_b") * count("*")).alias("joint"),
    ]
    for side, value in sides.items():
        pairs = pairs.withColumn(f"exponent_{side}", safe_exponent(value))
        pairs = pairs.withColumn(
            f"scaled_{side}", value / apply_with_scale(col(f"exponent_{side}"), lit)
        )
        sum_squares = var_pop(f"scaled_{side}") * count("*")
        stats = {
            "mean": avg(f"scaled_{side}"),
            "spread": sum_squares,
            "low": F.min(value),
            "high": F.max(value),
        }
        aggregates += [stat.alias(f"{name}_{side}") for name, stat in stats.items()]
    # There are at most nine rows of moments for each column.
    summary = _correlations_from_moments(
        pairs.groupBy("slot", "exponent_a", "exponent_b").agg(*aggregates).coalesce(1)
    )
    abs_correlation = F.round(F.abs("correlation"), _RANK_DECIMALS)
    return (
        with_slot_names(summary, columns, "column_name")
        .withColumn(
            "strength_rank",
            global_row_number(abs_correlation.desc_nulls_last(), "column_name"),
        )
        .withColumn(
            "selected", (col("strength_rank") <= top) & col("correlation").isNotNull()
        )
    )


def aggregate_by_category(
    df: DataFrame,
    dimensions: Sequence[str],
    *aggregates: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each dimension separately in a single scan, using grouping sets.

    ``slot`` is the dimension's index and ``category`` is its value, cast to string only after grouping.
    """
    slot = coalesce(
        *(when(grouping(name) == 0, index) for index, name in enumerate(dimensions))
    )
    grouping_sets = [[name, *also_by] for name in dimensions]
    grouped = df.groupingSets(grouping_sets, *dimensions, *also_by).agg(
        slot.alias("slot"), *aggregates
    )
    category = coalesce(*(col(name).cast("string") for name in dimensions))
    return grouped.withColumn("category", category).drop(*dimensions)


def median_by_category(
    df: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    value_col: str = DURATION,
    few_values: bool = False,
) -> DataFrame:
    """Compute the count and exact median of ``value_col`` for each category of each dimension.

    For ``few_values`` see :func:`~meterline.operators.quantiles.quantiles_from_counts`.
    """
    counts = aggregate_by_category(
        df, dimensions, count(value_col).alias("frequency"), also_by=[value_col]
    )
    median_col = f"median_{value_col}"
    trip_count = F.sum("frequency").alias("trips")
    medians = quantiles_from_counts(
        counts,
        ["slot", "category"],
        value_col,
        {median_col: 0.5},
        trip_count,
        few_values=few_values,
    )
    return medians.select(
        slot_name(dimensions).alias("dimension"), "category", "trips", median_col
    )


def compute_category_effects(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS, value_col: str = DURATION
) -> DataFrame:
    """Rank dimensions by the proportion of variance in ``value_col`` that their categories explain (eta squared)."""
    group_stats = aggregate_by_category(
        df,
        dimensions,
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        var_pop(value_col).alias("variance"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    ss_between = expr(
        "if(count(*) = 1, 0, greatest(0, sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)))"
    )
    eta_squared = when(
        F.min("low") < F.max("high"),
        try_divide(ss_between, ss_between + expr("sum(n * variance)")),
    )
    summary = group_stats.groupBy("slot").agg(
        count("*").alias("categories"), eta_squared.alias("explained_share")
    )
    rank = global_row_number(
        F.round("explained_share", _RANK_DECIMALS).desc_nulls_last(), "dimension"
    )
    return with_slot_names(
        summary, dimensions, "dimension", zero=["categories"]
    ).withColumn("effect_rank", rank)
