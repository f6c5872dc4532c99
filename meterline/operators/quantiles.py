"""Exact quantiles from value counts.

Uses the nearest-rank method: the ``p`` quantile of ``n`` values is the observed value at ascending rank ``ceil(p * n)``.
Values are pre-aggregated before the shuffle, so the cost after the scan scales with cardinality, not row count.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, struct, when

from meterline.operators.joins import broadcast_if_small
from meterline.operators.ordering import running_total, windowed_total
from meterline.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Log-scale bin resolution: a bin's width is roughly the magnitude of its values divided by this number.
_BANDS_PER_FOLD = 128


def count_values(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the ``frequency`` of each value per group. Nulls have frequency 0, so they do not affect quantiles."""
    return df.groupBy(*by, value_col).agg(
        count(value_col).alias("frequency"), *extra_aggs
    )


def quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    few_values: bool = False,
) -> DataFrame:
    """Compute ``extra_aggs`` followed by the named ``quantiles`` for each group in a :func:`count_values` result.

    Set ``few_values`` only if each group's cardinality is known to be bounded, such as the 7,200 durations allowed
    in silver. A plain window is then sufficient. Otherwise each group is distributed across multiple tasks.
    """
    cumulative_df = (windowed_total if few_values else running_total)(
        counts, col("frequency"), [value_col], by
    )
    return cumulative_df.groupBy(*by).agg(
        *extra_aggs, *_build_quantile_aggregates(value_col, quantiles)
    )


def quantiles_by_bands(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute per-group sums of ``totals`` followed by ``quantiles`` of ``value_col``, which must be finite or null.

    Intended for high-cardinality columns, where counting values would shuffle every row. The first scan counts rows
    in narrow log-scale bins (bands). The second ranks only the rows in bins that contain a target rank.
    """
    bin_index = floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_FOLD)
    binned_df = df.withColumn(
        "_cell", struct(struct(*by).alias("group"), bin_index.alias("band"))
    )
    sum_aggs = [F.sum(expr).alias(name) for name, expr in totals.items()]
    bin_counts_df = binned_df.groupBy("_cell").agg(
        count(value_col).alias("frequency"), *sum_aggs
    )
    bin_totals_df = materialize(
        windowed_total(bin_counts_df, col("frequency"), ["_cell.band"], ["_cell.group"])
    )

    offsets_df = bin_totals_df.withColumn(
        "_below", col("running_total") - col("frequency")
    )
    contains_quantile = (
        _reaches_quantile(p) & (~_reaches_quantile(p, "_below") | (col("_below") == 0))
        for p in quantiles.values()
    )
    target_bins_df = offsets_df.filter(reduce(or_, contains_quantile)).select(
        "_cell", "_below", col("group_total").alias("_all")
    )
    value_counts_df = count_values(
        binned_df.join(broadcast_if_small(target_bins_df), "_cell"),
        target_bins_df.columns,
        value_col,
    )
    cumulative_df = running_total(
        value_counts_df, col("frequency"), [value_col], ["_cell"]
    )
    cumulative_df = cumulative_df.selectExpr(
        "_cell",
        value_col,
        "running_total + _below as running_total",
        "_all as group_total",
    )

    combined_df = cumulative_df.unionByName(
        bin_totals_df.select("_cell", *totals), allowMissingColumns=True
    ).select("_cell.group.*", "*")
    return combined_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in totals),
        *_build_quantile_aggregates(value_col, quantiles),
    )


def _build_quantile_aggregates(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    return [
        F.min(when(_reaches_quantile(p), col(value_col))).alias(name)
        for name, p in quantiles.items()
    ]


def _reaches_quantile(probability: float, count_col: str = "running_total") -> Column:
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, unlike {probability}")
    # Use integer arithmetic: in floating point 0.07 * 100 exceeds 7, which would select the 8th of 100 values.
    fraction = Fraction(probability).limit_denominator(100_000)
    return F.expr(
        f"{count_col} * {fraction.denominator} >= group_total * {fraction.numerator}"
    )
