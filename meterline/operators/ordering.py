"""Sorting, previews, ranks and running totals."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from meterline.schemas import LONG, build_schema
from meterline.session import create_small_dataframe
from meterline.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def sort_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys`` in ascending order, nulls first."""
    return df.orderBy(*keys)


def preview(
    df: DataFrame, num_rows: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows with a ``row_no``, ascending by ``order_by`` and then the other columns.

    Nulls sort last. Each task emits only its own top rows, which avoids a full sort.
    """
    leading_keys = [name.lower() for name in order_by]
    sort_keys = [
        asc_nulls_last(name)
        for name in (
            *leading_keys,
            *(c for c in df.columns if c.lower() not in leading_keys),
        )
    ]
    return (
        df.orderBy(*sort_keys)
        .limit(num_rows)
        .select(global_row_number(*sort_keys).alias("row_no"), "*")
    )


def global_row_number(*order_by: Column | str) -> Column:
    """Return a 1-based row number over an unpartitioned window. Use only on small tables, e.g. one row per feature."""
    return row_number().over(Window.orderBy(*order_by))


def windowed_total(
    df: DataFrame, weight: Column, order_by: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Add ``running_total``, the sum of ``weight`` up to and including each row, and ``group_total``.

    Each group is processed by a single task, so its size must be bounded; otherwise use :func:`running_total`.
    """
    window = Window.partitionBy(*by).orderBy(*order_by)
    frame_ends = {
        "running_total": Window.currentRow,
        "group_total": Window.unboundedFollowing,
    }
    frames = {
        name: window.rowsBetween(Window.unboundedPreceding, end)
        for name, end in frame_ends.items()
    }
    return df.withColumns(
        {name: F.sum(weight).over(frame) for name, frame in frames.items()}
    )


def running_total(
    df: DataFrame, weight: Column, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the :func:`windowed_total` columns for groups of any size. ``order_by`` should be unique within a group.

    Rows are range-partitioned and summed within each partition, then offset by the group's total in earlier
    partitions. Range boundaries are sampled, so the partitioned data is materialized before it is read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    keyed_df = partitioned_df.withColumn("_piece", struct(*by, "_range"))
    local_totals_df = windowed_total(keyed_df, weight, order_by, ["_piece"])
    if len(partitioned_df.inputFiles()) <= 1:
        return local_totals_df.drop("_piece", "_range")

    subtotals_df = keyed_df.groupBy("_piece").agg(F.sum(weight).alias("subtotal"))
    cumulative_df = windowed_total(
        subtotals_df,
        col("subtotal"),
        ["_piece._range"],
        [col("_piece")[name] for name in by],
    )
    offsets_df = cumulative_df.selectExpr(
        "_piece", "running_total - subtotal as _before", "group_total"
    )
    total = (col("_before") + col("running_total")).alias("running_total")
    return (
        local_totals_df.drop("group_total")
        .join(offsets_df, "_piece")
        .select(*df.columns, total, "group_total")
    )


def with_sparse_row_numbers(
    df: DataFrame, order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Add row numbers ordered by ``order_by``, consecutive within each range partition but with gaps between them.

    Range boundaries are sampled, so materialize the result before :func:`compact_row_numbers` reads it twice.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned_df.withColumn(id_col, monotonically_increasing_id())


def compact_row_numbers(
    df: DataFrame, id_col: str, after: Column | int = 0
) -> DataFrame:
    """Renumber the materialized output of :func:`with_sparse_row_numbers` consecutively from ``after + 1``.

    The rows are not shuffled; only one count per partition is collected and broadcast.
    """
    keyed_df = df.withColumn("_range", shiftright(id_col, _ROW_BITS))
    row_counts = dict(sorted(keyed_df.groupBy("_range").count().collect()))
    gaps = [
        (partition_id, (partition_id << _ROW_BITS) - offset)
        for partition_id, offset in zip(
            row_counts, accumulate(row_counts.values(), initial=0)
        )
    ]
    joined_df = keyed_df.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, gaps, build_schema(_range=LONG, _gap=LONG)
            )
        ),
        "_range",
    )
    return joined_df.withColumn(id_col, col(id_col) - col("_gap") + 1 + after).drop(
        "_range", "_gap"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by`` and starting at ``after + 1``, using a single shuffle."""
    return compact_row_numbers(
        materialize(with_sparse_row_numbers(df, order_by, id_col)), id_col, after
    )
