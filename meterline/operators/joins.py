"""Join a large table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from meterline.functions.names import quoted
from meterline.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    return (
        8 + coalesce(octet_length(value), lit(0))
        if isinstance(data_type, StringType | BinaryType)
        else lit(8)
    )


def _estimate_memory_bytes(df: DataFrame) -> int:
    column_sizes = (
        _estimate_value_bytes(df[quoted(field.name)], field.dataType)
        for field in df.schema
    )
    return df.agg(F.sum(sum(column_sizes, lit(8)))).first()[0] or 0


def broadcast_if_small(
    stored: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if a materialized table fits in ``max_bytes``, otherwise a sort-merge join hint.

    The table must not contain arrays. Size is estimated from the rows because file size is a poor proxy for memory
    usage. In the sort-merge join, adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(stored)
        if _estimate_memory_bytes(stored) <= max_bytes
        else stored.hint("merge")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``df`` to ``lookup``, materializing ``lookup`` first so it can be broadcast if small, avoiding a shuffle."""
    return df.join(broadcast_if_small(materialize(lookup), max_bytes), list(on), how)
