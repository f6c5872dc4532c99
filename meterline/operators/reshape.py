"""Helpers for unpivoting many columns so they can be aggregated in one scan.

Columns become ``(slot, value)`` rows, where the slot is the column's index in a list. One narrow aggregation by
slot stays within whole-stage codegen, whereas one aggregate per column would be too wide for it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import NumericType

from meterline.functions.names import quoted


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``slot`` and ``value`` (cast to ``value_type``), retaining the ``keep`` columns."""
    values_sql = ", ".join(f"cast({quoted(name)} as {value_type})" for name in columns)
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) as (slot, value)"
    )


def slot_name(names: Sequence[str]) -> Column:
    """Look up the name at each row's ``slot`` index."""
    return lit(list(names))[col("slot")]


def fill_missing_slots(
    summary: DataFrame, num_slots: int, zero: Sequence[str] = ()
) -> DataFrame:
    """Add missing slots to a summary with at most one row per slot, using 0 in ``zero`` columns and null elsewhere."""
    all_slots = summary.sparkSession.range(0, num_slots, 1, 1).selectExpr(
        "int(id) as slot"
    )
    return all_slots.join(broadcast(summary), "slot", "left").fillna(0, list(zero))


def with_slot_names(
    summary: DataFrame, names: Sequence[str], name_col: str, zero: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`fill_missing_slots`, then replace ``slot`` with its name in a leading ``name_col`` column."""
    return (
        fill_missing_slots(summary, len(names), zero)
        .select(slot_name(names).alias(name_col), "*")
        .drop("slot")
    )
