"""Conform trip files with other schemas to the current trip schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterline.functions.numeric import whole_int
from meterline.schemas import INT, TRIP_SCHEMA

# Trips that predate a fee were not charged it, so default to zero. A null would exclude them all from silver.
ADDED_COLUMN_DEFAULTS = {"cbd_congestion_fee": 0.0}


def conform_trips(
    df: DataFrame,
    defaults: Mapping[str, object] = ADDED_COLUMN_DEFAULTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Conform ``df`` to the trip schema, followed by the ``carry`` passthrough columns and ``lost_values``.

    Column names are matched case-insensitively, and missing columns are filled from ``defaults``. A code that is
    NaN, fractional or outside the 32-bit range becomes null rather than being cast to a different code.
    ``lost_values`` counts these failed casts per row.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    missing_columns = [
        name
        for name in TRIP_SCHEMA.names
        if name not in source_types and name not in defaults
    ]
    if missing_columns:
        raise ValueError(
            f"the layout lacks {', '.join(missing_columns)}, and no default is given"
        )

    columns, failed_cast_count = [], lit(0)
    for field in TRIP_SCHEMA:
        value = (
            col(field.name) if field.name in source_types else lit(defaults[field.name])
        )
        if field.dataType == INT and source_types.get(field.name, INT) != INT:
            int_value = whole_int(value)
            failed_cast_count += (value.isNotNull() & int_value.isNull()).cast("int")
            value = int_value
        type_matches = source_types.get(field.name) == field.dataType
        columns.append(
            (value if type_matches else value.cast(field.dataType)).alias(field.name)
        )
    return df.select(*columns, *carry, failed_cast_count.alias("lost_values"))
