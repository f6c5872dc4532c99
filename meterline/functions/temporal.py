"""Column expressions for durations and date parts.

``date_trunc`` and ``date_format`` convert wall-clock timestamps through the session time zone, which shifts times
that fall in a daylight-saving gap. These expressions avoid both functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    hour,
    make_dt_interval,
    month,
    substring_index,
)

from meterline.functions.names import quoted

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def _whole_seconds(column: str) -> str:
    seconds = f"unix_timestamp({quoted(column)})"
    # unix_timestamp truncates toward zero, so fractional timestamps before 1970 come out one second too late.
    return f"if({seconds} > 0, {seconds}, {seconds} - pmod({seconds} - second({quoted(column)}), 60))"


def trip_duration(start: str, end: str) -> Column:
    """Return the minutes from ``start`` to ``end``, each truncated to seconds, rounded to two decimals. May be negative.

    Whole seconds are never halfway between two hundredths of a minute, so ``rint`` matches half-up rounding
    without the BigDecimal that ``F.round()`` allocates for every row.
    """
    return expr(
        f"rint(({_whole_seconds(end)} - {_whole_seconds(start)}) * 100 / 60) / 100"
    )


def calendar_parts(column: str) -> dict[str, Column]:
    """Return the hour (0 to 23), day of week (Sunday 1 to Saturday 7) and month (1 to 12), keyed by feature name."""
    return {
        "pickuphour": hour(column),
        "dayof_week": dayofweek(column),
        "month": month(column),
    }


def wall_clock_date(column: str) -> Column:
    """Extract the date from a wall-clock timestamp."""
    return col(column).cast("date")


def wall_clock_hour(column: str) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return wall_clock_date(column).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(column)
    )


def wall_clock_text(column: str) -> Column:
    """Format a wall-clock timestamp as a string truncated to seconds, such as ``2025-01-05 07:03:09``."""
    return substring_index(col(column).cast("string"), ".", 1)


def utc_date(column: str) -> Column:
    """Extract the UTC date from a timestamp."""
    micros = f"unix_micros({quoted(column)})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )
