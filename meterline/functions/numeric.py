"""Numeric expressions that return null instead of raising an error or silently altering a value."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, try_divide, when


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def whole_int(value: Column) -> Column:
    """Cast to a 32-bit integer, returning null if the cast would truncate or overflow."""
    int_value = value.try_cast("int")
    return when(int_value == value, int_value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to integer hundredths, so sums are exact and order-independent."""
    return rint(value * 100).cast("long")


# Any finite double can be squared without overflow or underflow after dividing by 2 ** e for one of these exponents.
SAFE_EXPONENTS = (-600, 0, 600)


def safe_exponent(value: Column) -> Column:
    """Select the scaling exponent for ``value`` from ``SAFE_EXPONENTS``. Zero is safe with any, so it uses the smallest."""
    min_exponent, default_exponent, max_exponent = SAFE_EXPONENTS
    return (
        when(F.abs(value) < 2.0**-400, min_exponent)
        .when(F.abs(value) < 2.0**400, default_exponent)
        .otherwise(max_exponent)
    )


def apply_with_scale(exponent: Column, build_expr: Callable[[float], Column]) -> Column:
    """Return ``build_expr(2 ** exponent)``. The exponent must be one of ``SAFE_EXPONENTS``."""
    return coalesce(
        *(
            when(exponent == candidate, build_expr(2.0**candidate))
            for candidate in SAFE_EXPONENTS
        )
    )
