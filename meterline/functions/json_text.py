"""Strict parsing of JSON request bodies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import ArrayType

from meterline.schemas import STRING, build_schema

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_body"

# A decimal number with optional sign, exponent and surrounding spaces. Possessive quantifiers prevent backtracking.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_json_with_end_marker(body: Column, fields: Sequence[str]) -> Column:
    """Parse ``body`` followed by an end marker; pass the result to :func:`extract_single_object`.

    ``from_json`` stops after the first value and ignores trailing content. The marker is the second array element
    only if the body is exactly one JSON value. It contains the body's hash, so the body cannot spoof it.
    """
    wrapped_json = concat(
        lit("["),
        body,
        lit(f',{{"{_END_MARKER}":'),
        xxhash64(body).cast("string"),
        lit("}]"),
    )
    schema = ArrayType(build_schema(**dict.fromkeys((*fields, _END_MARKER), STRING)))
    return from_json(wrapped_json, schema, _STANDARD_JSON)


def extract_single_object(parsed: Column, body: Column) -> Column:
    """Return the top-level fields of ``body`` as strings, or null unless it is exactly one well-formed JSON object."""
    has_end_marker = get(parsed, 1)[_END_MARKER] == xxhash64(body).cast("string")
    return when(has_end_marker, get(parsed, 0))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept ``1d`` or ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
