"""Validation rules and transformations for cleaning bronze trips into silver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterline.functions.names import quoted
from meterline.functions.temporal import calendar_parts, trip_duration
from meterline.schemas import DROPOFF, DURATION, LINEAGE_SCHEMA, PICKUP

COMPLETENESS_RULE_NAME = "complete"


@dataclass(frozen=True)
class Rule:
    """A named SQL ``condition`` on one ``column`` that a trip must meet."""

    name: str
    column: str
    condition: str


def passenger_rule() -> Rule:
    """Require a positive passenger count."""
    return Rule("passengers", "passenger_count", "passenger_count > 0")


def distance_rule(low: float = 0, high: float = 200) -> Rule:
    """Require a distance strictly between ``low`` and ``high`` miles."""
    return Rule(
        "distance", "trip_distance", f"trip_distance > {low} and trip_distance < {high}"
    )


def duration_rule(low: float = 0, high: float = 120) -> Rule:
    """Require a duration above ``low`` and at most ``high`` minutes."""
    return Rule("duration", DURATION, f"{DURATION} > {low} and {DURATION} <= {high}")


def fare_rule(low: float = 0, high: float = 500) -> Rule:
    """Require a fare above ``low`` and at most ``high``."""
    return Rule("fare", "fare_amount", f"fare_amount > {low} and fare_amount <= {high}")


def rate_code_rule(unknown_code: int = 99) -> Rule:
    """Reject the sentinel value that meters send when the rate code is unknown."""
    return Rule("rate_code", "ratecodeid", f"ratecodeid != {unknown_code}")


# Exploration keeps trips with an unknown rate code, so that they can be compared with the others.
EXPLORATION_RULES = (passenger_rule(), distance_rule(), duration_rule(), fare_rule())
SILVER_RULES = (*EXPLORATION_RULES, rate_code_rule())


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the two bronze lineage columns, if present."""
    return df.drop(*LINEAGE_SCHEMA.names)


def build_missing_conditions(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL condition that is true when its value is null or NaN."""
    return {
        name: (
            f"(isnull({quoted(name)}) or isnan({quoted(name)}))"
            if dtype in ("float", "double")
            else f"isnull({quoted(name)})"
        )
        for name, dtype in df.dtypes
    }


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, or in any of ``subset``. Empty strings do not count as missing.

    Unlike ``dropna``, per-column predicates are pushed down to the scan, and do not make the optimizer infer a
    constraint for every subset of columns that a later step renames.
    """
    subset_df = df if subset is None else df.selectExpr(*map(quoted, subset))
    return df.filter(
        " and ".join(
            f"not {is_missing}"
            for is_missing in build_missing_conditions(subset_df).values()
        )
        or "true"
    )


def with_duration(
    df: DataFrame, start_col: str = PICKUP, end_col: str = DROPOFF
) -> DataFrame:
    """Add ``trip_duration`` in minutes."""
    return df.withColumn(DURATION, trip_duration(start_col, end_col))


def with_calendar(df: DataFrame, timestamp_col: str = PICKUP) -> DataFrame:
    """Add ``pickuphour``, ``dayof_week`` and ``month``."""
    return df.withColumns(calendar_parts(timestamp_col))


def combine_rule_conditions(rules: Sequence[Rule]) -> str:
    """Combine the SQL conditions of ``rules`` with AND."""
    return " and ".join(f"({rule.condition})" for rule in rules) or "true"


def apply_rules(df: DataFrame, *rules: Rule) -> DataFrame:
    """Keep the rows that pass every rule. A condition that evaluates to null fails."""
    return df.filter(combine_rule_conditions(rules))


def _get_trip_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.lower() not in LINEAGE_SCHEMA.names]


def clean_trips(
    df: DataFrame, rules: Sequence[Rule] = SILVER_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Build silver from the complete trips that pass ``rules``, adding duration and calendar features.

    Duplicates are kept. Lineage columns are dropped unless listed in ``carry``. This is one filter and one
    projection, and also works on streaming DataFrames.
    """
    columns = _get_trip_columns(df)
    derived = {DURATION: trip_duration(PICKUP, DROPOFF), **calendar_parts(PICKUP)}
    enriched = drop_incomplete(df, columns).withColumns(derived)
    return apply_rules(enriched, *rules).selectExpr(
        *map(quoted, (*columns, *derived, *carry))
    )


def get_rule_names(rules: Sequence[Rule] = SILVER_RULES) -> list[str]:
    """Return the names of all checks in the order they apply: completeness, then ``rules``."""
    return [COMPLETENESS_RULE_NAME, *(rule.name for rule in rules)]


def with_validation_flags(
    df: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Add ``trip_duration``, a ``failed_<rule>`` flag per check and ``in_silver``, without filtering any rows.

    Flags are never null. A rule is skipped when its input is missing, and the row fails ``complete`` instead.
    """
    enriched = with_duration(df)
    missing_conditions = {
        name.lower(): condition
        for name, condition in build_missing_conditions(enriched).items()
    }
    failure_conditions = {
        COMPLETENESS_RULE_NAME: " or ".join(
            missing_conditions[name.lower()] for name in _get_trip_columns(df)
        )
    }
    failure_conditions |= {
        rule.name: f"not {missing_conditions[rule.column.lower()]} and not ({rule.condition})"
        for rule in rules
    }
    flagged = enriched.withColumns(
        {
            f"failed_{name}": expr(condition)
            for name, condition in failure_conditions.items()
        }
    )
    return flagged.withColumn(
        "in_silver",
        expr(" and ".join(f"not failed_{name}" for name in failure_conditions)),
    )
