"""Data quality reports on rejected rows and on anomalies that pass cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    greatest,
    hour,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from meterline.functions.numeric import is_finite, percent
from meterline.functions.temporal import wall_clock_date
from meterline.operators.cleaning import (
    SILVER_RULES,
    Rule,
    combine_rule_conditions,
    drop_lineage,
    get_rule_names,
    with_calendar,
    with_duration,
    with_validation_flags,
)
from meterline.operators.reshape import melt, slot_name
from meterline.schemas import CHARGE_COLUMNS, DURATION, PICKUP, TRIP_KEY

# Bin width and last bin index for each column.
HISTOGRAM_BINS = {
    "trip_distance": (1, 200),
    DURATION: (1, 120),
    "fare_amount": (5, 100),
}

# Rules on columns that app bookings leave empty; trip duration and fare do not depend on them.
_OPTIONAL_RULES = ("passengers", "rate_code")

# Low-cardinality columns, in order: booking attributes, time and route attributes, near-constant columns.
_CODES_AND_FEES = (
    *("passenger_count", "vendorid", "payment_type"),
    *(
        "extra",
        "cbd_congestion_fee",
        "congestion_surcharge",
        "tolls_amount",
        "airport_fee",
        "ratecodeid",
    ),
    *("mta_tax", "improvement_surcharge", "store_and_fwd_flag"),
)


def build_cleaning_funnel(
    trips: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Count input, dropped and output rows per rule. Each dropped row is attributed to the first rule it fails."""
    rule_names = get_rule_names(rules)
    pass_conditions = ["true", *(f"not failed_{name}" for name in rule_names)]
    pass_counts_sql = ", ".join(
        f"count_if({' and '.join(pass_conditions[: step + 1])})"
        for step in range(len(pass_conditions))
    )
    totals_df = with_validation_flags(trips, rules).selectExpr(
        f"array({pass_counts_sql}) as survivors"
    )

    pass_counts = col("survivors")
    step = col("step")
    return totals_df.select(
        pass_counts, posexplode(lit(rule_names)).alias("step", "rule_name")
    ).select(
        (step + 1).alias("step_no"),
        "rule_name",
        pass_counts[step].alias("rows_in"),
        (pass_counts[step] - pass_counts[step + 1]).alias("rows_dropped"),
        pass_counts[step + 1].alias("rows_out"),
        percent(pass_counts[step + 1], pass_counts[0]).alias("pct_left"),
    )


def get_rejected_trips(
    bronze: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Return the rows rejected by cleaning, unchanged, with every rule they fail listed in ``failed_rules``."""
    failures = array(
        *(
            when(col(f"failed_{name}"), name).otherwise("")
            for name in get_rule_names(rules)
        )
    )
    rejected_df = with_validation_flags(bronze, rules).filter("not in_silver")
    return rejected_df.select(
        *bronze.columns, array_remove(failures, "").alias("failed_rules")
    )


def summarise_vendor_quality(
    trips: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Count failures of each rule per vendor and pickup date. A row may fail multiple rules."""
    return (
        with_validation_flags(trips, rules)
        .groupBy("vendorid", wall_clock_date(PICKUP).alias("pickup_date"))
        .agg(
            count("*").alias("raw_rows"),
            count_if("in_silver").alias("silver_rows"),
            *(
                count_if(f"failed_{name}").alias(f"failed_{name}")
                for name in get_rule_names(rules)
            ),
        )
        .withColumn(
            "reject_pct", percent(col("raw_rows") - col("silver_rows"), col("raw_rows"))
        )
    )


def compute_null_drop_bias(
    trips: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Compare mean duration by pickup hour for silver trips, trips dropped only for missing values, and both combined."""
    required_condition = combine_rule_conditions(
        [rule for rule in rules if rule.name not in _OPTIONAL_RULES]
    )
    is_plausible = " and ".join(
        [
            required_condition,
            *(
                f"not failed_{rule.name}"
                for rule in rules
                if rule.name in _OPTIONAL_RULES
            ),
        ]
    )
    is_incomplete = col("failed_complete")
    duration = col(DURATION)
    return (
        with_validation_flags(trips, rules)
        .filter(is_plausible)
        .groupBy(hour(PICKUP).alias("pickuphour"))
        .agg(
            count_if(~is_incomplete).alias("silver_rows"),
            count_if(is_incomplete).alias("lost_rows"),
            avg(when(~is_incomplete, duration)).alias("silver_avg"),
            avg(when(is_incomplete, duration)).alias("lost_avg"),
            avg(duration).alias("combined_avg"),
        )
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return each duplicated record once, with its number of ``copies`` and an ``in_silver`` flag."""
    # Keeping low-cardinality columns adjacent creates long repeated byte sequences, improving shuffle compression.
    column_positions = {name: position for position, name in enumerate(_CODES_AND_FEES)}
    group_keys = sorted(
        trips.columns, key=lambda name: column_positions.get(name.lower(), -1)
    )
    duplicates_df = (
        trips.groupBy(*group_keys).agg(count("*").alias("copies")).filter("copies > 1")
    )
    return with_validation_flags(duplicates_df).select(
        *trips.columns, "copies", "in_silver"
    )


def find_fare_reversals(trips: DataFrame) -> DataFrame:
    """Count reversals, originals and cancelled silver rows (matched one-to-one) per trip and reversed fare.

    A reversal has the same absolute fare as its original, so a single aggregation matches them without a join or
    fan-out from duplicates.
    """
    fare = col("fare_amount")
    reversal_count = count_if(fare < 0)
    return (
        with_validation_flags(trips.dropna(subset=[*TRIP_KEY, "fare_amount"]))
        .groupBy(*TRIP_KEY, F.abs(fare).alias("reversed_fare"))
        .agg(
            reversal_count.alias("reversal_rows"),
            count_if(fare > 0).alias("original_rows"),
            least(reversal_count, count_if("in_silver")).alias("cancelled_silver_rows"),
        )
        .filter("reversal_rows > 0")
    )


def get_settled_trips(
    trips: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Return deduplicated silver trips, excluding those whose fare was fully reversed.

    As in :func:`find_fare_reversals`, rows are grouped by trip and absolute fare, so both steps share one scan and
    one shuffle.
    """
    trips = drop_lineage(trips)
    is_reversal = col("fare_amount") < 0
    non_key_dtypes = trips.drop(*TRIP_KEY).dtypes
    # Adding zero normalizes -0.0 to 0.0; collect_set would otherwise treat them as distinct.
    non_key_columns = [
        (col(name) + 0.0).alias(name) if data_type == "double" else name
        for name, data_type in non_key_dtypes
    ]
    grouped_df = (
        with_validation_flags(trips, rules)
        .filter(col("in_silver") | is_reversal)
        .groupBy(*TRIP_KEY, F.abs("fare_amount"))
        .agg(
            when(~bool_or(is_reversal), collect_set(struct(*non_key_columns))).alias(
                "records"
            )
        )
    )
    settled_df = grouped_df.select(*TRIP_KEY, inline("records")).select(*trips.columns)
    return with_calendar(with_duration(settled_df))


def reconcile_totals(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Count trips whose total differs from their summed charges, per vendor and payment type. Skip infinite amounts."""
    max_abs_amount = greatest(*map(F.abs, ["total_amount", *CHARGE_COLUMNS]))
    discrepancy = col("gap")
    return (
        silver.filter(is_finite(max_abs_amount))
        .withColumn("gap", expr(f"total_amount - ({' + '.join(CHARGE_COLUMNS)})"))
        .groupBy("vendorid", "payment_type")
        .agg(
            count("*").alias("trips"),
            count_if(discrepancy > tolerance).alias("over_rows"),
            count_if(discrepancy < -tolerance).alias("under_rows"),
            F.sum(
                when(F.abs(discrepancy) > tolerance, F.abs(discrepancy)).otherwise(0.0)
            ).alias("abs_gap_total"),
        )
    )


def compute_histograms(
    trips: DataFrame, bins: Mapping[str, tuple[float, int]] = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows per fixed-width bin before and after cleaning. Negatives go in bin -1, overflow in the last bin."""
    bin_width, max_bin = (
        lit(list(bin_params))[col("slot")] for bin_params in zip(*bins.values())
    )
    value = col("value")
    bin_no = (
        when(value < 0, -1)
        .otherwise(floor(least(value / bin_width, max_bin)))
        .cast("int")
    )
    return (
        melt(with_validation_flags(trips), list(bins), keep=["in_silver"])
        .dropna(subset="value")
        .groupBy("slot", bin_no.alias("bin_no"))
        .agg(count("*").alias("raw_rows"), count_if("in_silver").alias("silver_rows"))
        .select(
            slot_name(list(bins)).alias("column_name"),
            "bin_no",
            "raw_rows",
            "silver_rows",
        )
    )
