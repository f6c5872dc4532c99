"""Column profiling. Each profile scans the table's values once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    avg,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    split,
    stddev_samp,
    struct,
    when,
)

from meterline.functions.names import quoted
from meterline.functions.numeric import (
    apply_with_scale,
    is_finite,
    percent,
    safe_exponent,
)
from meterline.operators.cleaning import (
    SILVER_RULES,
    Rule,
    combine_rule_conditions,
    clean_trips,
    build_missing_conditions,
)
from meterline.operators.quantiles import QUARTILES, quantiles_from_counts, count_values
from meterline.operators.reshape import (
    fill_missing_slots,
    melt,
    with_slot_names,
    get_numeric_columns,
    slot_name,
)

# Columns to profile after each cleaning rule, to choose the next threshold or validate the previous one.
STAGE_COLUMNS = {
    "passengers": ("trip_distance",),
    "distance": ("trip_duration",),
    "duration": ("trip_duration", "fare_amount"),
    "fare": (
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "airport_fee",
        "cbd_congestion_fee",
    ),
    "rate_code": ("ratecodeid", "trip_duration"),
}


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: Sequence[str]
) -> DataFrame:
    """Evaluate lists of SQL aggregates, each aligned by position with ``columns``, and return one row per column."""
    totals_df = df.selectExpr(
        *(f"array({', '.join(exprs)}) as {name}" for name, exprs in aggregates.items())
    )
    named_df = totals_df.withColumn("column_name", lit(list(columns)))
    return named_df.select(inline(arrays_zip("column_name", *aggregates)))


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its ordinal position, data type and the table's column and row counts."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        columns_df = df.agg(count("*").alias("row_count")).select(
            "row_count", posexplode(lit(df.columns)).alias("slot", "column_name")
        )
        return columns_df.select(
            lit(name).alias("table_name"),
            "column_name",
            (col("slot") + 1).alias("ordinal"),
            slot_name([data_type for _, data_type in df.dtypes]).alias("data_type"),
            lit(len(df.columns)).alias("column_count"),
            "row_count",
        )

    return reduce(
        DataFrame.union, (describe_table(name, df) for name, df in tables.items())
    )


def count_by_value(
    df: DataFrame, columns: Sequence[str], data_type: str = "double"
) -> DataFrame:
    """Count rows per distinct value of each column, cast to ``data_type``. Null and NaN are counted as values."""
    counts_df = (
        melt(df, columns, data_type)
        .groupBy("slot", "value")
        .agg(count("*").alias("row_count"))
    )
    return counts_df.select(
        slot_name(columns).alias("column_name"),
        col("value").alias("column_value"),
        "row_count",
    )


def approx_distinct(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    The default ``precision`` has a standard error of 0.8% and needs a few kilobytes per column and task. Each
    column's sketches are merged in a separate task.
    """

    def build_hash_expr(name: str, data_type: str) -> str:
        # Adding zero normalizes -0.0 to 0.0.
        value = (
            f"{quoted(name)} + 0.0D"
            if data_type in ("float", "double")
            else quoted(name)
        )
        return f"if(isnull({quoted(name)}), null, xxhash64({value})) as {quoted(name)}"

    hashes_df = melt(
        df.selectExpr(
            *(build_hash_expr(name, data_type) for name, data_type in df.dtypes)
        ),
        df.columns,
        "long",
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("value", precision))
    summary_df = hashes_df.groupBy("slot").agg(
        count("value").alias("value_count"), estimate.alias("approx_distinct")
    )
    return with_slot_names(
        summary_df, df.columns, "column_name", zero=["value_count", "approx_distinct"]
    )


def _build_null_aggregates(df: DataFrame) -> dict[str, list[str]]:
    return {
        "row_count": ["count(*)" for _ in df.columns],
        "null_count": [f"count(*) - count({quoted(name)})" for name in df.columns],
    }


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` and the table's ``row_count``. NaN does not count as null."""
    return _aggregate_per_column(df, df.columns, **_build_null_aggregates(df))


def with_null_percentage(counts: DataFrame) -> DataFrame:
    """Add ``null_pct`` to the result of :func:`count_nulls`; it is null for an empty table."""
    return counts.withColumn("null_pct", percent(col("null_count"), col("row_count")))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count and percentage, plus its NaN count, since cleaning also drops NaN."""
    nan_aggs = [
        f"count_if(isnan({quoted(name)}))" if data_type in ("float", "double") else "0L"
        for name, data_type in df.dtypes
    ]
    return with_null_percentage(
        _aggregate_per_column(
            df, df.columns, **_build_null_aggregates(df), nan_count=nan_aggs
        )
    )


def count_null_patterns(df: DataFrame) -> DataFrame:
    """Count rows for each distinct combination of null or NaN columns."""
    missing_conditions = [
        expr(condition) for condition in build_missing_conditions(df).values()
    ]
    missing_columns = concat_ws(
        ",",
        *(
            when(is_missing, name)
            for is_missing, name in zip(missing_conditions, df.columns)
        ),
    )
    patterns_df = df.groupBy(missing_columns.alias("missing_columns")).agg(
        count("*").alias("row_count")
    )
    return patterns_df.select(
        "missing_columns",
        size(array_remove(split("missing_columns", ","), "")).alias("missing_count"),
        "row_count",
        percent(col("row_count"), df.select(count("*")).scalar()).alias("row_pct"),
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of each numeric column's finite values.

    Moments are computed at three scales in one pass. The largest magnitude determines which is used, so that
    squared values neither overflow nor underflow.
    """
    columns = columns or get_numeric_columns(df)
    value = col("value")
    exponent = safe_exponent(greatest(-F.min("value"), F.max("value")))
    summary_df = (
        melt(df, columns)
        .filter(is_finite(value))
        .groupBy("slot")
        .agg(
            count("*").alias("value_count"),
            apply_with_scale(exponent, lambda scale: avg(value / scale) * scale).alias(
                "mean_value"
            ),
            apply_with_scale(
                exponent, lambda scale: stddev_samp(value / scale) * scale
            ).alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return with_slot_names(summary_df, columns, "column_name", zero=["value_count"])


def _summarise_slots(
    df: DataFrame, quantiles: Mapping[str, float], accuracy: int | None
) -> DataFrame:
    range_aggs = [F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    if accuracy is None:
        counts_df = count_values(df, ["slot"], "value")
        value_count = F.sum("frequency").alias("value_count")
        summary_df = quantiles_from_counts(
            counts_df, ["slot"], "value", quantiles, value_count, *range_aggs
        )
    else:
        approx_quantiles = percentile_approx(
            "value", list(quantiles.values()), accuracy
        )
        quantile_aggs = [
            approx_quantiles[index].alias(name) for index, name in enumerate(quantiles)
        ]
        summary_df = df.groupBy("slot").agg(
            count("value").alias("value_count"), *range_aggs, *quantile_aggs
        )
    return summary_df.select(
        "slot", "value_count", "min_value", *quantiles, "max_value"
    )


def summarise_quantiles(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    quantiles: Mapping[str, float] = QUARTILES,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute the count, minimum, named quantiles and maximum of each numeric column's finite values.

    Meter readings have low cardinality, so counting values is both exact and faster than a sketch. For
    high-cardinality columns, pass ``accuracy`` to use a sketch with a rank error of about ``1 / accuracy``.
    """
    columns = columns or get_numeric_columns(df)
    summary_df = _summarise_slots(
        melt(df, columns).filter(is_finite(col("value"))), quantiles, accuracy
    )
    return with_slot_names(summary_df, columns, "column_name", zero=["value_count"])


def compute_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of non-null values, returning one row per column and ``pct``."""
    quantiles = {f"p{pct}": pct / 100 for pct in percentiles}
    wide_df = with_slot_names(
        _summarise_slots(melt(df, columns), quantiles, None), columns, "column_name"
    )
    percentile_structs = [
        struct(lit(pct).alias("pct"), col(f"p{pct}").alias("quantile_value"))
        for pct in percentiles
    ]
    return wide_df.select("column_name", inline(array(*percentile_structs)))


def summarise_cleaning_stages(
    trips: DataFrame,
    stages: Mapping[str, Sequence[str]] = STAGE_COLUMNS,
    rules: Sequence[Rule] = SILVER_RULES,
) -> DataFrame:
    """Compute the count, range and quartiles of selected columns after each cleaning rule, excluding incomplete trips."""
    stage_conditions = {
        rule.name: combine_rule_conditions(rules[: step + 1])
        for step, rule in enumerate(rules)
    }
    stage_columns = [
        (stage, column) for stage, columns in stages.items() for column in columns
    ]
    masked_df = clean_trips(trips, rules=()).selectExpr(
        *(
            f"if({stage_conditions[stage]}, {quoted(column)}, null) as v{slot}"
            for slot, (stage, column) in enumerate(stage_columns)
        )
    )
    summary_df = fill_missing_slots(
        _summarise_slots(melt(masked_df, masked_df.columns), QUARTILES, None),
        len(stage_columns),
        ["value_count"],
    )
    stage_names, column_names = zip(*stage_columns)
    labels = [
        slot_name(stage_names).alias("stage"),
        slot_name(column_names).alias("column_name"),
    ]
    return summary_df.select(*labels, "*").drop("slot")
