"""Queries that profile the trips and identify predictors of duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterline.ml.features import DURATION_FEATURES, select_features
from meterline.operators import association, ordering, profiling
from meterline.plans import inputs
from meterline.plans.inputs import (
    COMPLETE_SQL,
    MISSING_SQL,
    TRIP_COLUMNS_SQL,
    WITH_LAYERS_SQL,
    union_sql,
)
from meterline.schemas import (
    DIMENSIONS,
    DOUBLE,
    DURATION,
    INT,
    MEASURES,
    PICKUP,
    TRIP_SCHEMA,
)
from meterline.sources import tables
from meterline.sources.parquet import read_parquet

_TRIP_TABLE_NAMES = (tables.TRIPS, tables.LOADS, tables.ARCHIVE)
_NUMERIC_COLUMNS = [
    field.name for field in TRIP_SCHEMA if field.dataType in (INT, DOUBLE)
]

TABLE_SHAPES_SQL = union_sql(
    """
SELECT '{0}' AS table_name, column_name, (row_number() OVER ())::INT AS ordinal,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
       (count(*) OVER ())::INT AS column_count, (SELECT count(*) FROM {0}) AS row_count
FROM (DESCRIBE {0})""",
    _TRIP_TABLE_NAMES,
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored schema and row count of each of the three trip tables."""
    return profiling.describe_tables(
        {
            name: read_parquet(spark, tables.path(data_dir, name))
            for name in _TRIP_TABLE_NAMES
        }
    )


FIRST_TRIPS_SQL = f"""
SELECT (row_number() OVER (ORDER BY tpep_pickup_datetime, {TRIP_COLUMNS_SQL}))::INT AS row_no, *
FROM taxi_trips QUALIFY row_no <= 20"""


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw trips by pickup time."""
    return ordering.preview(tables.trips(spark, data_dir), order_by=[PICKUP])


_DISTINCT_VALUE_COLUMNS = ("vendorid", "cbd_congestion_fee")
DISTINCT_VALUES_SQL = union_sql(
    "SELECT '{0}' AS column_name, {0}::DOUBLE + 0 AS column_value, count(*) AS row_count FROM taxi_trips GROUP BY ALL",
    _DISTINCT_VALUE_COLUMNS,
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the vendor and CBD congestion fee columns of the raw trips."""
    return profiling.count_by_value(
        tables.trips(spark, data_dir), _DISTINCT_VALUE_COLUMNS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to distinguish categorical columns from measures."""
    return profiling.approx_distinct(tables.trips(spark, data_dir))


NULL_PROFILE_SQL = union_sql(
    """
SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count,
       count(*) FILTER (typeof({0}) = 'DOUBLE' AND {0}::VARCHAR LIKE '%nan') AS nan_count,
       100 * null_count / nullif(row_count, 0) AS null_pct
FROM taxi_trips""",
    TRIP_SCHEMA.names,
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null and NaN values in each raw column."""
    return profiling.profile_nulls(tables.trips(spark, data_dir))


LOAD_NULL_COUNTS_SQL = union_sql(
    "SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count FROM trip_loads",
    [*TRIP_SCHEMA.names, "ingestion_timestamp", "source_file"],
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze column of the daily loads."""
    return profiling.count_nulls(tables.read_loads(spark, data_dir))


LOAD_NULL_PERCENTAGES_SQL = f"SELECT *, 100 * null_count / nullif(row_count, 0) AS null_pct FROM ({LOAD_NULL_COUNTS_SQL})"


def null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage of each bronze column of the daily loads."""
    return profiling.with_null_percentage(null_counts(spark, data_dir))


NULL_PATTERNS_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN {predicate} THEN '{c}' END" for c, predicate in MISSING_SQL.items())})
           AS missing_columns,
       {" + ".join(f"({predicate})::INT" for predicate in MISSING_SQL.values())} AS missing_count,
       count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM taxi_trips) AS row_pct
FROM taxi_trips GROUP BY 1, 2"""


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips for each combination of columns with missing values."""
    return profiling.count_null_patterns(tables.trips(spark, data_dir))


_DESCRIBE_SQL = """
SELECT '{layer}' AS layer, '{{0}}' AS column_name, count(*) AS value_count, avg({{0}}) AS mean_value,
       stddev_samp({{0}}) AS stddev_value, min({{0}})::DOUBLE AS min_value, max({{0}})::DOUBLE AS max_value
FROM {layer} WHERE isfinite({{0}}::DOUBLE)"""
COLUMN_DESCRIPTIONS_SQL = f"""{WITH_LAYERS_SQL}
{union_sql(_DESCRIBE_SQL.format(layer="raw"), _NUMERIC_COLUMNS)}
UNION ALL
{union_sql(_DESCRIBE_SQL.format(layer="silver"), (*DURATION_FEATURES.inputs, DURATION))}"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max per numeric column of the raw trips and feature table."""
    layers = {
        "raw": tables.trips(spark, data_dir),
        "silver": select_features(inputs.get_silver_trips(spark, data_dir)),
    }
    raw_stats, silver_stats = (
        profiling.describe(df).select(lit(name).alias("layer"), "*")
        for name, df in layers.items()
    )
    return raw_stats.union(silver_stats)


_QUARTILES_SQL = """count(*) AS value_count, min({0})::DOUBLE AS min_value, quantile_disc({0}, 0.25)::DOUBLE AS q25,
       quantile_disc({0}, 0.5)::DOUBLE AS q50, quantile_disc({0}, 0.75)::DOUBLE AS q75, max({0})::DOUBLE AS max_value"""
RAW_QUARTILES_SQL = union_sql(
    f"SELECT '{{0}}' AS column_name, {_QUARTILES_SQL} FROM taxi_trips WHERE isfinite({{0}}::DOUBLE)",
    _NUMERIC_COLUMNS,
)


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and quartiles of each numeric raw column."""
    return profiling.summarise_quantiles(tables.trips(spark, data_dir))


_STAGE_QUARTILES_SQL = "\nUNION ALL\n".join(
    union_sql(
        f"SELECT '{stage}' AS stage, '{{0}}' AS column_name, {_QUARTILES_SQL} FROM after_{stage}",
        columns,
    )
    for stage, columns in profiling.STAGE_COLUMNS.items()
)
STAGED_QUARTILES_SQL = f"""{WITH_LAYERS_SQL},
after_passengers AS (SELECT * FROM raw WHERE {COMPLETE_SQL} AND passenger_count > 0),
after_distance AS (SELECT * FROM after_passengers WHERE trip_distance > 0 AND trip_distance < 200),
after_duration AS (SELECT * FROM after_distance WHERE trip_duration > 0 AND trip_duration <= 120),
after_fare AS (SELECT * FROM after_duration WHERE fare_amount > 0 AND fare_amount <= 500),
after_rate_code AS (SELECT * FROM after_fare WHERE ratecodeid <> 99)
{_STAGE_QUARTILES_SQL}"""


def exploration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile distance, duration, fare and charges at each cleaning stage to choose and validate the thresholds."""
    return profiling.summarise_cleaning_stages(tables.trips(spark, data_dir))


_PERCENTILE_COLUMNS = (DURATION, "trip_distance", "fare_amount", "total_amount")
_PERCENTILES = [1, 5, 25, 50, 75, 95, 99]
SILVER_PERCENTILES_SQL = f"""{WITH_LAYERS_SQL},
sorted AS ({union_sql("SELECT '{0}' AS column_name, list({0} ORDER BY {0}) AS sorted FROM silver", _PERCENTILE_COLUMNS)})
SELECT column_name, pct, sorted[(pct * len(sorted) + 99) // 100] AS quantile_value
FROM (SELECT *, unnest({_PERCENTILES}) AS pct FROM sorted)"""


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of duration, distance, fare and total amount in silver, including the tails."""
    return profiling.compute_percentiles(
        inputs.get_silver_trips(spark, data_dir), _PERCENTILE_COLUMNS, _PERCENTILES
    )


_CORRELATION_COLUMNS = (*MEASURES, DURATION)
_PAIRS_SQL = ", ".join(
    f"{{'col_a': '{a}', 'col_b': '{b}', 'correlation': nullif(corr({a}, {b}), 'NaN')}}"
    for a in _CORRELATION_COLUMNS
    for b in _CORRELATION_COLUMNS
)
CORRELATIONS_SQL = (
    f"{WITH_LAYERS_SQL} SELECT unnest([{_PAIRS_SQL}], recursive := true) FROM explored"
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for the 15 numeric trip columns."""
    return association.compute_correlation_matrix(
        inputs.get_exploration_trips(spark, data_dir)
    )


DURATION_CORRELATIONS_SQL = f"""
SELECT col_a AS column_name, correlation,
       (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, col_a))::INT AS strength_rank,
       strength_rank <= 6 AND correlation IS NOT NULL AS selected
FROM ({CORRELATIONS_SQL}) WHERE col_b = 'trip_duration' AND col_a <> col_b"""


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by absolute correlation with duration and flag the top six as selected."""
    return association.rank_by_target_correlation(
        inputs.get_exploration_trips(spark, data_dir)
    )


_CATEGORIES_SQL = union_sql(
    "SELECT '{0}' AS dimension, {0}::VARCHAR AS category, trip_duration FROM explored",
    DIMENSIONS,
)
CATEGORY_MEDIANS_SQL = f"""{WITH_LAYERS_SQL}
SELECT dimension, category, count(*) AS trips, quantile_disc(trip_duration, 0.5) AS median_trip_duration
FROM ({_CATEGORIES_SQL}) GROUP BY ALL"""


def median_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration for each value of the seven categorical dimensions."""
    return association.median_by_category(
        inputs.get_exploration_trips(spark, data_dir), few_values=True
    )


CATEGORY_EFFECTS_SQL = f"""{WITH_LAYERS_SQL},
deviations AS (
    SELECT *, avg(trip_duration) OVER (PARTITION BY dimension, category) AS group_mean,
           avg(trip_duration) OVER (PARTITION BY dimension) AS mean
    FROM ({_CATEGORIES_SQL}))
SELECT dimension, count(DISTINCT category) AS categories,
       sum((group_mean - mean) ^ 2) / nullif(sum((trip_duration - mean) ^ 2), 0) AS explained_share,
       (row_number() OVER (ORDER BY explained_share DESC NULLS LAST, dimension))::INT AS effect_rank
FROM (SELECT unnest({list(DIMENSIONS)}) AS dimension) LEFT JOIN deviations USING (dimension)
GROUP BY dimension"""


def category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven categorical dimensions by the share of duration variance each explains (eta squared)."""
    return association.compute_category_effects(
        inputs.get_exploration_trips(spark, data_dir)
    )
