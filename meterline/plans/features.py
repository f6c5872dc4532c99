"""Queries for feature engineering and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from meterline.ml import features, splitting
from meterline.ml.features import DURATION_FEATURES
from meterline.operators.cleaning import with_calendar
from meterline.operators.drift import compute_population_stability
from meterline.plans import inputs
from meterline.plans.inputs import TRIP_KEY_SQL, WITH_LAYERS_SQL, union_sql
from meterline.schemas import DURATION, TRIP_KEY
from meterline.sources import tables

_NUMBERS = DURATION_FEATURES.numeric
_CATEGORIES = DURATION_FEATURES.categorical


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine features and the label from the silver trips."""
    return features.select_features(inputs.get_silver_trips(spark, data_dir))


_VOCABULARY_SQL = """(
    SELECT coalesce(list({0} ORDER BY n DESC, {0}::VARCHAR), [])
    FROM (SELECT {0}, count(*) AS n FROM silver GROUP BY ALL))"""
_VOCABULARY_COLUMNS_SQL = ", ".join(
    f"{_VOCABULARY_SQL.format(name)} AS known_{name}" for name in _CATEGORIES
)
_INDICATORS_SQL = "[(code IS NOT DISTINCT FROM {0})::DOUBLE FOR code IN known_{0}]"

_INDEXES_SQL = """
SELECT '{0}' AS column_name, {0} AS category,
       coalesce(list_position(known_{0}, {0}) - 1, len(known_{0}))::INT AS category_index,
       count(*) FILTER (fit) AS fit_rows, count(*) FILTER (NOT fit) AS applied_rows
FROM sides GROUP BY ALL"""
CATEGORY_INDEXES_SQL = f"""{WITH_LAYERS_SQL},
sides AS (
    SELECT *, {_VOCABULARY_COLUMNS_SQL}
    FROM (SELECT *, true AS fit FROM silver UNION ALL BY NAME SELECT *, false AS fit FROM loads))
{union_sql(_INDEXES_SQL, _CATEGORIES)}"""


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency-ordered category indexes, fitted on silver and applied to the daily loads."""
    loads = with_calendar(tables.read_loads(spark, data_dir))
    return features.index_categories(
        inputs.get_silver_trips(spark, data_dir), loads, _CATEGORIES
    )


CATEGORY_INDICATORS_SQL = f"""{WITH_LAYERS_SQL}
SELECT {", ".join(_CATEGORIES)}, {", ".join(f"{_INDICATORS_SQL.format(c)} AS {c}_ohe" for c in _CATEGORIES)}, row_count
FROM (SELECT *, {_VOCABULARY_COLUMNS_SQL} FROM (SELECT {", ".join(_CATEGORIES)}, count(*) AS row_count FROM loads GROUP BY ALL))"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categories in the daily loads using an encoding fitted on silver."""
    loads = with_calendar(tables.read_loads(spark, data_dir))
    return features.encode_categories(
        inputs.get_silver_trips(spark, data_dir), loads, _CATEGORIES
    )


FEATURE_VECTORS_SQL = f"""{WITH_LAYERS_SQL}
SELECT {TRIP_KEY_SQL},
       [{", ".join(_NUMBERS)}] || {" || ".join(map(_INDICATORS_SQL.format, _CATEGORIES))} AS features,
       trip_duration
FROM (SELECT *, {_VOCABULARY_COLUMNS_SQL} FROM silver)"""


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assembled feature vector and the label for each silver trip."""
    return features.feature_vectors(inputs.get_silver_trips(spark, data_dir)).select(
        *TRIP_KEY, "features", DURATION
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the feature table into about 80% training and 20% test rows."""
    return splitting.random_split(select_features(spark, data_dir))


KEYED_SPLIT_SQL = f"""{WITH_LAYERS_SQL}
SELECT {TRIP_KEY_SQL}, trip_duration,
       (('0x' || md5('42:' || concat_ws(
           '|', vendorid,
           strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
           pulocationid, dolocationid))[:8])::BIGINT % 100)::INT AS bucket,
       CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM silver"""


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver 80/20 by trip key hash, so a trip and its duplicates stay in the same split across refreshes."""
    return splitting.keyed_split(
        inputs.get_silver_trips(spark, data_dir).select(*TRIP_KEY, DURATION)
    )


_DRIFT_COLUMNS = (DURATION, *DURATION_FEATURES.inputs)
FEATURE_DRIFT_SQL = f"""{WITH_LAYERS_SQL},
sides AS (SELECT *, true AS old FROM silver UNION ALL SELECT *, false FROM loaded_silver),
melted AS ({union_sql("SELECT '{0}' AS feature, {0}::DOUBLE AS x, old FROM sides", _DRIFT_COLUMNS)}),
sorted AS (
    SELECT feature, list(x ORDER BY x) FILTER (old) AS xs, count(*) FILTER (old) AS n, count(*) FILTER (NOT old) AS m
    FROM melted GROUP BY feature HAVING n > 0 AND m > 0),
cuts AS (SELECT feature, n, m, list_select(xs, [(j * n + 9) // 10 FOR j IN range(1, 10)]) AS deciles FROM sorted),
shares AS (
    SELECT feature, CASE WHEN feature IN {_CATEGORIES} THEN x ELSE len([d FOR d IN deciles IF d < x]) END AS bin,
           greatest(count(*) FILTER (old) / max(n), 0.0001) AS b,
           greatest(count(*) FILTER (NOT old) / max(m), 0.0001) AS c
    FROM melted JOIN cuts USING (feature) GROUP BY 1, 2)
SELECT feature, count(*)::INT AS bins, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY feature"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each feature and the label between training trips and daily loads."""
    baseline = inputs.get_silver_trips(spark, data_dir)
    current = inputs.get_silver_loads(spark, data_dir)
    return compute_population_stability(
        baseline, current, (DURATION, *_NUMBERS), _CATEGORIES
    )
