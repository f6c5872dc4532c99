"""Feature selection, categorical encoding and feature vector assembly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    when,
)

from meterline.operators.joins import broadcast_if_small
from meterline.operators.ordering import running_total
from meterline.operators.reshape import melt, slot_name
from meterline.schemas import DURATION
from meterline.sources.scratch import materialize

Vocabularies = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature and label columns. Names are case-insensitive."""

    numeric: Sequence[str] = (
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        "airport_fee",
    )
    categorical: Sequence[str] = ("ratecodeid", "pickuphour", "dayof_week")
    label: str = DURATION

    @property
    def inputs(self) -> tuple[str, ...]:
        """All feature columns, numeric followed by categorical."""
        return (*self.numeric, *self.categorical)


DURATION_FEATURES = FeatureSpec()


def select_features(df: DataFrame, spec: FeatureSpec = DURATION_FEATURES) -> DataFrame:
    """Select the numeric features, categorical features and label, in that order."""
    return df.select(*spec.inputs, spec.label)


def learn_vocabularies(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> Vocabularies:
    """Return each column's distinct non-null values as strings, ordered by descending frequency.

    Ties are broken lexicographically ("10" before "2"). ``weight_col`` names an optional column of frequency weights.
    Values are collected to the driver because a saved Spark ML stage embeds its labels. If no model needs to be
    saved, :func:`index_categories` keeps them in a DataFrame instead.
    """
    if not columns:
        return {}
    combinations = df.groupBy(*columns).agg(
        F.sum(weight_col or lit(1)).alias("frequency")
    )
    values = melt(combinations, columns, "string", keep=["frequency"]).filter(
        "value is not null and frequency > 0"
    )
    counts = values.groupBy("slot", "value").agg(F.sum("frequency").alias("frequency"))
    sorted_counts = sorted(
        counts.collect(), key=lambda row: (-row.frequency, row.value)
    )
    return {
        name: [row.value for row in sorted_counts if row.slot == slot]
        for slot, name in enumerate(columns)
    }


def indexers(vocabularies: Vocabularies) -> list[StringIndexerModel]:
    """Build stages that add ``<column>_idx``. With k known values, nulls and unseen values get index k."""
    return [
        StringIndexerModel.from_labels(
            list(labels), name, f"{name}_idx", handleInvalid="keep"
        )
        for name, labels in vocabularies.items()
    ]


def _indicator_stages(vocabularies: Vocabularies) -> list:
    """Build one-hot encoding stages that add ``<column>_ohe`` for each column with a non-empty vocabulary."""
    non_empty = {name: labels for name, labels in vocabularies.items() if labels}
    if not non_empty:
        return []
    # The encoder drops the last category (index k), so unknown values encode as k zeros.
    encoder = OneHotEncoder(
        inputCols=[f"{name}_idx" for name in non_empty],
        outputCols=[f"{name}_ohe" for name in non_empty],
    )
    return [*indexers(non_empty), encoder]


def fit_encoder(
    df: DataFrame, spec: FeatureSpec = DURATION_FEATURES, weight_col: str | None = None
) -> PipelineModel:
    """Fit a pipeline that adds ``features``: unscaled numeric features followed by one-hot encoded categoricals."""
    vocabularies = learn_vocabularies(df, spec.categorical, weight_col)
    input_cols = [
        *spec.numeric,
        *(f"{name}_ohe" for name, labels in vocabularies.items() if labels),
    ]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return Pipeline(stages=[*_indicator_stages(vocabularies), assembler]).fit(df)


def _count_combinations(
    df: DataFrame, columns: Sequence[str], count_col: str
) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias(count_col))


def _build_category_index(combinations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return summed counts, ``category_index`` and vocabulary size (``width``) per ``slot`` and ``value``.

    Indices are assigned by descending ``fit_rows``. No single task has to hold all of a column's values, regardless
    of cardinality.
    """
    count_cols = combinations.drop(*columns).columns
    values = combinations.select(
        *count_cols, posexplode(array(*columns)).alias("slot", "value")
    )
    totals = values.groupBy("slot", "value").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )
    is_known = col("value").isNotNull() & (col("fit_rows") > 0)
    sort_keys = {"rarity": -col("fit_rows"), "spelling": col("value").cast("string")}
    ranked = running_total(
        totals.withColumns(sort_keys), is_known.cast("int"), list(sort_keys), ["slot"]
    )
    width = col("group_total").cast("int")
    index = when(is_known, col("running_total").cast("int") - 1).otherwise(width)
    return ranked.select(
        "slot",
        "value",
        index.alias("category_index"),
        width.alias("width"),
        *count_cols,
    )


def index_categories(
    fit_df: DataFrame, transform_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return every category in either input, with its index learned from ``fit_df`` and its row count in each input.

    The k known values are indexed from 0 as in :func:`learn_vocabularies`; nulls and unseen values get index k.
    """
    combinations = _count_combinations(fit_df, columns, "fit_rows").unionByName(
        _count_combinations(transform_df, columns, "applied_rows"),
        allowMissingColumns=True,
    )
    key_cols = [slot_name(columns).alias("column_name"), col("value").alias("category")]
    return _build_category_index(combinations, columns).select(
        *key_cols, "category_index", "fit_rows", "applied_rows"
    )


def _with_indicators(
    fit_df: DataFrame, transform_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a one-hot array ``<column>_ohe`` to ``transform_df``, with one entry per category in ``fit_df``."""
    index = materialize(
        _build_category_index(
            _count_combinations(fit_df, columns, "fit_rows"), columns
        ).drop("fit_rows")
    )
    widths = dict(index.select("slot", "width").distinct().collect())
    lookup = broadcast_if_small(index)

    def zeros(count: Column | int) -> Column:
        return array_repeat(lit(0.0), count)

    for slot, name in enumerate(columns):
        column_lookup = (
            lookup.filter(col("slot") == slot)
            .select("value", "category_index")
            .toDF(name, "_place")
        )
        position = col("_place")
        width = widths.get(slot, 0)
        one_hot = coalesce(
            concat(zeros(position), lit([1.0]), zeros(width - position - 1)),
            zeros(width),
        )
        transform_df = transform_df.join(column_lookup, name, "left").select(
            *transform_df.columns, one_hot.alias(f"{name}_ohe")
        )
    return transform_df


def encode_categories(
    fit_df: DataFrame, transform_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count and one-hot encode each distinct value combination in ``transform_df``, using categories from ``fit_df``."""
    encoded = _with_indicators(
        fit_df, _count_combinations(transform_df, columns, "row_count"), columns
    )
    return encoded.select(*columns, *(f"{name}_ohe" for name in columns), "row_count")


def feature_vectors(df: DataFrame, spec: FeatureSpec = DURATION_FEATURES) -> DataFrame:
    """Add ``features``, the :func:`fit_encoder` vector as a plain array, with encodings learned from ``df``."""
    numeric_features = array(*spec.numeric).cast("array<double>")
    vector = concat(
        numeric_features, *(f"{name}_ohe" for name in spec.categorical)
    ).alias("features")
    return _with_indicators(df, df, spec.categorical).select(*df.columns, vector)
