"""Gradient-boosted trees fitted on pre-aggregated trips.

Trees split on binned values, and under squared error they need only the count and mean label of rows with identical
binned features. Trips are therefore aggregated once into cells, one per combination of bins and categories, and Spark
ML trains on the cells weighted by row count. This produces the same trees as training on the binned rows, while the
250 passes of a fit scan a table that grows more slowly than the trip count. When the cell table is itself large, those
passes scan compact blocks of cells instead; see :mod:`meterline.ml.block_boosting`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, StringIndexerModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, sqrt, var_pop

from meterline.ml.block_boosting import boost
from meterline.ml.features import DURATION_FEATURES, FeatureSpec, fit_encoder
from meterline.ml.splitting import SEED
from meterline.ml.trees import MAX_DEPTH, get_feature_encoding
from meterline.operators.quantiles import quantiles_from_counts, count_values
from meterline.operators.reshape import melt
from meterline.sources.scratch import materialize

_WEIGHT_COLUMN = "cell_rows"
_VARIANCE_COLUMN = "cell_variance"

# (min, max) cells per task: fewer are not worth the task overhead, and more cause memory pressure.
_CELLS_PER_TASK = (20_000, 1_000_000)

# Cell count at which the savings from block aggregation outweigh the cost of running every pass in Python workers.
BLOCKS_FROM_CELLS = 250_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting with squared error loss."""

    trees: int = 50
    max_depth: int = 5
    step: float = 0.1
    bins: int = 32
    seed: int = SEED


DEFAULT_BOOSTING = Boosting()


def fit_bins(df: DataFrame, columns: Sequence[str], bins: int) -> Bucketizer:
    """Fit a ``Bucketizer`` that adds ``<column>_bin``, with at most ``bins`` bins per column.

    Bin edges are quantiles with each value weighted by the square root of its count. Ordinary quantiles would spend
    nearly all bins on one common value, such as a toll of zero, and leave a single bin for all long trips.
    """
    counts = count_values(melt(df, columns), ["slot"], "value")
    # Quantiles need integer weights; scaling keeps small counts distinct after rounding.
    damped_counts = counts.withColumn("frequency", ceil(16 * sqrt("frequency")))
    probabilities = {f"edge_{step}": step / bins for step in range(1, bins)}
    quantiles = {
        slot: edges
        for slot, *edges in quantiles_from_counts(
            damped_counts, ["slot"], "value", probabilities
        ).collect()
    }

    def build_splits(values: Sequence[float | None]) -> list[float]:
        # Bins include their lower edge, so place each edge just above the previous bin's largest value.
        edges = {
            math.nextafter(value, math.inf) for value in values if value is not None
        }
        return [-math.inf, *(sorted(filter(math.isfinite, edges)) or [0.0]), math.inf]

    return Bucketizer(
        splitsArray=[
            build_splits(quantiles.get(slot, ())) for slot in range(len(columns))
        ],
        inputCols=list(columns),
        outputCols=[f"{name}_bin" for name in columns],
    )


def _aggregate_cells(
    df: DataFrame, bucketizer: Bucketizer, spec: FeatureSpec
) -> tuple[DataFrame, int]:
    """Return each cell's row count, label mean and label variance in deterministic order, and the number of cells."""
    # Clear the column metadata so that trees treat bin indices as ordered rather than categorical.
    bins = [col(name).alias(name, metadata={}) for name in bucketizer.getOutputCols()]
    keys = [*bucketizer.getOutputCols(), *spec.categorical]
    cells = materialize(
        bucketizer.transform(df)
        .groupBy(*bins, *spec.categorical)
        .agg(
            count("*").alias(_WEIGHT_COLUMN),
            var_pop(spec.label).alias(_VARIANCE_COLUMN),
            avg(spec.label).alias(spec.label),
        )
    )
    num_cells = cells.count()
    if num_cells == 0:
        raise ValueError("there are no rows to fit or evaluate a model on")
    if num_cells == 1:
        # Spark ML requires at least two rows; duplicating the row leaves the means unchanged.
        cells = cells.union(cells)
    min_cells, max_cells = _CELLS_PER_TASK
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(math.ceil(num_cells / min_cells), cores), math.ceil(num_cells / max_cells)
    )
    return (
        cells.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
        num_cells,
    )


def fit_boosted(
    train: DataFrame,
    spec: FeatureSpec = DURATION_FEATURES,
    settings: Boosting = DEFAULT_BOOSTING,
) -> PipelineModel:
    """Fit bins, encoders and trees on ``train`` and return them as one pipeline of standard Spark ML stages."""
    if not spec.numeric:
        raise ValueError("the model needs at least one numeric feature")
    bucketizer = fit_bins(train, spec.numeric, settings.bins)
    cells, num_cells = _aggregate_cells(train, bucketizer, spec)
    encoder = fit_encoder(
        cells, replace(spec, numeric=bucketizer.getOutputCols()), _WEIGHT_COLUMN
    )
    booster = GBTRegressor(
        labelCol=spec.label,
        weightCol=_WEIGHT_COLUMN,
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step,
        maxBins=settings.bins,
        seed=settings.seed,
    )
    if num_cells >= BLOCKS_FROM_CELLS and 0 < settings.max_depth <= MAX_DEPTH:
        indexers = [
            stage for stage in encoder.stages if isinstance(stage, StringIndexerModel)
        ]
        gbt_model = boost(
            booster,
            PipelineModel(indexers).transform(cells),
            get_feature_encoding(bucketizer, indexers),
        )
        return PipelineModel([bucketizer, *encoder.stages, gbt_model])
    # Checkpoint to truncate the lineage shipped with the many short tasks and avoid recomputation after executor loss.
    examples = (
        encoder.transform(cells)
        .select("features", spec.label, _WEIGHT_COLUMN)
        .checkpoint()
    )
    return PipelineModel([bucketizer, *encoder.stages, booster.fit(examples)])


def staged_rmse(
    model: PipelineModel, df: DataFrame, spec: FeatureSpec = DURATION_FEATURES
) -> list[float]:
    """Return the RMSE on ``df`` after each boosting iteration.

    The MSE decomposes into the error on the cell means plus the within-cell variance, so only cells are scored.
    """
    bucketizer, *encoder_stages, gbt_model = model.stages
    cells, _ = _aggregate_cells(df, bucketizer, spec)
    within_variance = cells.agg(
        F.sum(col(_WEIGHT_COLUMN) * col(_VARIANCE_COLUMN)) / F.sum(_WEIGHT_COLUMN)
    ).first()[0]
    staged_cell_mse = gbt_model.evaluateEachIteration(
        PipelineModel(encoder_stages).transform(cells), "squared"
    )
    return [math.sqrt(mse + within_variance) for mse in staged_cell_mse]
