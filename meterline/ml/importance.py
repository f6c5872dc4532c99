"""Permutation importance: the increase in model error when one feature is permuted across rows."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    first,
    floor,
    lead,
    lit,
    rand,
    sqrt,
    struct,
    when,
)

from meterline.ml.features import DURATION_FEATURES, FeatureSpec
from meterline.ml.scoring import predict
from meterline.operators.ordering import global_row_number
from meterline.operators.reshape import slot_name

_BLOCK_ROWS = 1_000
_TASK_ROWS = 1_000_000


def with_permuted_features(df: DataFrame, spec: FeatureSpec, seed: int) -> DataFrame:
    """Add ``donor``, a struct of the features of another randomly chosen row. Each row is used exactly once.

    Rows are assigned to random blocks, and features are cyclically shifted within each block in random order. This
    permutes the whole table with one balanced shuffle and no global row numbering.
    """
    row_count = df.count()
    num_blocks = max(1, row_count // _BLOCK_ROWS)
    num_partitions = min(
        num_blocks,
        max(df.sparkSession.sparkContext.defaultParallelism, row_count // _TASK_ROWS),
    )
    randomized = df.withColumns({"_draw": rand(seed), "_own": struct(*spec.inputs)})
    partitioned = randomized.withColumn(
        "_block", floor(col("_draw") * num_blocks)
    ).repartition(num_partitions, "_block")
    block_window = Window.partitionBy("_block").orderBy("_draw")
    donor = coalesce(lead("_own").over(block_window), first("_own").over(block_window))
    return partitioned.select(*df.columns, donor.alias("donor"))


def permutation_importance(
    model: PipelineModel,
    holdout: DataFrame,
    spec: FeatureSpec = DURATION_FEATURES,
    seed: int = 7,
) -> DataFrame:
    """Rank features by the increase in RMSE when each is permuted separately on the materialized ``holdout`` set."""
    features, slot = spec.inputs, col("slot")
    baseline_slot = len(features)
    variants = with_permuted_features(holdout, spec, seed).withColumn(
        "slot", explode(lit(list(range(baseline_slot + 1))))
    )
    permuted = variants.withColumns(
        {
            name: when(slot == i, col("donor")[name]).otherwise(col(name))
            for i, name in enumerate(features)
        }
    )
    error = col("prediction") - col(spec.label)
    rmse_by_slot = (
        predict(model, permuted)
        .groupBy("slot")
        .agg(sqrt(avg(error * error)).alias("shuffled_rmse"))
    )
    base_rmse = F.max(when(slot == baseline_slot, col("shuffled_rmse"))).over(
        Window.partitionBy()
    )
    return (
        rmse_by_slot.withColumn("base_rmse", base_rmse)
        .filter(slot < baseline_slot)
        .select(slot_name(features).alias("feature"), "base_rmse", "shuffled_rmse")
        .withColumn("importance", col("shuffled_rmse") - col("base_rmse"))
        .withColumn("importance_rank", global_row_number(desc("importance"), "feature"))
    )
