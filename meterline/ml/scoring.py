"""Score DataFrames with a fitted model."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoderModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterline.ml.trees import (
    MAX_DEPTH,
    FeatureEncoding,
    bins_are_ordered,
    build_prediction_column,
    get_feature_encoding,
)

_POST_ENCODING_STAGE_TYPES = [OneHotEncoderModel, VectorAssembler, GBTRegressionModel]


def _get_supported_encoding(model: PipelineModel) -> FeatureEncoding | None:
    """Return the feature encoding if ``model`` is a shallow GBT on only binned and one-hot features, else None."""
    stage_types = [type(stage) for stage in getattr(model, "stages", ())]
    if stage_types != [
        Bucketizer,
        *[StringIndexerModel] * stage_types.count(StringIndexerModel),
        *_POST_ENCODING_STAGE_TYPES,
    ]:
        return None
    bucketizer, *indexers, encoder, assembler, booster = model.stages
    if not (bucketizer.isSet("splitsArray") and encoder.isSet("inputCols")):
        return None
    encoding = get_feature_encoding(bucketizer, indexers)
    is_supported = (
        encoder.getInputCols() == [stage.getOutputCol() for stage in indexers]
        and assembler.getInputCols()
        == [*bucketizer.getOutputCols(), *encoder.getOutputCols()]
        and bucketizer.getHandleInvalid() == assembler.getHandleInvalid() == "error"
        and booster.numFeatures == len(encoding.slots)
        and booster.getMaxDepth() <= MAX_DEPTH
        and bins_are_ordered(booster, encoding)
    )
    return encoding if is_supported else None


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction as ``output_col``, without rounding, clamping or intermediate columns.

    Unseen and null categories are scored, but null or NaN numeric features raise an error. Shallow boosted trees use
    vectorized scoring, without feature vectors. This matches ``model.transform`` up to floating-point summation error.
    """
    if encoding := _get_supported_encoding(model):
        encoded = PipelineModel(
            model.stages[: -len(_POST_ENCODING_STAGE_TYPES)]
        ).transform(df)
        return encoded.select(
            *df.columns,
            build_prediction_column(model.stages[-1], encoding).alias(output_col),
        )
    return model.transform(df).select(
        *df.columns, col("prediction").alias(output_col, metadata={})
    )
