"""Model persistence.

Models are saved as standard Spark ML pipeline folders, readable with ``PipelineModel.load``. Spark clears a folder
before overwriting it, so a complete copy in ``<path>.standby`` is served while the overwrite is in progress.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession

from meterline.session import map_concurrently
from meterline.sources import files
from meterline.sources.parquet import read_parquet, write_parquet

_MODEL_PARTS = ("metadata", "stages", "metrics", "revision-", ".")

# Values of the standby state file during a save: either the standby copy is served or no model is available yet.
_STANDING_IN = "standing in"
_FIRST_SAVE = "first save"


def _get_standby_path(path: str, name: str) -> str:
    return files.join(f"{files.join(path)}.standby", name)


def find_serving_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest complete model, if any: ``path``, or its standby if a save is unfinished."""
    state = files.read_text(spark, _get_standby_path(path, "state"))
    if state == _STANDING_IN:
        return _get_standby_path(path, "model")
    return (
        str(path)
        if state != _FIRST_SAVE and files.exists(spark, files.join(path, "stages"))
        else None
    )


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    metrics: DataFrame | None = None,
) -> None:
    """Overwrite the model at ``path`` with ``model``, its encodings and optional ``metrics``.

    If the save is interrupted at any point, :func:`load_model` still finds either the previous model or the new one.
    Raises ValueError if the folder contains anything other than a model.
    """
    if unexpected_names := [
        name
        for name in files.list_child_names(spark, path)
        if not name.startswith(_MODEL_PARTS)
    ]:
        raise ValueError(
            f"{path} is not a model folder: it holds {unexpected_names[0]}"
        )

    def write_artifacts(folder: str) -> None:
        model.write().overwrite().save(folder)
        if metrics is not None:
            write_parquet(metrics, files.join(folder, "metrics"))

    serving_folder = find_serving_folder(spark, path)
    if serving_folder is None:
        files.write_text(spark, _get_standby_path(path, "state"), _FIRST_SAVE)
    elif serving_folder == str(path):
        write_artifacts(_get_standby_path(path, "model"))
        files.write_text(spark, _get_standby_path(path, "state"), _STANDING_IN)
    write_artifacts(str(path))
    files.write_text(spark, _get_standby_path(path, "state"), "idle")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path`` by :func:`save_model` or ``PipelineModel.save``."""
    folder = find_serving_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete model at {path}")
    paths = [
        files.join(folder, "stages", name)
        for name in files.list_child_names(spark, files.join(folder, "stages"))
    ]
    # Load stages concurrently: each needs several small Spark jobs, which PipelineModel.load would run sequentially.
    return PipelineModel(
        map_concurrently(
            spark,
            lambda stage: DefaultParamsReader.loadParamsInstance(stage, spark),
            paths,
        )
    )


def load_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Load the metrics saved with the model at ``path``."""
    folder = find_serving_folder(spark, path)
    if folder is None or not files.exists(spark, files.join(folder, "metrics")):
        raise FileNotFoundError(f"no model with metrics at {path}")
    return read_parquet(spark, files.join(folder, "metrics"))
