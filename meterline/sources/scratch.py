"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterline.session import is_local
from meterline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_scope_paths: ContextVar[list[str] | None] = ContextVar("scope_paths", default=None)
_materialized: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``, which is optional only for local sessions."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return "file:" + tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder under the shared root, created on first use and deleted on exit."""
    sc = spark.sparkContext
    cache_key = (sc.applicationId, spark.conf.get(SHARED_FOLDER_SETTING, None))
    with _lock:
        if cache_key not in _application_folders:
            folder = files.join(get_shared_root(spark), f"meterline-{uuid.uuid4().hex}")
            files.create_temp_folder(spark, folder)
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(files.join(folder, "checkpoints"))
            _application_folders[cache_key] = folder
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's folder."""
    path = files.join(
        get_application_folder(spark), f"{prefix}-{uuid.uuid4().hex[:16]}"
    )
    if (tracked_paths := _scope_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths that this thread allocated inside the block.

    Use this for work that writes its results elsewhere, such as a streaming micro-batch.
    """
    tracked_paths: list[str] = []
    token = _scope_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in tracked_paths:
            files.remove_owned_folder(spark, path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to scratch space with the given Parquet options and read it back.

    Subsequent reads return the same rows in the same order, even after executor loss.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**options).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def materialize_in_buckets(
    df: DataFrame, num_buckets: int, keys: Sequence[str], **options: str
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that a join on ``keys`` shuffles only the other side.

    Each task writes one file per bucket it has rows for, so ``df`` should be partitioned by ``keys`` into a multiple
    of ``num_buckets``. Spark tracks bucketing only in its catalog, so a table is created and dropped once resolved.
    """
    spark = df.sparkSession
    table_name = f"meterline_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "rows")
    try:
        df.write.options(**options).bucketBy(num_buckets, *keys).saveAsTable(
            table_name, format="parquet", path=path
        )
        materialized_df = spark.table(table_name)
    finally:
        spark.sql(f"drop table if exists {table_name}")
    _materialized[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized.pop(df, None):
            files.remove_owned_folder(df.sparkSession, path)
