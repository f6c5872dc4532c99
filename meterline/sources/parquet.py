"""Read and overwrite whole Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from meterline.functions.names import quoted

_DEFAULT_TASK_BYTES = 64 * 2**20

# Approximate ratio of shuffle size to Parquet size for trip data.
_SHUFFLE_EXPANSION_FACTOR = 3


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder. An explicit schema skips inference and matches names case-insensitively."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(str(path))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs of ``df`` from plan statistics, without scanning them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition ``df`` for a partitioned write: one task for a small partition, several for a large one.

    The rebalance hint targets the default task size, so with too little data to use every core, one task would write
    all small partitions sequentially. Such inputs are range-partitioned into one range per core instead.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        not partition_by
        or _SHUFFLE_EXPANSION_FACTOR * estimate_input_bytes(df)
        >= parallelism * _DEFAULT_TASK_BYTES
    ):
        return df.hint("rebalance", *partition_by)
    tagged_df = df.withColumn("_from", spark_partition_id())
    return tagged_df.repartitionByRange(parallelism, *partition_by, "_from").drop(
        "_from"
    )


def write_parquet(
    df: DataFrame, path: str, files: int | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the dataset at ``path`` and return a DataFrame that reads it back.

    ``files`` distributes the rows evenly across that many files, and ``partition_by`` partitions the output by those
    columns. If neither is set, there is no shuffle.
    """
    if files is not None and partition_by:
        raise ValueError("choose either a file count or partition columns")
    if files is not None and files < 1:
        raise ValueError(f"the file count must be at least 1, not {files}")
    if partition_by:
        writer = rebalance_for_write(df, partition_by).write.partitionBy(*partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            str(path)
        )
        return read_parquet(df.sparkSession, path, df.schema).selectExpr(
            *map(quoted, df.columns)
        )
    writer = (
        df.repartition(files).write.option("maxRecordsPerFile", 0)
        if files
        else df.write
    )
    writer.mode("overwrite").parquet(str(path))
    return read_parquet(df.sparkSession, path, df.schema)
