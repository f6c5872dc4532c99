"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Append ``parts`` to a base path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when the file or folder at ``path`` is rewritten or data is added or removed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_time = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{fs.makeQualified(hadoop_path)} {modified_time} {summary.getFileCount()} {summary.getLength()}"


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Return the schema in a Parquet file's footer as a string."""
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _resolve_hadoop_path(spark, path)[1]
    )
    return footer.getFileMetaData().getSchema().getFields().toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_text`, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Raise if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that this run named and created. Never pass a user-supplied path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or nested, because Spark clears the target before reading the source."""
    shorter, longer = sorted(
        (join(qualify_path(spark, path), "") for path in (source, target)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"cannot write to {target}: it overlaps {source}")
