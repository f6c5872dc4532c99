"""Read trip files with schema drift. A fixed schema would drop extra columns and fill missing ones with nulls."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType

from meterline.functions.names import quoted
from meterline.operators.layout import conform_trips
from meterline.schemas import INT, LONG, TRIP_SCHEMA
from meterline.session import map_concurrently
from meterline.sources import files

_FOOTER_THREADS = 32
_INT_COLUMNS = {field.name for field in TRIP_SCHEMA if field.dataType == INT}


def _scan_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema, reading only the Parquet footers."""
    default_df = spark.read.schema(TRIP_SCHEMA).parquet(*paths)
    uris = [unquote(uri) for uri in default_df.inputFiles()]
    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        uris,
        map_concurrently(
            spark, partial(files.parquet_layout, spark), uris, _FOOTER_THREADS
        ),
    ):
        paths_by_schema[schema].append(escape_glob(path))
    if len(paths_by_schema) == 1:
        return [spark.read.parquet(*paths)]
    return [spark.read.parquet(*group) for group in paths_by_schema.values()] or [
        default_df
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _conform_scan(df: DataFrame) -> DataFrame:
    code_fields = [field for field in df.schema if field.name.lower() in _INT_COLUMNS]
    cast_df = df.withColumns(
        {
            field.name: df[field.name].cast(INT)
            for field in code_fields
            if field.dataType == LONG
        }
    )
    has_fractional_codes = any(
        isinstance(field.dataType, FractionalType) for field in code_fields
    )
    extra_cols = [
        quoted(name)
        for name in df.columns
        if name.lower() not in (*TRIP_SCHEMA.names, "lost_values")
    ]
    try:
        trips_df = conform_trips(
            df if has_fractional_codes else cast_df, carry=extra_cols
        )
    except ValueError as error:
        raise ValueError(
            f"cannot take in {unquote(df.inputFiles()[0])}: {error}"
        ) from None
    return trips_df if has_fractional_codes else trips_df.drop("lost_values")


def read_trip_files(
    spark: SparkSession,
    paths: Sequence[str],
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read Parquet files or folders, returning the trip columns followed by extra columns found in any file.

    Files are grouped by schema, and each group goes through ``preprocess`` and :func:`conform_trips`. A missing column
    with no default fails immediately, with an error naming an affected file. Groups that store codes in fractional
    types also get a ``lost_values`` column; in other groups, a code that overflows 32 bits is an error.
    """
    conformed_dfs = [
        _conform_scan(preprocess(df))
        for df in _scan_by_schema(spark, [str(path) for path in paths])
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), conformed_dfs
    )
