"""Read and write named tables in a JDBC database or as Parquet folders under a base path."""

import math
import os
import sys
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.names import quoted
from meterline.session import is_local, create_small_dataframe
from meterline.sources import files
from meterline.sources.incremental import ParquetTable
from meterline.sources.parquet import read_parquet, write_parquet
from meterline.sources.scratch import materialize, new_scratch_path, scratch_scope

SILVER_TABLE = "silver_data"
DEFAULT_CONNECTIONS = 8

# Reads are partitioned using a histogram. These set its bins per connection and the largest absolute value it covers.
_STEPS_PER_CONNECTION = 64
_LARGEST_SPLIT_VALUE = 1e300

_POSTGRESQL_OPTIONS = {
    "driver": "org.postgresql.Driver",
    "reWriteBatchedInserts": "true",
}
_DERBY_BULK_LOADING = {
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": str(2**20),
}

# Derby does not support NaN or infinity, so each is stored as a sentinel at the extremes of the finite double range.
_DERBY_SENTINELS = (
    (math.inf, sys.float_info.max),
    (-math.inf, -sys.float_info.max),
    (math.nan, math.nextafter(sys.float_info.max, 0)),
)


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database accessed through at most ``connections`` concurrent connections."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_rows: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, df: DataFrame, table: str, attempts: int = 3) -> None:
        """Overwrite ``table`` with ``df``.

        The whole cluster materializes ``df`` to scratch space once, so the connections only copy rows. Each connection
        commits independently, so a task that fails just after committing is retried and writes duplicates. The row
        count is therefore validated, and the write is retried on a mismatch.
        """
        with scratch_scope(df.sparkSession):
            materialized_df = materialize(self._storable(df))
            expected_count = materialized_df.count()
            for _ in range(attempts):
                self._write(materialized_df, table, "overwrite")
                [(actual_count,)] = self._ask(
                    df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
                )
                if actual_count == expected_count:
                    return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count} after {attempts} attempts"
        )

    def create(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Create an empty ``table`` if it does not exist."""
        self._write(create_small_dataframe(spark, [], schema), table, "ignore")

    def append_missing(self, df: DataFrame, table: str, key: str) -> None:
        """Insert the rows of ``df`` whose unique ``key`` is not in ``table``, creating the table if needed.

        Rows are staged in ``<table>_incoming``, then inserted atomically by a single statement.
        """
        spark = df.sparkSession
        staging_table = f"{table}_incoming"
        self.create(spark, table, df.schema)
        self.replace(df, staging_table)
        column_names = self._column_names(spark, table)
        target_cols = ", ".join(
            f'"{column_names[name.lower()]}"' for name in df.columns
        )
        source_cols = ", ".join(f'arrived."{name}"' for name in df.columns)
        key_col = f'known."{column_names[key.lower()]}"'
        anti_join = f'{staging_table} arrived LEFT JOIN {table} known ON {key_col} = arrived."{key}" WHERE {key_col} IS NULL'
        self._execute(
            spark,
            f"INSERT INTO {table} ({target_cols}) SELECT {source_cols} FROM {anti_join}",
        )

    def greatest(self, spark: SparkSession, table: str, column: str) -> object:
        """Return the maximum of ``column``, computed in the database, or None if it has no values."""
        name = self._column_names(spark, table)[column.lower()]
        return self._ask(spark, f'SELECT MAX("{name}") AS greatest_value FROM {table}')[
            0
        ][0]

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read ``table`` with predicate pushdown and column pruning.

        ``split_by`` names a numeric column (case-insensitive) used to partition the read evenly across connections.
        Null and non-finite values are included. Timestamps without a time zone are read as ``timestamp_ntz`` unless
        ``schema`` overrides the type.
        """
        options = {name: str(value) for name, value in self._options().items()}
        if schema:
            options["customSchema"] = schema.toDDL()
        predicates = split_by and self._even_parts(spark, table, split_by)
        return spark.read.jdbc(
            self.url, table, predicates=predicates or None, properties=options
        )

    def _even_parts(self, spark: SparkSession, table: str, split_by: str) -> list[str]:
        """Build balanced partition predicates from a database-side histogram. Return none for a constant column."""
        name = self._column_names(spark, table).get(split_by.lower())
        if name is None:
            raise ValueError(f"{table} has no column {split_by}")
        column = f'"{name}"'
        finite_clause = f"FROM {table} WHERE {column} BETWEEN {-_LARGEST_SPLIT_VALUE} AND {_LARGEST_SPLIT_VALUE}"
        [(low, high)] = self._ask(
            spark, f"SELECT MIN({column}) AS low, MAX({column}) AS high {finite_clause}"
        )
        if low == high or self.connections == 1:
            return []
        low, bin_width = float(low), float(high - low) / (
            _STEPS_PER_CONNECTION * self.connections
        )
        bins_query = f"SELECT FLOOR(({column} - ({low:e})) / {bin_width:e}) AS step {finite_clause}"
        histogram = sorted(
            self._ask(
                spark,
                f"SELECT step, COUNT(*) AS n FROM ({bins_query}) steps GROUP BY step",
            )
        )
        cum_counts = list(accumulate(count for _, count in histogram))
        end_bins = {
            bisect_left(cum_counts, cum_counts[-1] * i / self.connections)
            for i in range(1, self.connections)
        }
        bounds = [
            low + (float(histogram[index][0]) + 1) * bin_width
            for index in sorted(end_bins)
        ]
        range_predicates = [
            f"{column} >= {start} AND {column} < {stop}"
            for start, stop in zip(bounds, bounds[1:])
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *range_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def _column_names(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map lowercase column names to their exact names in ``table``."""
        return {name.lower(): name for name in self.read(spark, table).columns}

    def _storable(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(
            dbtable=table, numPartitions=self.connections, **self._options()
        )
        writer.mode(mode).save()

    def _ask(self, spark: SparkSession, query: str) -> list[Row]:
        return (
            spark.read.format("jdbc")
            .options(query=query, **self._options())
            .load()
            .collect()
        )

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement in its own transaction, using JDBC directly because Spark has no API for this."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self._options().items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def _options(self) -> dict[str, object]:
        credentials = {"user": self.user, "password": self.password}
        return {
            "url": self.url,
            "batchsize": self.batch_rows,
            "fetchsize": self.batch_rows,
            "preferTimestampNTZ": True,
            **(_POSTGRESQL_OPTIONS if self.url.startswith("jdbc:postgresql:") else {}),
            **{name: value for name, value in credentials.items() if value is not None},
            **self.options,
        }


@dataclass(frozen=True)
class EmbeddedDatabase(JdbcDatabase):
    """The embedded Derby database that ships with Spark, accessible only from this JVM.

    Non-finite values are encoded as three extreme finite doubles, so those sentinels cannot be stored as data.
    """

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        replacements = [
            (sentinel, _double_literal(value)) for value, sentinel in _DERBY_SENTINELS
        ]
        return _replace_doubles(
            super().read(spark, table, split_by, schema), replacements
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        error_expr = "raise_error('the embedded database cannot store the outermost finite doubles')"
        replacements = [
            (value, _double_literal(sentinel)) for value, sentinel in _DERBY_SENTINELS
        ]
        return _replace_doubles(
            df,
            [
                *replacements,
                *((sentinel, error_expr) for _, sentinel in _DERBY_SENTINELS),
            ],
        )


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"


def _replace_doubles(df: DataFrame, replacements: list[tuple[float, str]]) -> DataFrame:
    """Apply ``(value, SQL expression)`` replacements to every double column of ``df``."""
    when_clauses = " ".join(
        f"when {_double_literal(old)} then {new}" for old, new in replacements
    )

    def build_expr(column: str, dtype: str) -> str:
        return (
            f"case {column} {when_clauses} else {column} end as {column}"
            if dtype == "double"
            else column
        )

    return df.selectExpr(
        *(build_expr(quoted(name), dtype) for name, dtype in df.dtypes)
    )


@dataclass(frozen=True)
class FolderDatabase:
    """Tables stored as Parquet folders, for data too large for a database server."""

    path: str

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``df``."""
        write_parquet(df, files.join(self.path, table))

    def create(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Create an empty ``table`` if it does not exist."""
        path = files.join(self.path, table)
        if all(
            name.startswith(("_", ".")) for name in files.list_child_names(spark, path)
        ):
            ParquetTable(spark, path, schema).append(
                create_small_dataframe(spark, [], schema)
            )

    def append_missing(self, df: DataFrame, table: str, key: str) -> None:
        """Append the rows of ``df`` whose unique ``key`` is not in ``table``, creating the table if needed."""
        target_table = ParquetTable(
            df.sparkSession, files.join(self.path, table), df.schema
        )
        target_table.append(df.join(target_table.read(), key, "left_anti"))

    def greatest(self, spark: SparkSession, table: str, column: str) -> object:
        """Return the maximum of ``column``, or None if it has no values."""
        return self.read(spark, table).agg(F.max(column)).first()[0]

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read ``table``. ``split_by`` is ignored because Spark already splits file scans across tasks."""
        return read_parquet(spark, files.join(self.path, table), schema)


Database = JdbcDatabase | FolderDatabase


def open_database(
    address: str,
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> Database:
    """Return the database at ``address``, which is either a ``jdbc:`` URL or a folder path."""
    if connections < 1:
        raise ValueError(f"at least one connection is needed, not {connections}")
    is_jdbc_url = address.startswith("jdbc:")
    return (
        JdbcDatabase(address, user, password, connections)
        if is_jdbc_url
        else FolderDatabase(address)
    )


def database_from_environment(
    environment: Mapping[str, str] = os.environ,
) -> Database | None:
    """Return the database configured by environment variables, if any.

    Uses ``DATABASE_ADDRESS``, falling back to a PostgreSQL URL built from ``DATABASE_HOST``, ``DATABASE_PORT`` and
    ``DATABASE_NAME``. ``DATABASE_USER``, ``DATABASE_PASSWORD`` and ``DATABASE_CONNECTIONS`` apply to either.
    """
    address = environment.get("DATABASE_ADDRESS")
    host = environment.get("DATABASE_HOST")
    name = environment.get("DATABASE_NAME")
    if not address and (host or name):
        if not (host and name):
            raise ValueError("set both DATABASE_HOST and DATABASE_NAME")
        address = f"jdbc:postgresql://{host}:{environment.get('DATABASE_PORT') or 5432}/{name}"
    if not address:
        return None
    connections = int(environment.get("DATABASE_CONNECTIONS") or DEFAULT_CONNECTIONS)
    return open_database(
        address,
        environment.get("DATABASE_USER"),
        environment.get("DATABASE_PASSWORD"),
        connections,
    )


def scratch_database(spark: SparkSession) -> Database:
    """Create an empty temporary database for the lifetime of this application.

    Local sessions use an embedded database. Cluster executors cannot access one, so on a cluster the tables are
    stored as folders in the shared scratch space.
    """
    path = files.qualify_path(spark, new_scratch_path(spark, "database"))
    if not (is_local(spark) and path.startswith("file:")):
        return FolderDatabase(path)
    folder = path.removeprefix("file:")
    for name, value in {
        "derby.stream.error.file": f"{folder}.log",
        **_DERBY_BULK_LOADING,
    }.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
    # Disable predicate pushdown: Spark stores strings as CLOBs, which Derby cannot compare.
    return EmbeddedDatabase(
        f"jdbc:derby:{folder};create=true", options={"pushDownPredicate": "false"}
    )
