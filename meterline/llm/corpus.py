"""Shared Spark-side helpers: document keys, materialization and column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    transform,
    when,
    xxhash64,
)

from meterline.operators.joins import broadcast_if_small
from meterline.sources.parquet import estimate_input_bytes
from meterline.sources.scratch import materialize, materialize_in_buckets

# Composite key that identifies and orders documents. Neither column is ever null.
KEY = ["id", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

# Used only to choose bucket counts; it does not affect results.
BYTES_PER_WORD = 6

# Steps that read less than this defer shuffle file cleanup to a later step.
_MIN_BYTES_TO_FREE = 4 * 2**20

# Approximate per-row overhead in a join, excluding text. Including it keeps shards of very short texts small too.
ROW_BYTES = 64

# Target size of the rows that one task joins to their findings. Spark allows at most 100,000 buckets per table.
_SHARD_BYTES = 16 * 2**20
_MAX_SHARDS = 2**16


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the key, ``doc_id`` and non-null ``text``, with the input columns under positional aliases.

    The aliases prevent name collisions between operator and input columns. :func:`restore_columns` reverses this.
    """
    aliases = [f"carried_{index}" for index in range(len(docs.columns))]
    names = [name.lower() for name in docs.columns]
    if missing := {"doc_id", "text"}.difference(names):
        raise ValueError(f"the documents lack the columns {sorted(missing)}")
    doc_id = col(aliases[names.index("doc_id")]).cast("long")
    raw_text = col(aliases[names.index("text")]).cast("string")
    text = coalesce(raw_text, lit(""))
    key_cols = [
        coalesce(doc_id, lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text).alias("variant"),
    ]
    doc_cols = [
        doc_id.alias("doc_id"),
        text.alias("text"),
        raw_text.isNotNull().alias("has_text"),
    ]
    return docs.toDF(*aliases).select(*key_cols, *doc_cols, *aliases)


def to_compact_keyed_rows(docs: DataFrame) -> DataFrame:
    """Apply :func:`to_keyed_rows`, setting the variant to 0 for unique ids to reduce shuffle size."""
    rows = to_keyed_rows(docs)
    duplicate_ids = rows.groupBy("id").count().filter("count > 1")
    joined = rows.join(broadcast_if_small(materialize(duplicate_ids)), "id", "left")
    return joined.withColumn(
        "variant", when(col("count") > 1, col("variant")).otherwise(0)
    ).drop("count")


def drop_text_copy(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop the passthrough text column from the keyed ``rows`` of ``docs``; :func:`restore_columns` never reads it."""
    return rows.drop(
        *(
            f"carried_{index}"
            for index, name in enumerate(docs.columns)
            if name.lower() == "text"
        )
    )


def restore_columns(rows: DataFrame, docs: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns of ``docs`` from its keyed ``rows``. ``outputs`` replace same-named ones or are appended."""
    names = [name.lower() for name in docs.columns]
    # Reading the text from the keyed column lets Spark prune the passthrough copy before any shuffle.
    overrides = {
        **outputs,
        "text": when(col("has_text"), outputs.get("text", col("text"))),
    }
    restored_cols = [
        overrides.get(name.lower(), col(f"carried_{index}")).alias(name)
        for index, name in enumerate(docs.columns)
    ]
    return rows.select(
        *restored_cols,
        *(column.alias(name) for name, column in outputs.items() if name not in names),
    )


def join_findings(
    rows: DataFrame, findings: DataFrame, how: str = "inner", sharded: bool = False
) -> DataFrame:
    """Join keyed rows to per-document findings, using the same join strategy regardless of data size.

    Findings grow with the corpus, and their compressed size is too unreliable an estimate for auto-broadcast.
    If the rows are ``sharded``, each task hash-joins only its own shard's findings, which avoids sorting the texts.
    """
    return rows.join(findings.hint("shuffle_hash" if sharded else "merge"), KEY, how)


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply ``operator`` and filter on ``condition``, keeping its output text and only the columns of ``docs``.

    Other columns are temporarily aliased so that operator outputs with the same name do not overwrite them.
    """
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .filter(condition)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def to_doc_id(id_col: str = "id") -> Column:
    """Convert a key id back to ``doc_id``, mapping the sentinel to null."""
    return nullif(col(id_col), lit(NULL_ID_SENTINEL))


def stored(df: DataFrame, num_shards: int | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and free its shuffle files.

    Spark removes shuffle files only after their plan is garbage collected, which can take many steps. It
    also keeps a reference to the latest plan, so a trivial query is run first to replace it.

    With ``num_shards``, rows partitioned by key into a multiple of that number keep their partitioning, so
    :func:`join_findings` shuffles only the findings.
    """
    if num_shards:
        result = materialize_in_buckets(df, num_shards, KEY, compression="zstd")
    else:
        result = materialize(df, compression="zstd")
    if estimate_input_bytes(df) >= _MIN_BYTES_TO_FREE:
        df.sparkSession.sql("values 1").collect()
        df.sparkSession._jvm.System.gc()
    return result


def total_text_bytes(rows: DataFrame, row_overhead: int = 0) -> int:
    """Return the total text size in bytes, plus ``row_overhead`` per row. Used to choose bucket counts."""
    return rows.agg(F.sum(octet_length("text") + row_overhead)).first()[0] or 0


def shard_count(spark: SparkSession, size: int) -> int:
    """Return the shard count for ``size`` bytes: a power of two, so shards can be coalesced without a shuffle."""
    target_shards = max(size // _SHARD_BYTES + 1, spark.sparkContext.defaultParallelism)
    return min(2 ** (target_shards - 1).bit_length(), _MAX_SHARDS)


def shard_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Shuffle keyed rows once into materialized shards. Return them with the byte size that set the shard count."""
    size = total_text_bytes(rows, ROW_BYTES)
    num_shards = shard_count(rows.sparkSession, size)
    return stored(rows.repartition(num_shards, *KEY), num_shards), size


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In a lambda, Spark would re-evaluate it at every reference."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array, or an empty array if it has no elements."""
    return transform(array, lambda _, index: index)


def map_adjacent_boundaries(
    boundaries: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``body(start, stop)`` to each adjacent pair in a non-empty array of boundaries."""
    return let(
        boundaries,
        lambda positions: transform(
            F.slice(positions, 2, F.size(positions)),
            lambda stop, index: body(positions[index], stop),
        ),
    )
