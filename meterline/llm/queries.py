"""Queries that apply the operators to the corpus in a data directory, each taking ``(spark, data_dir)``.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``) and ``benchmark``
(``item_id``, ``text``). Results contain digests instead of texts, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from meterline.llm.decontamination import flag_contamination
from meterline.llm.jaccard_join import Similarity, near_duplicate_groups
from meterline.llm.line_dedup import remove_repeated_chunks
from meterline.llm.packing import pack_documents
from meterline.llm.quality import QualityModel, fit_quality_model, score_quality
from meterline.llm.secret_scan import DETECTORS, find_secrets
from meterline.llm.substring_dedup import remove_repeated_passages
from meterline.llm.suffix_dedup import remove_repeated_bytes
from meterline.sources import tables

GOOD_SCORE_THRESHOLD = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(tables.path(data_dir, name))


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``doc_id`` and ``text`` of all documents."""
    return table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_file(directory: str | None = None) -> str:
    """Return the path of the vocabulary used for packing. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model to the labels of ``docs``, excluding the holdout set."""
    return fit_quality_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = load_texts(spark, data_dir)
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and count each document's total and removed lines."""
    return remove_repeated_chunks(load_texts(spark, data_dir))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and longest overlap in tokens."""
    return flag_contamination(
        load_texts(spark, data_dir), table(spark, data_dir, "benchmark")
    ).drop("text")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(load_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong findings, and all spans as ``kind:start:end``.

    Strong findings are reported as the full match, so an assignment's span starts at the variable name.
    """
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_output_span(span: Column) -> Column:
        start = when(span.weak, span.start).otherwise(span.match_start).alias("start")
        other_fields = (span[name].alias(name) for name in ("end", "kind", "weak"))
        return struct(
            start, array_position(kinds, span.kind).alias("order"), *other_fields
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    findings = find_secrets(load_texts(spark, data_dir))
    return findings.withColumn(
        "secrets", sort_array(transform("secrets", to_output_span))
    ).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("secrets", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word windows that also occur at an earlier position."""
    normalized = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized, lit("")), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(load_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "longest_repeat")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking those with 90%+ Jaccard similarity on three-word shingles."""
    groups = near_duplicate_groups(
        load_texts(spark, data_dir), Similarity(words=3, percent=90)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of every piece."""
    return pack_documents(load_texts(spark, data_dir), tokenizer_file(), with_ids=False)
