"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Every stage except the last preserves the columns of ``docs``.

Run ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT`` to write one row per training sequence.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, length

from meterline.llm.corpus import filter_by_operator, stored
from meterline.llm.decontamination import flag_contamination
from meterline.llm.jaccard_join import near_duplicate_groups
from meterline.llm.line_dedup import remove_repeated_chunks
from meterline.llm.packing import assemble_sequences, pack_documents
from meterline.llm.quality import score_quality
from meterline.llm.queries import (
    GOOD_SCORE_THRESHOLD,
    train_quality_model,
    table,
    tokenizer_file,
)
from meterline.session import build_session
from meterline.sources.scratch import delete_materialized


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Drops null, empty and blank texts, or all documents if none is labelled."""
    model = train_quality_model(spark, docs, sf_dir)
    return filter_by_operator(
        docs, lambda df: score_quality(df, model), col("score") >= GOOD_SCORE_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and recompute ``n_chars`` if present.

    Documents with every line removed are dropped. Documents that had no lines are left unchanged.
    """
    cleaned = filter_by_operator(
        docs,
        remove_repeated_chunks,
        expr("n_lines_removed = 0 or n_lines_removed < n_lines"),
    )
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group and drop duplicate rows.

    Documents are grouped at 80% Jaccard similarity of five-word shingles. Texts without words never match and are kept.
    """
    first_docs = filter_by_operator(docs, near_duplicate_groups, col("is_first"))
    has_duplicate_ids = (
        docs.groupBy("doc_id").agg(count("*").alias("rows")).filter("rows > 1").count()
        > 0
    )
    return (
        first_docs.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids
        else first_docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    benchmark = table(spark, sf_dir, "benchmark")
    return filter_by_operator(
        docs, lambda df: flag_contamination(df, benchmark), ~col("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Returns each document segment with its token ids and position."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write the sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
