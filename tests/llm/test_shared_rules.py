"""Contract tests for all operators: edge-case rows, column name conflicts, empty tables and Python UDF usage."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from meterline.llm import corpus, queries
from meterline.llm.decontamination import flag_contamination
from meterline.llm.fingerprints import compare_versions
from meterline.llm.jaccard_join import near_duplicate_groups
from meterline.llm.line_dedup import remove_repeated_chunks
from meterline.llm.packing import pack_documents
from meterline.llm.quality import QualityModel, score_quality
from meterline.llm.secret_scan import find_secrets
from meterline.llm.substring_dedup import remove_repeated_passages
from meterline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    create_documents_df,
    generate_text,
)


def contamination(docs):
    return flag_contamination(
        docs,
        create_documents_df(
            docs.sparkSession, [(None, generate_text("item", 20))]
        ).toDF("item_id", "text"),
    )


OPERATORS = {
    "quality": lambda docs: score_quality(docs, QualityModel()),
    "lines": remove_repeated_chunks,
    "contamination": contamination,
    "bytes": remove_repeated_bytes,
    "secrets": find_secrets,
    "passages": remove_repeated_passages,
    "groups": near_duplicate_groups,
    "fingerprints": lambda docs: compare_versions(docs, "text", "text"),
}
CONFLICTING_COLUMN_NAMES = [
    "id",
    "variant",
    "count",
    "spans",
    "start",
    "size",
    "node",
    "cut",
    "first",
    "carried_0",
    "a.b c",
]
ROWS = [
    (1, generate_text(1, 60)),
    (1, generate_text(1, 60)),
    (1, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (None, None),
    (2, ""),
    (3, None),
]


def add_conflicting_columns(docs):
    return docs.select(
        "*",
        *(
            when(col("doc_id") == 1, name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_conflicting_columns(spark, name):
    docs = add_conflicting_columns(create_documents_df(spark, ROWS))
    result = OPERATORS[name](docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.collect()
    assert Counter(row[: len(docs.columns)] for row in rows) == Counter(
        map(tuple, docs.collect())
    )
    assert len({str(row) for row in rows}) == len(set(ROWS))


def test_output_column_overwrites_input_column_with_same_name(spark):
    scored_df = score_quality(
        create_documents_df(spark, [(1, "Text.")]).withColumn("SCORE", lit("old")),
        QualityModel(),
    )
    assert (
        scored_df.columns == ["doc_id", "text", "SCORE", "line_scores"]
        and scored_df.first()[2] == 0.5
    )


def test_packing_ignores_other_columns(spark):
    docs = add_conflicting_columns(create_documents_df(spark, ROWS)).withColumn(
        "length", lit("long")
    )
    packed_df = pack_documents(docs, queries.tokenizer_file(), capacity=512)
    assert collect_row_counts(packed_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in ROWS
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.line_dedup,
        queries.contamination,
        queries.suffix_dedup,
        queries.secret_scan,
        queries.substring_dedup,
        queries.packed_pieces,
        queries.jaccard_components,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path, [])).collect() == []


@pytest.mark.parametrize("name", ["lines", "contamination", "secrets", "fingerprints"])
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, name
):
    captured_dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda df, **options: captured_dfs.append(df) or materialize(df, **options),
    )
    captured_dfs.append(OPERATORS[name](create_documents_df(spark, ROWS)))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
