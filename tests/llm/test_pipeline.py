from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from meterline.llm import queries
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    replace_random_words,
    read_table_rows,
)


@pytest.fixture(scope="module")
def stage_results(spark, medium_data, tmp_path_factory):
    """Return the input and each stage's output for a corpus with injected edge cases and conflicting column names."""
    labels = dict(read_table_rows(medium_data, "labels", ["doc_id", "quality"]))
    rows = read_table_rows(medium_data)
    good_texts = [
        text.replace("\n", " ")
        for doc_id, text in rows
        if labels.get(doc_id) and len(text) > 3000
    ]
    unique_texts = [
        ". ".join(
            " ".join(reversed(sentence.lower().split())).capitalize()
            for sentence in text.split(". ")
        )
        for text in good_texts
    ]
    benchmark_text = read_table_rows(medium_data, "benchmark", ["text"])[0][0]
    injected_rows = [
        *[(2001, unique_texts[0])] * 2,
        (2002, replace_random_words(unique_texts[0], 0, 2)),
        (2003, f"{unique_texts[1]}\n{unique_texts[2]}"),
        (2004, f"{unique_texts[1]}\n{unique_texts[2]}"),
        (2005, f"{unique_texts[3]} {benchmark_text}"),
        (2006, unique_texts[4].replace(" ", "$$$ ")),
        (2007, None),
        (None, unique_texts[5]),
    ]
    injected_df = spark.createDataFrame(injected_rows, "doc_id bigint, text string")
    docs = queries.table(spark, medium_data, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs = docs.withColumns(
        {name: lit("kept") for name in ("score", "n_lines", "is_first", "contaminated")}
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp(name) / "rows")
        stage(spark, docs, medium_data).write.parquet(path)
        results[name] = docs = spark.read.parquet(path)
    return results


def test_each_stage_removes_expected_injected_rows(stage_results):
    remaining_ids = [
        collect_row_counts(docs.filter("doc_id > 2000 or doc_id is null"), "doc_id")
        for docs in stage_results.values()
    ]
    removed_ids = [
        sorted(doc_id for (doc_id,) in before - after)
        for before, after in zip(remaining_ids, remaining_ids[1:])
    ]
    assert removed_ids == [[2006, 2007], [2004], [2001, 2002], [2005], []]
    assert remaining_ids[-2] == Counter([(2001,), (2003,), (None,)])


def test_filter_stages_preserve_schema_and_most_documents(stage_results):
    docs, *filtered_dfs, packed_df = stage_results.values()
    for before, after in zip([docs, *filtered_dfs], filtered_dfs):
        assert (
            after.dtypes == docs.dtypes
            and 0.8 * before.count() < after.count() < before.count()
        )
    final_df = filtered_dfs[-1]
    assert set(
        collect_row_counts(final_df, "score", "n_lines", "is_first", "contaminated")
    ) == {("kept",) * 4}
    assert final_df.filter("n_chars != length(text)").count() == 0
    assert collect_row_counts(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(final_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
