from itertools import product

import numpy as np
import pytest

from meterline.llm import queries
from meterline.llm.quality import (
    QualityModel,
    fit_quality_model,
    forward_backward,
    score_quality,
)
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    create_documents_df,
    read_table_rows,
)


@pytest.fixture(scope="module")
def quality_model(spark, medium_data):
    return queries.train_quality_model(
        spark, queries.load_texts(spark, medium_data), medium_data
    )


@pytest.fixture(scope="module")
def labels(medium_data):
    return dict(read_table_rows(medium_data, "labels", ["doc_id", "quality"]))


def test_forward_backward_marginals_match_brute_force():
    evidence = np.random.default_rng(0).normal(0, 2, 12)
    offsets = np.array([0, 1, 1, 8, 12])
    coupling = 1.3
    odds = np.exp(evidence + sum(forward_backward(evidence, coupling, offsets)))
    for start, stop in [(0, 1), (1, 8), (8, 12)]:
        label_sequences = np.array(list(product([0, 1], repeat=stop - start)))
        weights = np.exp(
            label_sequences @ evidence[start:stop]
            - coupling * np.abs(np.diff(label_sequences)).sum(1)
        )
        assert (odds / (1 + odds))[start:stop] == pytest.approx(
            weights @ label_sequences / weights.sum()
        )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, labels, tmp_path
):
    scores_df = queries.quality_scores(spark, medium_data)
    held_out = {
        row.doc_id: row.predicted
        for row in scores_df.collect()
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        >= 0.97
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    assert collect_row_counts(
        queries.quality_scores(
            spark,
            write_data_dir(tmp_path, read_table_rows(medium_data), flipped_labels),
        )
    ) == collect_row_counts(scores_df)


def test_lines_are_scored_individually_and_weighted_by_length(
    spark, medium_data, labels, quality_model
):
    lines = [
        line
        for doc_id, text in read_table_rows(medium_data)
        if labels.get(doc_id)
        for line in text.split("\n")
    ]
    good_lines = [line for line in lines if len(line) > 300][:4]
    # Corrupt the last two lines with synthetic noise.
    mixed_lines = [
        *good_lines[:2],
        "",
        good_lines[2].replace(" ", "$$$ "),
        good_lines[3].replace(" ", "### "),
    ]
    row = score_quality(
        create_documents_df(spark, [(1, "\n".join(mixed_lines))]), quality_model
    ).first()
    assert [round(score) for score in row.line_scores] == [1, 1, 0, 0]
    assert row.score == pytest.approx(
        np.average(
            row.line_scores,
            weights=[len(line.encode()) for line in mixed_lines if line],
        )
    )


def test_score_depends_only_on_document_text(spark, medium_data, quality_model):
    rows = read_table_rows(medium_data)[:40]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, " \n "),
        (-4, "x\n" * 30_000),
        (-5, "é" * 10**6),
    ]
    single_partition_scores = dict(
        score_quality(create_documents_df(spark, rows * 2, 1), quality_model)
        .select("doc_id", "score")
        .collect()
    )
    multi_partition_scores = dict(
        score_quality(create_documents_df(spark, rows, 7), quality_model)
        .select("doc_id", "score")
        .collect()
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores) and all(
        0 <= score <= 1 for score in multi_partition_scores.values()
    )
    assert [multi_partition_scores[doc_id] for doc_id in (-1, -2, -3)] == [0, 0, 0]


def test_fit_ignores_invalid_labels_and_accepts_single_class(spark):
    docs = create_documents_df(
        spark, [(1, "A fine line."), (2, "Another one."), (3, None), (None, "No id.")]
    )
    invalid_labels_df = spark.createDataFrame(
        [(1, None), (2, 0), (2, 1), (3, 1), (None, 1), (9, 1)],
        "doc_id long, quality int",
    )
    assert fit_quality_model(docs, invalid_labels_df) == QualityModel()
    model = fit_quality_model(
        docs, invalid_labels_df.filter("quality = 1"), max_documents=2
    )
    assert score_quality(docs, model).filter("doc_id = 2").first().score > 0.5
