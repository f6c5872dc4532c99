import hashlib
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest

from meterline.llm import corpus, queries, substring_dedup
from meterline.llm.repeated_keys import BucketConfig, repeated_keys
from meterline.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    WORD_PATTERN,
    collect_row_counts,
    write_data_dir,
    create_documents_df,
    generate_text,
    get_shuffle_columns,
    read_table_rows,
    stored_shuffles,
    generate_duplicate_corpus,
)
from tests.support import get_physical_plan


def brute_force_dedup(rows, window=20):
    """Return the word count and retained words for each distinct row, keyed by document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        words, removed_positions = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        results[doc_id] = len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return results


def compute_expected_digests(rows):
    results = brute_force_dedup(rows)
    return Counter(
        (
            doc_id,
            word_count,
            word_count - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, _ in rows
        for word_count, retained_words in [results[doc_id]]
    )


def test_query_matches_brute_force_on_sample_edge_case_and_duplicate_rows(
    spark, small_data, tmp_path
):
    rows = generate_duplicate_corpus() + read_table_rows(small_data)
    rows += [rows[17], rows[17], rows[40]]
    assert collect_row_counts(
        queries.substring_dedup(spark, write_data_dir(tmp_path, rows)).drop(
            "longest_repeat"
        )
    ) == compute_expected_digests(rows)


@pytest.mark.parametrize("window", [1, 7, 8])
def test_custom_windows_with_small_buckets_and_extra_shuffle_rounds(spark, window):
    rows = generate_duplicate_corpus(2)[:-1]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows),
        window,
        longest=window,
        buckets=BucketConfig(700, 3),
    )
    actual = {
        row.doc_id: (row.n_words, WORD_PATTERN.findall(row.text or ""))
        for row in deduped_df.collect()
    }
    assert actual == brute_force_dedup(rows, window)


def test_window_doubling_reports_longest_repeated_window_and_preserves_whitespace(
    spark,
):
    long_text = generate_text("long", 159)
    short_text = generate_text("short", 20)
    rows = [
        (1, long_text),
        (2, f"head\n\n{long_text}  tail\n"),
        (3, short_text),
        (None, f"{short_text} end"),
        (5, generate_text("short", 19)),
    ]
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    }
    assert {doc_id: row.longest_repeat for doc_id, row in actual.items()} == {
        1: 80,
        2: 80,
        3: 20,
        None: 20,
        5: 0,
    }
    assert (actual[2].text, actual[2].removed, actual[None].text) == (
        "head\n\ntail\n",
        [(1, 160)],
        "end",
    )


def test_shared_passage_is_retained_once_across_texts_with_same_id(spark):
    shared = generate_text("shared", 25)
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, [(1, f"a {shared}"), (1, f"b {shared}")])
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 25]


def test_text_column_is_shuffled_once_when_merging_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "_SHARD_BYTES", 2000)
    rows = [(doc_id, generate_text(doc_id % 70, 90)) for doc_id in range(75)]
    with stored_shuffles() as shuffles:
        result = queries.substring_dedup(spark, write_data_dir(tmp_path, rows))
    (text_shuffle_columns,) = [
        columns
        for columns in shuffles + get_shuffle_columns(result)
        if "text" in columns
    ]
    assert "carried_1" not in text_shuffle_columns
    assert "Sort" not in get_physical_plan(
        result
    ) and "Broadcast" not in get_physical_plan(result)
    assert collect_row_counts(
        result.drop("longest_repeat")
    ) == compute_expected_digests(rows)
    assert not spark.catalog.listTables(pattern="meterline_*")


def test_preserves_extra_columns_for_null_empty_and_duplicate_rows(spark):
    text = generate_text("shared", 45)
    rows = [
        (1, text),
        (2, text),
        (2, text),
        (None, text),
        (None, None),
        (None, None),
        (3, None),
        (3, ""),
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "null as nothing", "named_struct('a b', doc_id) as nested"
    )
    deduped_df = remove_repeated_passages(docs)
    assert collect_row_counts(
        deduped_df, "doc_id", "nothing", "nested"
    ) == collect_row_counts(docs, "doc_id", "nothing", "nested")
    assert collect_row_counts(
        deduped_df, "doc_id", "text", "n_removed", "longest_repeat"
    ) == {
        (1, text, 0, 40): 1,
        (2, "", 45, 40): 2,
        (None, "", 45, 40): 1,
        (None, None, 0, 0): 2,
        (3, None, 0, 0): 1,
        (3, "", 0, 0): 1,
    }


def test_first_level_samples_keys_without_missing_single_window_repeats(spark):
    texts = [
        f"{generate_text(f'head {n} {copy}', n % 7 * copy)} {generate_text(n, 19 + n % 3)} {generate_text(f'tail {n} {copy}', n % 5 * copy)}"
        for n in range(600)
        for copy in range(2)
    ]
    rows = list(enumerate(texts))
    with mock.patch.object(
        substring_dedup, "repeated_keys", wraps=repeated_keys
    ) as repeated_keys_spy:
        deduped_df = remove_repeated_passages(
            create_documents_df(spark, rows), longest=20
        )
    assert {
        row.doc_id: (row.n_words, WORD_PATTERN.findall(row.text))
        for row in deduped_df.collect()
    } == brute_force_dedup(rows)
    extract_keys = repeated_keys_spy.call_args_list[0].args[1]
    _, positions, _ = extract_keys(
        pa.record_batch(
            {
                "text": [generate_text(0, 3000)],
                "candidates": [[{"start": 0, "stop": 3000}]],
            }
        )
    )
    assert len(positions) < 1000
