import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterline.llm import queries, suffix_dedup
from meterline.llm.corpus import stored
from meterline.llm.repeat_groups import maximal_repeats
from meterline.llm.repeated_keys import BucketConfig
from meterline.llm.suffix_dedup import (
    RepeatSearch,
    maximal_intervals,
    remove_repeated_bytes,
    suffix_array,
)
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    create_documents_df,
    generate_text,
    read_table_rows,
    generate_duplicate_corpus,
)


def brute_force_dedup(rows, min_length=50):
    """Yield the document ID, size in bytes, number of removed runs and retained bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(encoded_rows):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_rows:
        removed_mask = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - min_length + 1):
            if first_doc_ids[data[start : start + min_length]] < doc_id:
                removed_mask[start : start + min_length] = True
        yield doc_id, len(data), int(
            (removed_mask[:-1] > removed_mask[1:]).sum()
        ), np.frombuffer(data, np.uint8)[~removed_mask[:-1]].tobytes()


def compute_expected_digests(rows):
    return Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            run_count,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, run_count, retained_bytes in brute_force_dedup(rows)
    )


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    assert collect_row_counts(
        queries.suffix_dedup(spark, small_data)
    ) == compute_expected_digests(read_table_rows(small_data))


def test_query_matches_brute_force_on_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = generate_duplicate_corpus()
    rows += [rows[17], rows[17], (rows[30][0], rows[31][1])]
    assert collect_row_counts(
        queries.suffix_dedup(spark, write_data_dir(tmp_path, rows))
    ) == compute_expected_digests(rows)


@pytest.mark.parametrize(
    "search",
    [RepeatSearch(segments=8), RepeatSearch(12, 5, 300, BucketConfig(2000, 3))],
)
def test_skewed_anchors_and_extra_shuffle_rounds_do_not_change_results(spark, search):
    rows = generate_duplicate_corpus(1)[:-1]
    actual = {
        row.doc_id: bytes(row.kept)
        for row in remove_repeated_bytes(
            create_documents_df(spark, rows), search
        ).collect()
    }
    assert actual == {
        doc_id: retained_bytes
        for doc_id, _, _, retained_bytes in brute_force_dedup(rows, search.length)
    }


def test_common_passage_does_not_materialize_one_row_per_segment(
    spark, tmp_path, monkeypatch
):
    def store_and_count(df):
        result = stored(df)
        row_counts.append(result.count())
        return result

    row_counts = []
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text('notice', 200)} {generate_text(n + 500, 9)}",
        )
        for n in range(500)
    ]
    monkeypatch.setattr(suffix_dedup, "stored", store_and_count)
    assert collect_row_counts(
        queries.suffix_dedup(spark, write_data_dir(tmp_path, rows))
    ) == compute_expected_digests(rows)
    assert max(row_counts) <= len(rows)


def test_skewed_anchor_respects_bucket_limit_without_missing_repeats(
    spark, monkeypatch
):
    def scan_with_size_limit(search, segments, scan=suffix_dedup._bucket_spans):
        if len(segments) > search.buckets.entries // 2:
            raise MemoryError(f"{len(segments)} segments in one bucket")
        return scan(search, segments)

    rng = random.Random(0)
    rows = [
        (n, "=====".join("".join(rng.choices("abc", k=7)) for _ in range(2)))
        for n in range(1500)
    ]
    monkeypatch.setattr(suffix_dedup, "_bucket_spans", scan_with_size_limit)
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, rows), RepeatSearch(12, 5, 20, BucketConfig(400))
    )
    actual = {row.doc_id: bytes(row.kept) for row in deduped_df.collect()}
    assert actual == {
        doc_id: retained_bytes
        for doc_id, _, _, retained_bytes in brute_force_dedup(rows, 12)
    }


@pytest.mark.parametrize("seed", range(20))
def test_stack_scan_finds_exactly_the_maximal_repeats(seed):
    text = bytes(random.Random(seed).choices(b"\x00a\xff"[: 2 + seed % 2], k=60))
    starts_by_substring = defaultdict(set)
    for start in range(len(text)):
        for stop in range(start + 1, len(text) + 1):
            starts_by_substring[text[start:stop]].add(start)
    expected = {
        repeat: starts
        for repeat, starts in starts_by_substring.items()
        if len({text[:start][-1:] for start in starts}) > 1
        and len({text[s + len(repeat) :][:1] for s in starts}) > 1
    }
    starts = np.arange(len(text))
    order, lcp = suffix_array(np.frombuffer(text, np.uint8), starts, len(text) - starts)
    intervals = maximal_intervals(
        lcp.tolist(), [text[start - 1] if start else -1 for start in order]
    )
    assert {
        text[order[first] :][:depth]: set(order[first:stop])
        for depth, first, stop in intervals
    } == expected


def test_groups_list_all_occurrences_and_cover_every_repeat(spark):
    shared = generate_text("shared", 30)
    texts = {
        doc_id: f"{generate_text(doc_id, 5 + doc_id)}{delimiter}{shared}{delimiter}"
        for doc_id, delimiter in enumerate("!?#%")
    }
    actual = maximal_repeats(
        create_documents_df(spark, [*texts.items(), (0, texts[0]), (9, None)])
    ).collect()
    doc_ids_by_repeat = defaultdict(list)
    covered_positions = defaultdict(set)
    for row in actual:
        assert (
            texts[row.doc_id].encode()[row.start :].startswith(row.repeat)
            and row.first_doc_id == 0
        )
        doc_ids_by_repeat[bytes(row.repeat)].append(row.doc_id)
        covered_positions[row.doc_id].update(
            range(row.start, row.start + len(row.repeat))
        )
    assert all(sorted(ids) == [0, 1, 2, 3] for ids in doc_ids_by_repeat.values())
    assert covered_positions == {
        n: set(range(text.index(shared), len(text) - 1)) for n, text in texts.items()
    }


def test_text_remains_valid_utf8_when_removal_splits_a_character(spark):
    shared = generate_text("shared", 20)
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, [(1, f"{shared}é"), (2, f"{shared}è!")])
    )
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(1, f"{shared}é"), (2, "�!")]
    )
