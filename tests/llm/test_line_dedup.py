import random
from collections import Counter

import xxhash

from meterline.llm import queries
from meterline.llm.line_dedup import Chunking, remove_repeated_chunks
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    create_documents_df,
    generate_text,
    read_table_rows,
    generate_duplicate_corpus,
)


def chunks(lines, window, radius):
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [0] * len(lines)
    for i in range(len(lines)):
        for lag in range(min(window, i + 1)):
            rolling_hashes[i] ^= (
                line_hashes[i - lag] << lag | line_hashes[i - lag] >> 64 - lag
            ) % 2**64
    signed_order_keys = [value ^ 2**63 for value in rolling_hashes]
    boundaries = [
        boundary
        for boundary in range(radius + 1, len(lines) - radius)
        if all(
            signed_order_keys[boundary - 1] < signed_order_keys[boundary - 1 + offset]
            for offset in range(-radius, radius + 1)
            if offset
        )
    ]
    return [
        lines[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def brute_force_dedup(rows, window=2, radius=1):
    seen_chunks, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        lines = text.split("\n") if text else []
        retained_lines = []
        for chunk in map(tuple, chunks(lines, window, radius)):
            if (
                chunk not in seen_chunks
                or sum(bool(line.encode().strip()) for line in chunk) < 2
            ):
                retained_lines += chunk
            seen_chunks.add(chunk)
        results[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return Counter((doc_id, *results[doc_id]) for doc_id, _ in rows)


def generate_text_block(seed, num_lines):
    return "\n".join(
        generate_text(f"{seed} {line_number}", 6) for line_number in range(num_lines)
    )


def test_query_matches_brute_force_on_sample_edge_case_and_duplicate_rows(
    spark, small_data, tmp_path
):
    rng = random.Random(0)
    rows = generate_duplicate_corpus() + read_table_rows(small_data)
    rows += [
        (500 + n, "\n".join(rng.choices(["a", "b", "", " ", "c\r"], k=40)))
        for n in range(20)
    ]
    rows += [
        (600, "\n" * 50),
        (601, "\n" * 50),
        (602, generate_text_block("huge", 20_000)),
        (603, generate_text_block("huge", 19_000)),
        rows[-1],
    ]
    assert collect_row_counts(
        queries.line_dedup(spark, write_data_dir(tmp_path, rows))
    ) == brute_force_dedup(rows)


def test_detects_duplicate_block_at_any_line_offset(spark):
    shared_block = generate_text_block("shared", 60)
    rows = [
        (
            n,
            f"{generate_text_block(n, n + 1)}\n{shared_block}\n{generate_text_block(-n - 1, 3)}",
        )
        for n in range(12)
    ]
    deduplicated_df = remove_repeated_chunks(
        create_documents_df(spark, rows), Chunking(window=3, radius=2)
    )
    assert collect_row_counts(deduplicated_df) == brute_force_dedup(rows, 3, 2)
    for row in deduplicated_df.collect():
        assert row.n_lines_removed >= 40 if row.doc_id else row.n_lines_removed == 0
        assert row.text.startswith(
            generate_text_block(row.doc_id, row.doc_id + 1)
        ) and row.text.endswith(generate_text_block(-row.doc_id - 1, 3))


def test_keeps_single_line_duplicates_and_removes_multiline_duplicates(spark):
    rows = [(1, "same"), (2, "same"), (3, "a\nb"), (None, "a\nb"), (4, "a\nB")]
    expected = Counter([(1, "same"), (2, "same"), (3, "a\nb"), (None, ""), (4, "a\nB")])
    assert (
        collect_row_counts(
            remove_repeated_chunks(create_documents_df(spark, rows)), "doc_id", "text"
        )
        == expected
    )
